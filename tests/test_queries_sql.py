"""Every query that has check SQL beside it, compared with DuckDB on small tables.

The check SQL restates each query's definition independently (DuckDB's own
regular expressions, window functions and list functions); both run on the
smallest scale and on the table copy with nulls, repeats and repeated keys.
"""

from __future__ import annotations

import pytest

from parlex.plans import (
    corpus_queries,
)
from tests.conftest import duck, norm_rows


def test_following_words_with_frequent_keyword(spark, small):
    got = norm_rows(corpus_queries.following_words(spark, small, keyword="the").collect())
    exp = norm_rows(duck(small).execute(corpus_queries.following_words_sql("the")).fetchall())
    assert len(got) > 100 and got == exp


def test_top_following_words_with_frequent_keyword(spark, small):
    got = [tuple(r) for r in corpus_queries.top_following_words(spark, small, keyword="the").collect()]
    exp = [tuple(r) for r in duck(small).execute(corpus_queries.top_following_words_sql("the")).fetchall()]
    assert got == exp
