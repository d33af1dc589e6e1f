"""Merges, routing and listing checks that write or refuse to run."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from parlex.plans import dedupe_queries, speech_queries
from parlex.sources import versioned
from parlex.sources.tables import current_versions, read_table


def _fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="parlex-tables-"), name)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_is_idempotent_and_order_free(spark, odd):
    deliveries = read_table(spark, odd, "speeches")
    first, second = deliveries.randomSplit([0.5, 0.5], seed=4)
    a, b = _fresh("a"), _fresh("b")
    speech_queries.upsert_speeches(spark, first, a)
    speech_queries.upsert_speeches(spark, second, a)
    speech_queries.upsert_speeches(spark, second, a)
    speech_queries.upsert_speeches(spark, second, b)
    speech_queries.upsert_speeches(spark, first, b)
    want = _rows(current_versions(deliveries))
    assert _rows(versioned.read_latest(spark, a)) == want
    assert _rows(versioned.read_latest(spark, b)) == want
    assert len(want) == deliveries.select("speech_id").distinct().count()


def test_route_speeches_splits_by_reason(spark, odd):
    q, c = _fresh("quarantine"), _fresh("clean")
    speech_queries.route_speeches(spark, odd, q, c)
    bad = spark.read.parquet(q)
    good = spark.read.parquet(c)
    distinct = read_table(spark, odd, "speeches").distinct().count()
    assert bad.count() + good.count() == distinct
    assert bad.filter(F.col("reason").isNull()).count() == 0
    assert bad.filter(F.col("reason") == "null_text").count() == read_table(spark, odd, "speeches").filter(
        F.col("text").isNull()
    ).distinct().count()


def test_quarantine_tables_partition_the_lines(spark, odd):
    clean, bad = _fresh("clean"), _fresh("bad")
    lines = read_table(spark, odd, "corpus_lines")
    outcomes = dedupe_queries.split_bad_lines(spark, lines, clean, bad)
    n_clean, n_bad = spark.read.parquet(clean).count(), spark.read.parquet(bad).count()
    assert n_clean + n_bad == lines.select("file", "offset").distinct().count() == outcomes.count()
    assert n_bad == outcomes.filter("bad").count() > 0


def test_dedupe_writes_one_row_per_key(spark, odd):
    out = dedupe_queries.dedupe_corpus_lines(spark, odd)
    assert out.count() == out.select("file", "offset").distinct().count()
    assert out.count() == read_table(spark, odd, "corpus_lines").select("file", "offset").distinct().count()
