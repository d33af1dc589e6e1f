"""Laws that tie the queries together, and plan shapes that keep them scalable."""

from __future__ import annotations

import re

import pytest

from parlex.plans import corpus_queries as Q
from parlex.plans import speech_queries as S


@pytest.fixture(scope="module")
def numbers(spark, small):
    def one(df):
        return df.first()[0]

    summary = Q.stopword_summary(spark, small).first()
    counts = Q.word_counts(spark, small)
    return {
        "q1": one(Q.raw_vocabulary_size(spark, small)),
        "q2": one(Q.vocabulary_size(spark, small)),
        "q3": one(Q.rare_word_count(spark, small)),
        "q5": one(Q.single_file_word_count(spark, small)),
        "rows": counts.count(),
        "sum_n": counts.agg({"n": "sum"}).first()[0],
        "summary": summary,
        "words": Q.normalized_words(spark, small).count(),
        "rare_rows": Q.rare_words(spark, small).count(),
        "single_rows": Q.single_file_words(spark, small).count(),
        "free": Q.stopword_free_counts(spark, small).agg({"n": "sum", "*": "count"}).first(),
    }


def test_vocabulary_laws(numbers):
    s = numbers["summary"]
    assert numbers["q2"] == numbers["rows"] == s.unique_before
    assert numbers["sum_n"] == s.total_before == numbers["words"]
    assert numbers["q3"] <= numbers["q2"] <= numbers["q1"]
    assert numbers["q5"] <= numbers["q2"]
    assert numbers["rare_rows"] == numbers["q3"]
    assert numbers["single_rows"] == numbers["q5"]
    assert s.unique_after <= s.unique_before and s.total_after <= s.total_before
    assert numbers["free"]["count(1)"] == s.unique_after and numbers["free"]["sum(n)"] == s.total_after


def test_by_file_and_language_sum_to_totals(spark, small):
    total = Q.word_counts(spark, small).agg({"n": "sum"}).first()[0]
    assert Q.word_counts_by_file(spark, small).agg({"n": "sum"}).first()[0] == total
    assert Q.word_counts_by_language(spark, small).agg({"n": "sum"}).first()[0] == total
    bigrams = Q.bigram_counts(spark, small).agg({"n": "sum"}).first()[0]
    lines_with_words = Q.normalized_words(spark, small).select("file", "offset").distinct().count()
    assert bigrams == total - lines_with_words


def test_speaker_counts_sum_to_speech_counts(spark, small):
    total = S.speech_word_counts(spark, small).agg({"n": "sum"}).first()[0]
    assert S.word_counts_by_speaker(spark, small).agg({"n": "sum"}).first()[0] == total
    assert S.word_counts_by_political_group(spark, small).agg({"n": "sum"}).first()[0] == total


def test_results_do_not_depend_on_partitioning(spark, small):
    before = sorted(tuple(r) for r in Q.word_counts(spark, small).collect())
    saved = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        after = sorted(tuple(r) for r in Q.word_counts(spark, small).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", saved)
    assert before == after


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def planned(monkeypatch, spark, small):
    """A query's own plan: where its result is written as text and read back, what would be written."""
    written = []
    monkeypatch.setattr(Q, "written_summary", lambda df, path: df)
    monkeypatch.setattr(Q, "write_counts", lambda df, path: written.append(df))
    monkeypatch.setattr(Q, "write_ranked", lambda df, path: written.append(df))
    monkeypatch.setattr(Q, "read_tab_lines", lambda *_: written[-1])
    return lambda name: _plan(getattr(Q, name)(spark, small))


CORE = [
    "raw_vocabulary_size",
    "vocabulary_size",
    "rare_word_count",
    "word_counts",
    "pronoun_totals",
    "single_file_word_count",
    "stopword_summary",
    "top_following_words",
    "word_counts_by_file",
    "bigram_counts",
    "keyword_in_context",
    "following_words",
]


@pytest.mark.parametrize("name", CORE)
def test_core_plans_stay_in_the_jvm_with_one_scan(planned, name):
    plan = planned(name)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert plan.count("FileScan parquet") == 1
    assert "ReadSchema: struct<file:string,offset:bigint,text:string>" in plan or "corpus_lines" in plan


@pytest.mark.parametrize(
    "name",
    [
        "pronoun_totals",
        "pronoun_ratio_by_year",
        "stopword_share_by_file",
        "normalization_loss_by_language",
        "top_following_words",
        "top_following_words_per_keyword",
        "following_words",
        "keyword_in_context",
    ],
)
def test_no_text_is_shuffled(planned, name):
    plan = planned(name)
    exchanges = re.findall(r"Exchange hashpartitioning\((.*)", plan)
    assert exchanges and not any("text#" in e for e in exchanges)


def test_top_k_is_a_bounded_sort(planned):
    plan = planned("top_following_words")
    assert "TakeOrderedAndProject" in plan
    assert "Sort [" not in plan.split("TakeOrderedAndProject")[1].split("Exchange")[0]


def test_hidden_file_filter_reaches_the_scan(planned):
    plan = planned("word_counts")
    assert "RLIKE(file" in plan
