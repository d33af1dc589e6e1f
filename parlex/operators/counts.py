"""Aggregating operators over word occurrences.

All of them take a DataFrame with a ``word`` column (one row per occurrence)
or a frequency table ``word, n`` and return DataFrames. Grouped counts use
Spark's two-phase hash aggregation, so only partial counts cross the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parlex.functions.wordlists import PRONOUNS, STOPWORDS


def word_counts(words: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Frequency table: ``by`` columns, ``word`` and its occurrences ``n``."""
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def rare_word_count(counts: DataFrame, below: int = 4) -> DataFrame:
    """One row: distinct words with frequency strictly under ``below``."""
    return counts.agg(F.count_if(F.col("n") < below).cast("bigint").alias("rare_words"))


def rare_words(counts: DataFrame, below: int = 4) -> DataFrame:
    return counts.filter(F.col("n") < below)


def keep_expr(stopwords: Sequence[str] = STOPWORDS) -> Column:
    return ~F.col("word").isin(list(stopwords))


def stopword_summary(counts: DataFrame, stopwords: Sequence[str] = STOPWORDS, by: Sequence[str] = ()) -> DataFrame:
    """Distinct and total words, before and after removing stop words, in one aggregate.

    Sums are coalesced to 0 so that an empty corpus gives zeros, not nulls.
    """
    keep = keep_expr(stopwords)
    return counts.groupBy(*by).agg(
        F.count(F.lit(1)).alias("unique_before"),
        F.count_if(keep).cast("bigint").alias("unique_after"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_before"),
        F.coalesce(F.sum(F.when(keep, F.col("n"))), F.lit(0)).cast("bigint").alias("total_after"),
    )


SUMMARY_COLUMNS = ("unique_before", "unique_after", "total_before", "total_after")


def summary_rows(summary: DataFrame, columns: Sequence[str] = SUMMARY_COLUMNS, labels: Sequence[str] | None = None) -> DataFrame:
    """A one-row summary as one ``metric, value`` row per number."""
    labels = list(labels) if labels is not None else list(columns)
    renamed = summary.select(*[F.col(c).cast("bigint").alias(lbl) for c, lbl in zip(columns, labels)])
    return renamed.unpivot([], labels, "metric", "value")


def group_totals_from_counts(counts: DataFrame, groups: Mapping[str, Sequence[str]] = PRONOUNS) -> list[Column]:
    """Aggregate expressions summing ``n`` of each group's words in a frequency table."""
    return [
        F.coalesce(F.sum(F.when(F.col("word").isin(list(terms)), F.col("n"))), F.lit(0)).cast("bigint").alias(name)
        for name, terms in groups.items()
    ]


def top_k(counts: DataFrame, k: int = 5, with_rank: bool = False) -> DataFrame:
    """The ``k`` largest ``n``, ties by word ascending (a bounded top-k, no full sort)."""
    if k < 1:
        raise ValueError("k must be at least 1")
    top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    if not with_rank:
        return top
    w = Window.orderBy(F.col("n").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "n")


def top_k_per_group(counts: DataFrame, group: Sequence[str], k: int = 5) -> DataFrame:
    """Per group the ``k`` largest ``n`` with ``rank`` 1..k, ties by word ascending.

    ``row_number() <= k`` is planned as a partial group limit before the
    shuffle, so each group sends at most ``k`` rows per task.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*group).orderBy(F.col("n").desc(), F.col("word").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select(*group, "rank", "word", "n")
    )


def unit_word_stats(words: DataFrame, unit: str, by: Sequence[str] = ()) -> DataFrame:
    """Per word (within ``by``): distinct units it occurs in and total occurrences.

    Counting occurrences per ``(word, unit)`` first makes the distinct-unit
    count a plain count, so both numbers come from one shuffle by word after
    the map-side partial counts.
    """
    per_unit = words.groupBy(*by, "word", unit).agg(F.count(F.lit(1)).alias("_n"))
    return per_unit.groupBy(*by, "word").agg(
        F.count(F.col(unit)).alias("units"),
        F.sum("_n").alias("n"),
        F.min(F.col(unit)).alias("first_unit"),
    )


def vocabulary_overlap(pairs: DataFrame, key: str) -> DataFrame:
    """Shared distinct words and Jaccard index for every pair of ``key`` values.

    ``pairs``: one row per ``(key, word)`` occurrence (repeats allowed; null
    keys are dropped). Each word is reduced to the sorted set of keys using
    it, words are counted per distinct key set, and only those sets are
    expanded into key pairs, so no per-word pairs are generated. Every pair of
    keys with words gets a row, sharing nothing or not.
    """
    kw = pairs.filter(F.col(key).isNotNull()).select(key, "word").distinct()
    sizes = kw.groupBy(key).agg(F.count(F.lit(1)).alias("v"))
    sets = (
        kw.groupBy("word")
        .agg(F.array_sort(F.collect_list(key)).alias("keys"))
        .groupBy("keys")
        .agg(F.count(F.lit(1)).alias("words"))
    )
    a, b = f"{key}_a", f"{key}_b"
    shared = (
        sets.select("words", F.posexplode("keys").alias("i", a), "keys")
        .select("words", a, F.explode(F.slice("keys", F.col("i") + 2, F.size("keys"))).alias(b))
        .groupBy(a, b)
        .agg(F.sum("words").alias("shared"))
    )
    left = sizes.select(F.col(key).alias(a), F.col("v").alias("va"))
    right = sizes.select(F.col(key).alias(b), F.col("v").alias("vb"))
    out = left.join(right, F.col(a) < F.col(b)).join(shared, [a, b], "left")
    n = F.coalesce("shared", F.lit(0))
    return out.select(a, b, n.cast("bigint").alias("shared"), (n / (F.col("va") + F.col("vb") - n)).alias("jaccard"))
