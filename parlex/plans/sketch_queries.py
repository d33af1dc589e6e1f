"""Approximate statistics: distinct counts, frequency sketches, heavy hitters, quantiles."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parlex.functions import text as T
from parlex.operators import counts as C
from parlex.operators import tokens as K
from parlex.operators.sketches import count_min_sketch, sketch_estimates
from parlex.sources.tables import corpus_lines, readable_lines


def approx_vocabulary_size(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct words.

    A set of words does not change when a line repeats, so the lines are not
    de-duplicated first: the scan feeds the sketch directly and only one
    sketch per task is shuffled.
    """
    words = K.words(readable_lines(spark, folder))
    return words.agg(F.approx_count_distinct("word", rsd).cast("bigint").alias("approx_unique_words"))


def approx_vocabulary_size_by_language(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Per language folder, the HyperLogLog++ estimate of its distinct words."""
    lines = readable_lines(spark, folder).withColumn("lang", T.lang_of("file"))
    return K.words(lines, keep=["lang"]).groupBy("lang").agg(
        F.approx_count_distinct("word", rsd).cast("bigint").alias("approx_unique_words")
    )


def approx_word_counts(spark: SparkSession, folder: str, eps: float = 0.0005, delta: float = 0.001) -> DataFrame:
    """Every distinct word with a count-min estimate that never falls below its count."""
    counts = C.word_counts(K.words(corpus_lines(spark, folder)))
    return sketch_estimates(counts, count_min_sketch(counts, eps, delta), eps, delta)


def heavy_hitter_words(spark: SparkSession, folder: str, share: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """Words that make up at least ``share`` of all occurrences, with estimates in bounded memory.

    Each task keeps a frequent-items sketch of fixed size, and only the
    sketches are shuffled. An estimate is never below the count and exceeds it
    by at most ``3.5 / size`` of all occurrences, where ``size`` is the sketch's
    table, at least as long as the number of words it may track. Fewer than
    ``1 / (share - eps)`` words can therefore reach the share.
    """
    tracked, most = math.ceil(3.5 / eps), math.ceil(1 / (share - eps))
    words = K.words(corpus_lines(spark, folder))
    sketched = words.agg(F.expr(f"approx_top_k(word, {most}, {tracked})").alias("top"), F.count("word").alias("total"))
    return (
        sketched.select(F.explode("top").alias("t"), "total")
        .filter(F.col("t.count") >= F.col("total") * share)
        .select(F.col("t.item").alias("word"), F.col("t.count").alias("n_est"))
    )


def word_frequency_quantiles(
    spark: SparkSession, folder: str, probabilities: Sequence[float] = (0.5, 0.9, 0.99, 0.999), tolerance: float = 0.01
) -> DataFrame:
    """Quantiles of the per-word counts: for each probability, the count whose share of words up to it is nearest.

    If no share lies within ``tolerance``, because too many words have the same
    count, it is the smallest count that reaches the probability.
    """
    counts = C.word_counts(K.words(corpus_lines(spark, folder)))
    return count_quantiles(counts, probabilities, tolerance)


def count_quantiles(counts: DataFrame, probabilities: Sequence[float], tolerance: float) -> DataFrame:
    """``p, q`` from ``n``, one row per word. Only one row for each different count is sorted."""
    per_count = counts.groupBy("n").agg(F.count(F.lit(1)).alias("words"))
    up_to, all_words = F.sum("words").over(Window.orderBy("n")), F.sum("words").over(Window.partitionBy())
    shares = per_count.select(F.col("n").alias("q"), (up_to / all_words).alias("share"))
    ps = F.explode(F.array(*[F.lit(float(p)) for p in probabilities])).alias("p")
    off = F.round(F.abs(F.col("share") - F.col("p")), 12)
    nearest, reaching = F.min(F.struct(off.alias("off"), "q")), F.min(F.when(F.col("share") >= F.col("p"), F.col("q")))
    best = shares.select("q", "share", ps).groupBy("p").agg(nearest.alias("near"), reaching.alias("reaching"))
    return best.select("p", F.when(F.col("near.off") <= tolerance, F.col("near.q")).otherwise(F.col("reaching")).cast("bigint").alias("q"))
