"""Feature vectors for MLlib models, built from grouped counts.

Every word is hashed to one of a fixed number of buckets, so no word is left
out and no vocabulary has to be kept or broadcast. A file's vector is assembled
from its ``(bucket, n)`` rows, never from a list of its words.
"""

from __future__ import annotations

from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bucket_of(word: str, size: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(size)).cast("int")


def _to_sparse(size: int):
    def build(buckets, counts):
        return SparseVector(size, buckets or [], counts or [])

    return F.udf(build, VectorUDT())


def hashed_vectors(unit_counts: DataFrame, units: DataFrame, unit: str, size: int) -> DataFrame:
    """``unit, features``: one sparse vector of bucket counts for every row of ``units``.

    ``unit_counts`` has ``unit, word, n``. A unit without words gets an empty vector.
    """
    buckets = unit_counts.groupBy(unit, bucket_of("word", size).alias("bucket")).agg(F.sum("n").alias("n"))
    grouped = buckets.groupBy(unit).agg(F.array_sort(F.collect_list(F.struct("bucket", "n"))).alias("entries"))
    # Two plain arrays reach Python much faster than an array of rows.
    vector = _to_sparse(size)("entries.bucket", F.col("entries.n").cast("array<double>"))
    return units.join(grouped, unit, "left").select(unit, vector.alias("features"))


def bucket_words(unit_counts: DataFrame, size: int) -> DataFrame:
    """``bucket, word``: the most frequent word of each bucket, which names it in reports."""
    totals = unit_counts.groupBy("word").agg(F.sum("n").alias("n"))
    best = F.max(F.struct("n", "word"))["word"]
    return totals.groupBy(bucket_of("word", size).alias("bucket")).agg(best.alias("word"))
