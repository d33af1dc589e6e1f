"""Fixed-size summaries of word streams: the count-min sketch.

The sketch is built with an ordinary grouped count over ``(row, cell)``
pairs, so each task combines its own cells before the shuffle and the whole
sketch is ``depth * width`` rows however large the corpus is. That fixed
bound is what makes broadcasting it safe.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sketch_shape(eps: float, delta: float) -> tuple[int, int]:
    """``(depth, width)`` so that estimates exceed the truth by at most ``eps * N``
    with probability at least ``1 - delta`` per word."""
    if not (0 < eps < 1 and 0 < delta < 1):
        raise ValueError("eps and delta must lie in (0, 1)")
    return max(1, math.ceil(math.log(1 / delta))), math.ceil(math.e / eps)


def _cells(word: Column, depth: int, width: int, seed: int) -> Column:
    return F.array(
        *[
            F.struct(F.lit(i).alias("row"), F.pmod(F.xxhash64(word, F.lit(seed + i)), F.lit(width)).alias("cell"))
            for i in range(depth)
        ]
    )


def count_min_sketch(counts: DataFrame, eps: float, delta: float, seed: int = 7) -> DataFrame:
    """The sketch of word counts ``word, n`` as rows ``row, cell, c``.

    A word may have several counts, such as one per batch.
    """
    depth, width = sketch_shape(eps, delta)
    return (
        counts.select("n", F.explode(_cells(F.col("word"), depth, width, seed)).alias("x"))
        .groupBy("x.row", "x.cell")
        .agg(F.sum("n").alias("c"))
    )


def sketch_estimates(words_set: DataFrame, sketch: DataFrame, eps: float, delta: float, seed: int = 7) -> DataFrame:
    """``word, n_est``: the smallest sketch cell of each word in ``words_set``.

    Never below the true count; the sketch side is broadcast (fixed size).
    """
    depth, width = sketch_shape(eps, delta)
    probes = words_set.select("word", F.explode(_cells(F.col("word"), depth, width, seed)).alias("x")).select(
        "word", "x.row", "x.cell"
    )
    return (
        probes.join(F.broadcast(sketch), ["row", "cell"])
        .groupBy("word")
        .agg(F.min("c").cast("bigint").alias("n_est"))
    )
