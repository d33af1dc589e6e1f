"""Rare words that are one edit away from a common one.

Two words one edit apart become equal when at most one letter is left out of each. Words
meet on these shortened forms, so no word is compared with the whole vocabulary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def shortened(word: str) -> Column:
    """The word itself and every form of it that lacks one letter."""
    without = F.transform(
        F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word)))
    )
    return F.array_distinct(F.concat(F.array(word), without))


def one_edit_apart(a: str, b: str) -> Column:
    """One letter added, left out or replaced, or two neighbouring letters swapped."""

    def swapped(i: Column) -> Column:
        parts = [F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1))]
        return F.concat(*parts, F.substring(a, i + 2, F.length(a))) == F.col(b)

    swap = (F.length(a) == F.length(b)) & F.exists(F.sequence(F.lit(1), F.length(a) - 1), swapped)
    return (F.levenshtein(a, b) == 1) | swap


def corrections(counts: DataFrame, by: str, below: int = 4, times: int = 10) -> DataFrame:
    """``by, word, n, correction, correction_n``: rare words and the common word that each was probably meant to be.

    ``counts`` has ``by``, ``word`` and ``n``; ``by`` must not be null. A word is rare if it occurs fewer than ``below``
    times. Its correction is one edit away and occurs at least ``times`` as often; the most frequent one is taken,
    then the first in order. Words have at least two letters.
    """
    forms = counts.withColumn("form", F.explode(shortened("word")))
    rare = forms.filter(F.col("n") < below)
    common = forms.filter(F.col("n") >= times).select(by, "form", F.col("word").alias("correction"), F.col("n").alias("correction_n"))
    pairs = rare.join(common, [by, "form"]).filter(F.col("correction_n") >= F.col("n") * times)
    pairs = pairs.select(by, "word", "n", "correction", "correction_n").distinct().filter(one_edit_apart("word", "correction"))
    best = Window.partitionBy(by, "word").orderBy(F.col("correction_n").desc(), "correction")
    return pairs.withColumn("rank", F.row_number().over(best)).filter("rank = 1").drop("rank")
