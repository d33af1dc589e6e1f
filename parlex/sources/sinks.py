"""Text sinks: ``key<TAB>value`` lines with no header or quoting.

Every writer fails when the output folder already exists, so a finished
result is never overwritten by accident.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from parlex.functions.wordlists import PRONOUNS
from parlex.operators.counts import group_totals_from_counts


def tab_lines(df: DataFrame, key: str, value: str) -> DataFrame:
    return df.select(F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string")).alias("value"))


def write_tab_lines(df: DataFrame, path: str, key: str, value: str) -> None:
    """Write ``key<TAB>value`` lines to a new folder."""
    tab_lines(df, key, value).write.mode("errorifexists").text(path)


def write_summary(summary: DataFrame, path: str, labels: Mapping[str, str] | None = None) -> None:
    """Write a one-row summary as one ``label<TAB>count`` line per column, in column order.

    The lines go to a single part file; a summary has one line per column.
    """
    labels = dict(labels or {c: c for c in summary.columns})
    rows = summary.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("i"), F.lit(labels.get(c, c)).alias("k"), F.col(c).alias("v"))
                    for i, c in enumerate(summary.columns)
                ]
            )
        ).alias("r")
    ).select("r.*")
    tab_lines(rows.coalesce(1).sortWithinPartitions("i"), "k", "v").write.mode("errorifexists").text(path)


def write_counts(
    counts: DataFrame, path: str, groups: Mapping[str, Sequence[str]] = PRONOUNS
) -> dict[str, int]:
    """Write the frequency table sorted by word and return the totals seen by that write.

    These are ``words_written``, ``occurrences`` and the total of each group.

    The totals are observed on the sorted data, after the sort's sampling pass,
    so each row is counted exactly once.
    """
    obs = Observation("group_totals")
    ordered = counts.orderBy("word").observe(
        obs,
        F.count(F.lit(1)).alias("words_written"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("occurrences"),
        *group_totals_from_counts(counts, groups),
    )
    write_tab_lines(ordered, path, "word", "n")
    return {k: int(v) for k, v in obs.get.items()}


def write_ranked(counts: DataFrame, path: str) -> None:
    """Write ``word<TAB>n`` lines in rank order (largest n first, ties by word)."""
    ordered = counts.orderBy(F.col("n").desc(), F.col("word").asc())
    write_tab_lines(ordered.coalesce(1), path, "word", "n")


def read_tab_lines(spark: SparkSession, path: str, key: str, value: str) -> DataFrame:
    """The lines that ``write_tab_lines`` wrote, with whole numbers as values."""
    parts = F.split("value", "\t")
    return spark.read.text(path).select(parts[0].alias(key), parts[1].cast("bigint").alias(value))


def written_summary(summary: DataFrame, path: str) -> DataFrame:
    """Write a one-row summary to a new folder and return it as it stands there."""
    write_summary(summary, path)
    lines = read_tab_lines(summary.sparkSession, path, "label", "n")
    return lines.agg(*(F.max(F.when(F.col("label") == c, F.col("n"))).alias(c) for c in summary.columns))
