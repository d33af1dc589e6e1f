"""Releases of the corpus: clean lines by language and year, quarantined lines, and a manifest.

A release is a folder with two parts. ``data`` holds one folder for each time that
something was published, with the tables ``published`` and ``quarantined`` by language
and year. ``manifest`` is a versioned table that says which of those folders holds each
language and year now. Publishing writes only what changed, and readers see a
release as a whole once its manifest is there: a job that dies half way, or
runs twice, leaves nothing doubled.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlex.functions import text as T
from parlex.session import materialize
from parlex.sources import versioned
from parlex.sources.tables import clean_lines

LINES = "file string, offset bigint, text string, lang string, year int"
PART = ("lang", "year")


def checked_lines(lines: DataFrame) -> DataFrame:
    """Each readable line once, with ``lang``, ``year`` and the ``state`` it is to have."""
    damaged = F.col("text").contains("�") | F.col("text").contains("\u0000")
    year = F.regexp_extract(T.base_name("file"), T.SITTING_NAME, 1)
    return clean_lines(lines).select(
        "file",
        "offset",
        "text",
        T.lang_of("file").alias("lang"),
        F.when(year != "", year.cast("int")).alias("year"),
        F.when(damaged, "quarantined").otherwise("published").alias("state"),
    )


def contents(lines: DataFrame) -> DataFrame:
    """What each language and year holds: numbers of files, lines and words, and a fingerprint of all its lines."""
    published = F.col("state") == "published"
    files = lines.groupBy(*PART, "file").agg(
        F.count_if(published).alias("published"),
        F.count_if(~published).alias("quarantined"),
        F.sum(F.when(published, F.size(T.words("text"))).otherwise(0)).alias("words"),
        F.bit_xor(F.xxhash64("file", "offset", "text")).alias("fingerprint"),
    )
    totals = [F.sum(c).cast("bigint").alias(c) for c in ("published", "quarantined", "words")]
    return files.groupBy(*PART).agg(F.count(F.lit(1)).alias("files"), *totals, F.bit_xor("fingerprint").alias("fingerprint"))


def _on(left: DataFrame, right: DataFrame, columns) -> DataFrame:
    """Equality of columns in which nulls are equal."""
    return reduce(lambda a, b: a & b, (left[c].eqNullSafe(right[c]) for c in columns))


def publish(lines: DataFrame, root: str) -> DataFrame:
    """Bring the release at ``root`` up to ``lines`` and return its manifest.

    ``lines`` has ``file``, ``offset`` and ``text``, repeats allowed. Lines with characters that could
    not be decoded are quarantined; all others are published unchanged. Languages and years
    that hold the same as before stay where they are.
    """
    spark = lines.sparkSession
    lines = checked_lines(lines)
    now = materialize(contents(lines))
    same = [*PART, "files", "published", "quarantined", "words", "fingerprint"]
    before = versioned.read_latest(spark, f"{root}/manifest")
    if before is None:
        before = spark.createDataFrame([], now.schema.add("data", "string"))
    changed = materialize(now.join(before, _on(now, before, same), "left_anti").select(*PART))
    if changed.isEmpty() and now.count() == before.count():
        return before
    data = uuid.uuid4().hex
    (
        lines.join(changed, _on(lines, changed, PART), "left_semi")
        # Large languages and years are split over tasks, small ones share a task.
        .hint("rebalance", *PART)
        .write.partitionBy("state", *PART)
        .parquet(f"{root}/data/{data}")
    )
    kept = now.join(before, _on(now, before, same), "left").select(now["*"], F.coalesce(before["data"], F.lit(data)).alias("data"))
    versioned.write_next(kept, spark, f"{root}/manifest")
    return versioned.read_latest(spark, f"{root}/manifest")


def read_release(spark: SparkSession, root: str, state: str = "published") -> DataFrame:
    """The lines of the current release that are ``published``, or those that are ``quarantined``."""
    manifest = versioned.read_latest(spark, f"{root}/manifest")
    tables = [spark.createDataFrame([], LINES)]
    for (data,) in manifest.select("data").distinct().collect():
        path = f"{root}/data/{data}/state={state}"
        if versioned.path_exists(spark, path):
            table = spark.read.schema(LINES).parquet(path)
            held = manifest.filter(F.col("data") == data)
            tables.append(table.join(held, _on(table, held, PART), "left_semi"))
    return reduce(DataFrame.unionByName, tables)
