"""Line-level hygiene: de-duplication, quarantine, identical files and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlex.session import checkpoint_root, materialize, work_path
from parlex.sources.tables import all_distinct_lines, read_table


def dedupe_lines(lines: DataFrame, output_path: str) -> None:
    """Write one row per distinct ``(file, offset)`` of ``lines`` to a new Parquet folder.

    Rows equal in ``(file, offset)`` are copies, so the distinct runs over the
    three columns as one hash aggregate with map-side de-duplication. Rows are
    sorted by file and offset within each output file, which keeps a file's
    lines together for the readers that follow.
    """
    (
        lines.select("file", "offset", "text")
        .distinct()
        .sortWithinPartitions("file", "offset")
        .write.mode("errorifexists")
        .parquet(output_path)
    )


def dedupe_corpus_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus line table without repeated deliveries, written and read back."""
    out = work_path(spark, "corpus-lines-dedup")
    dedupe_lines(read_table(spark, folder, "corpus_lines"), out)
    return spark.read.parquet(out)


DEDUPE_CORPUS_LINES_SQL = 'SELECT DISTINCT file, "offset", text FROM corpus_lines'


def line_checks(lines: DataFrame) -> DataFrame:
    """Distinct lines with ``bad`` and ``reason``: U+FFFD first, then U+0000."""
    reason = F.when(F.col("text").contains("\ufffd"), "replacement_char").when(F.col("text").contains("\u0000"), "nul")
    return lines.select("file", "offset", "text").distinct().withColumn("reason", reason).withColumn(
        "bad", F.col("reason").isNotNull()
    )


def split_bad_lines(spark: SparkSession, lines: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write clean lines and quarantined lines (with their reason) to two new tables.

    The checked lines are checkpointed once, so both writes and the returned
    summary read one materialized result.
    """
    checkpoint_root(spark)
    checked = materialize(line_checks(lines))
    checked.filter("bad").select("file", "offset", "text", "reason").write.mode("errorifexists").parquet(quarantine_path)
    checked.filter(~F.col("bad")).select("file", "offset", "text").write.mode("errorifexists").parquet(clean_path)
    return checked.select("file", "offset", "bad", "reason")


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Route every distinct line to the clean or the quarantine table; report each line's outcome."""
    base = work_path(spark, "line-quarantine")
    return split_bad_lines(spark, read_table(spark, folder, "corpus_lines"), f"{base}/clean", f"{base}/quarantine")


QUARANTINE_BAD_LINES_SQL = """
SELECT file, "offset",
       (contains(text, chr(65533)) OR contains(text, chr(0))) AS bad,
       CASE WHEN contains(text, chr(65533)) THEN 'replacement_char' WHEN contains(text, chr(0)) THEN 'nul' END AS reason
FROM (SELECT DISTINCT file, "offset", text FROM corpus_lines)
"""


def duplicate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Paths whose whole content equals that of another path, with the group's smallest path.

    A file's content is the set of its ``(offset, text)`` lines. Files are
    grouped by an order-independent fingerprint (line count, total length and
    the parity of two 64-bit hashes), computed with plain aggregates so no
    file's lines are ever gathered in one place. Each member is then verified
    line by line against its group's smallest path with an equi-join, so only
    exact copies are reported.
    """
    lines = all_distinct_lines(spark, folder)
    prints = lines.groupBy("file").agg(
        F.count(F.lit(1)).alias("k"),
        F.sum(F.length("text").cast("bigint")).alias("chars"),
        F.bit_xor(F.xxhash64("offset", "text")).alias("s1"),
        F.bit_xor(F.xxhash64("text", "offset")).alias("s2"),
    )
    keys = ["k", "chars", "s1", "s2"]
    groups = prints.groupBy(*keys).agg(F.min("file").alias("canonical"), F.count(F.lit(1)).alias("members"))
    members = prints.join(groups.filter(F.col("members") >= 2), keys).select("file", "canonical", "k")
    mine = lines.join(members, "file").select("file", "canonical", "k", "offset", "text")
    theirs = lines.select(F.col("file").alias("canonical"), "offset", "text")
    theirs = theirs.join(members.select("canonical").distinct(), "canonical", "left_semi")
    matched = (
        mine.join(theirs, ["canonical", "offset", "text"])
        .groupBy("file", "canonical", "k")
        .agg(F.count(F.lit(1)).alias("same"))
        .filter(F.col("same") == F.col("k"))
        .select("file", "canonical")
    )
    sizes = matched.groupBy("canonical").agg(F.count(F.lit(1)).alias("copies"))
    return matched.join(sizes, "canonical").select("file", "canonical", F.col("copies").cast("bigint"))


DUPLICATE_FILES_SQL = """
WITH l AS (SELECT DISTINCT file, "offset", text FROM corpus_lines),
c AS (SELECT file, list(("offset", text) ORDER BY "offset", text) AS content FROM l GROUP BY file),
g AS (SELECT content, min(file) AS canonical, count(*) AS copies FROM c GROUP BY content HAVING count(*) >= 2)
SELECT c.file, g.canonical, g.copies::BIGINT AS copies FROM c JOIN g USING (content)
"""


def sample_lines(lines: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Keep each distinct line independently with probability ``fraction``.

    The decision is a hash of ``(file, offset, seed)``, so it does not depend
    on partitioning or row order, and copies of a line decide alike. Sampling
    before de-duplicating means only the kept rows are shuffled.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie in [0, 1]")
    mask = (1 << 53) - 1
    u = F.xxhash64("file", "offset", F.lit(seed)).bitwiseAND(F.lit(mask)) / float(1 << 53)
    return lines.filter(u < fraction).select("file", "offset", "text").distinct()


def sample_corpus_lines(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible simple random sample of the distinct corpus lines."""
    return sample_lines(read_table(spark, folder, "corpus_lines"), fraction, seed)
