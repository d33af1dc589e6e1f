"""A Parquet table kept as numbered versions, for merges without a table format.

Each merge writes the full new state to ``{root}/v=<n>``; the version is only
read once Spark's ``_SUCCESS`` marker is present, so a job that dies half way
leaves the last good version in place. Re-running a merge on the same input
writes an equal table under the next number, so merges are idempotent.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in this run."""
    fs, p, _ = _fs(spark, path)
    fs.delete(p, True)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def count_files(spark: SparkSession, path: str) -> int:
    """Number of files under ``path``, subfolders included."""
    fs, p, _ = _fs(spark, path)
    return int(fs.getContentSummary(p).getFileCount())


def committed_versions(spark: SparkSession, root: str) -> dict[int, str]:
    """Committed version numbers under ``root`` mapped to their folder names.

    A folder is ``v=<n>`` or ``v=<n>.<attempt>``; it counts once Spark's
    ``_SUCCESS`` marker is in it.
    """
    fs, _, jvm = _fs(spark, root)
    found: dict[int, str] = {}
    for name in list_children(spark, root):
        if not name.startswith("v="):
            continue
        try:
            n = int(name[2:].split(".")[0])
        except ValueError:
            continue
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root}/{name}/_SUCCESS")):
            found.setdefault(n, name)
    return found


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Highest committed version number under ``root``, or None."""
    found = committed_versions(spark, root)
    return max(found) if found else None


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    found = committed_versions(spark, root)
    return None if not found else spark.read.parquet(f"{root}/{found[max(found)]}")


def write_version(df: DataFrame, spark: SparkSession, root: str, n: int) -> bool:
    """Commit ``df`` as version ``n`` unless that version is already committed.

    Each attempt writes its own folder, so a half-written earlier attempt is
    left untouched and simply never counts. Returns False when ``n`` existed.
    """
    if n in committed_versions(spark, root):
        return False
    df.write.mode("errorifexists").parquet(f"{root}/v={n}.{uuid.uuid4().hex}")
    return True


def write_next(df: DataFrame, spark: SparkSession, root: str) -> int:
    """Write ``df`` as the next version of the table and return its number; leftovers of a failed try do no harm."""
    v = latest_version(spark, root)
    n = 0 if v is None else v + 1
    write_version(df, spark, root, n)
    return n
