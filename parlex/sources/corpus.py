"""Reading a folder tree of UTF-8 text files as one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlex.sources import versioned


class NestedInputError(ValueError):
    """A flat read found readable files in subfolders."""


def _visible(name: str) -> bool:
    return not (name.startswith("_") or name.startswith("."))


def _check_input(spark: SparkSession, path: str, recursive: bool) -> None:
    fs, p, _ = versioned._fs(spark, path)
    matches = [fs.getFileStatus(p)] if fs.exists(p) else list(fs.globStatus(p) or [])
    if not matches:
        raise FileNotFoundError(f"input path does not exist: {path}")
    if recursive:
        return
    # A folder without subfolders counts itself only; its files, perhaps very many, need not be looked at one by one.
    parents = (m.getPath() for m in matches if m.isDirectory())
    inside = (s for p in parents if fs.getContentSummary(p).getDirectoryCount() > 1 for s in fs.listStatus(p))
    nested = [s.getPath().getName() for s in inside if s.isDirectory() and _visible(s.getPath().getName())]
    if nested:
        raise NestedInputError(f"flat read of {path} found subfolders {sorted(nested)[:5]}; read recursively")


#: What opening a file counts for when files are dealt out to tasks, in bytes. Spark's own 4 MB gives a task 32 files at most.
OPEN_COST = 64 << 10


def _small_files_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` whose scans put many small files in one task."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.files.openCostInBytes", str(OPEN_COST))
    return session


def read_corpus(spark: SparkSession, path: str | list[str], recursive: bool = False) -> DataFrame:
    """Lines of the text files under ``path``, a folder, a pattern or a list of them: ``file`` (full path) and ``text``.

    LF, CR and CRLF end lines, a leading BOM is dropped, ``.gz`` files are
    decompressed, and names starting with ``_`` or ``.`` are skipped. A missing
    path is an error, and so is a flat read of a folder with visible
    subfolders (plain Spark would silently read only part of the tree).
    Files are split across tasks by the reader, so the scan is parallel; small
    files share a task.
    """
    for one in [path] if isinstance(path, str) else path:
        _check_input(spark, one, recursive)
    reader = _small_files_session(spark).read.format("text")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.load(path)
    # The reader gives paths as URIs; a plus sign stands for itself there.
    name = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = df.select(name.alias("file"), F.col("value").alias("text"))
    # A union belongs to the session of its first part, here the caller's.
    return spark.sql("SELECT '' AS file, '' AS text WHERE false").union(lines)
