"""Loaders for the corpus tables kept as Parquet in one folder.

Each loader reads ``{folder}/{name}.parquet`` and applies the cleaning that
every job of the corpus shares, so the jobs themselves never repeat it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parlex.functions.text import is_hidden


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


#: From this size on, a table's text is not shuffled to find repeated lines: reading it twice
#: needs no disk, while a shuffle needs as much as the text itself. Smaller tables are faster with one pass.
LARGE_TABLE = 10 << 30
#: Stored bytes of a table for each task that removes its repeated lines. Tasks that go on to count the words of their
#: lines need some forty times as much memory.
TASK_BYTES = 4 << 20
#: The longest filter for repeated lines: 2^20 numbers of 64 bits, 8 MB.
MOST_NUMBERS = 1 << 20


def _bytes_to_read(df: DataFrame) -> int:
    """The planner's estimate of a table's size; 0 where it has none."""
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return size if size < 1 << 60 else 0


def _may_be_repeated(lines: DataFrame, numbers: int) -> Column:
    """True for every line whose ``(file, offset)`` occurs again, and for few others.

    Only 64-bit hashes are shuffled to find repeated keys. Each sets a bit in a filter of
    ``numbers`` times 64 bits, which is a scalar subquery. If many keys are repeated, more lines
    are suspected in vain; none is missed.
    """

    def at(key: Column) -> tuple[Column, Column]:
        return F.pmod(F.shiftright(key, 6), F.lit(numbers)).cast("int"), F.pmod(key, F.lit(64)).cast("int")

    key = F.xxhash64("file", "offset")
    repeated = lines.select(key.alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    place, bit = at(F.col("key"))
    ones = repeated.select(place.alias("place"), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit).alias("bits"))
    every = lines.sparkSession.range(numbers).select(F.col("id").cast("int").alias("place"), F.lit(0).cast("bigint").alias("bits"))
    words = ones.union(every).groupBy("place").agg(F.bit_or("bits").alias("bits"))
    held = words.agg(F.array_sort(F.collect_list(F.struct("place", "bits"))).alias("all")).select("all.bits").scalar()
    place, bit = at(key)
    return F.getbit(F.get(held, place), bit) == 1


def _cleaning_tasks(lines: DataFrame) -> int:
    return _bytes_to_read(lines) // TASK_BYTES


def clean_lines(lines: DataFrame, large: int = LARGE_TABLE) -> DataFrame:
    """One row per distinct line of the readable files.

    Lines of files whose base name starts with ``_`` or ``.`` are dropped
    (readers never open them). Rows with equal ``(file, offset)`` are copies, so a
    distinct over the three columns equals one over the key. The number of tasks follows the
    table's size, so that larger tables don't need more memory in a task. In tables of ``large``
    bytes or more, a filter first finds the few lines that may have a copy, and
    only their text is shuffled.
    """
    lines = lines.select("file", "offset", "text").filter(~is_hidden("file"))
    size = _bytes_to_read(lines)
    if size < large:
        tasks = _cleaning_tasks(lines)
        return (lines.repartition(tasks, "file", "offset") if tasks > 1 else lines).distinct()
    suspect = _may_be_repeated(lines, min(max(size >> 12, 1 << 10), MOST_NUMBERS))
    return lines.filter(~suspect).union(lines.filter(suspect).distinct())


def readable_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of readable files, repeats kept.

    For results that depend only on which words or tokens occur (distinct
    counts, sets of files per word), a repeated line adds nothing, so these
    jobs skip the de-duplicating shuffle of the full text.
    """
    return read_table(spark, folder, "corpus_lines").select("file", "offset", "text").filter(~is_hidden("file"))


def once_per_line(lines: DataFrame, *columns: Column) -> DataFrame:
    """``file``, ``offset`` and the given columns of each line, repeated lines removed.

    Each line shrinks to what a job needs of it before the shuffle that
    removes repeats, so no text crosses it.
    """
    return lines.select("file", "offset", *columns).distinct()


def corpus_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned corpus: distinct lines of readable files."""
    return clean_lines(read_table(spark, folder, "corpus_lines"))


def corpus_blocks(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    """The cleaned corpus with ``block``, the part of its file that a line starts in, and in how many tasks to count its words.

    Lines of one block are cleaned in one task, so counts by file and block need no further shuffle. A block
    is 1 MB of a file, so long files are dealt over many tasks.
    """
    lines = read_table(spark, folder, "corpus_lines").select("file", "offset", "text").filter(~is_hidden("file"))
    tasks = max(_cleaning_tasks(lines), 1)
    lines = lines.withColumn("block", F.shiftright("offset", 20))
    return lines.repartition(tasks, "file", "block").distinct(), tasks


def all_distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct line, hidden files included (for audits of the raw table)."""
    return read_table(spark, folder, "corpus_lines").select("file", "offset", "text").distinct()


def current_versions(speeches: DataFrame) -> DataFrame:
    """The current version of each speech.

    Per ``speech_id`` the row with the greatest ``received_at`` wins; on a tie
    the greater text wins with nulls lowest. The filter on ``row_number() == 1``
    lets Spark apply a partial per-key limit before the shuffle.
    """
    w = Window.partitionBy("speech_id").orderBy(
        F.col("received_at").desc(), F.col("text").desc_nulls_last()
    )
    return speeches.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def current_speeches(spark: SparkSession, folder: str) -> DataFrame:
    return current_versions(read_table(spark, folder, "speeches"))
