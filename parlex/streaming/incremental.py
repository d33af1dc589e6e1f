"""Running word counts kept up to date as files land, in resumable batches.

The state is one versioned Parquet table (see :mod:`parlex.sources.versioned`)
holding both the running totals (``kind = 'word'``) and the paths already
counted (``kind = 'file'``). Each batch writes the whole new state as the next
version, so a batch either commits totals and its files together or not at
all: after a stop, the job resumes from the last committed version without
recounting or losing a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parlex.functions.text import is_hidden
from parlex.operators import counts as C
from parlex.operators import tokens as K
from parlex.operators.ranking import with_line_numbers
from parlex.session import checkpoint_root, materialize, work_path
from parlex.sources import versioned
from parlex.sources.tables import clean_lines, read_table

STATE_SCHEMA = "kind string, key string, n bigint"


def file_order(listing: DataFrame, files: DataFrame) -> DataFrame:
    """``file, seq``: the given files, numbered from 1 by listing ``modified``, then path.

    Files missing from the listing come after all listed ones, by path.
    """
    listed = listing.groupBy(F.col("path").alias("file")).agg(F.max("modified").alias("modified"))
    stamp = F.date_format("modified", "yyyy-MM-dd HH:mm:ss.SSSSSS")
    keyed = files.join(listed, "file", "left").select(
        "file",
        F.concat_ws(
            "|", F.when(F.col("modified").isNull(), "1").otherwise("0"), F.coalesce(stamp, F.lit("")), "file"
        ).alias("order_key"),
    )
    return with_line_numbers(files.sparkSession, keyed, "order_key", name="seq").select("file", "seq")


def _state(spark: SparkSession, state_root: str) -> DataFrame:
    state = versioned.read_latest(spark, state_root)
    return spark.createDataFrame([], STATE_SCHEMA) if state is None else state


def batch_number(seq: str, done: int, batch_files: int) -> Column:
    """The batch, from 0, of the pending file numbered ``seq`` from 1: each takes as many files as came before it."""
    first = done + max(done, batch_files)
    before = F.col(seq) - 1 + done
    return F.when(before < first, 0).otherwise(F.length(F.bin(F.floor(before / first)))).cast("int")


def land_batches(lines: DataFrame, batches: DataFrame, path: str) -> None:
    """Write each line once to a new folder, in one part for each ``batch`` of ``batches`` (``file, batch``).

    However many batches follow, the line table is not read for its text again.
    """
    clean_lines(lines.join(batches, "file", "left_semi")).join(batches, "file").hint("rebalance", "batch").write.partitionBy(
        "batch"
    ).parquet(path)


def run_batch(spark: SparkSession, lines: DataFrame, files: DataFrame, state_root: str) -> None:
    """Add the words of ``lines`` to the totals and ``files`` to the files done, and commit both together."""
    state = _state(spark, state_root)
    old = state.filter(F.col("kind") == "word").select(F.col("key").alias("word"), F.col("n").alias("old"))
    totals = old.join(C.word_counts(K.words(lines)), "word", "full").select(
        F.lit("word").alias("kind"),
        F.col("word").alias("key"),
        (F.coalesce("old", F.lit(0)) + F.coalesce("n", F.lit(0))).cast("bigint").alias("n"),
    )
    done = files.select(F.lit("file").alias("kind"), F.col("file").alias("key"), F.lit(None).cast("bigint").alias("n"))
    versioned.write_next(totals.union(state.filter(F.col("kind") == "file")).union(done), spark, state_root)


def incremental_word_counts_job(
    spark: SparkSession,
    lines: DataFrame,
    listing: DataFrame,
    state_root: str,
    batch_files: int = 64,
    max_batches: int | None = None,
) -> DataFrame:
    """Process pending files batch by batch (at most ``max_batches``) and return the totals.

    ``lines``: ``file, offset, text`` (repeats allowed); ``listing``: ``path,
    modified``. Calling it again with the same ``state_root`` resumes with the
    files that are not counted yet. The lines of these are first written apart by
    batch, so each batch reads only its own. A batch takes ``batch_files`` files, or as
    many as are counted already if these are more: each batch writes the whole state anew, which
    then costs no more than the batch itself, however many small files there are.
    """
    checkpoint_root(spark)
    done = _state(spark, state_root).filter(F.col("kind") == "file").select(F.col("key").alias("file"))
    pending = lines.select("file").filter(~is_hidden("file")).distinct().join(done, "file", "left_anti")
    batches = file_order(listing, pending).select("file", batch_number("seq", done.count(), batch_files).alias("batch"))
    if max_batches is not None:
        batches = batches.filter(F.col("batch") < max_batches)
    batches = materialize(batches)
    last = batches.agg(F.max("batch")).first()[0]
    if last is not None:
        landing = work_path(spark, "landed-lines")
        land_batches(lines, batches, landing)
        for number in range(last + 1):
            landed = spark.read.parquet(f"{landing}/batch={number}")
            run_batch(spark, landed, batches.filter(F.col("batch") == number), state_root)
        versioned.remove(spark, landing)
    return running_totals(spark, state_root)


def running_totals(spark: SparkSession, state_root: str) -> DataFrame:
    """``word, n`` from the last committed state."""
    state = _state(spark, state_root)
    return state.filter((F.col("kind") == "word") & (F.col("n") > 0)).select(F.col("key").alias("word"), "n")


def incremental_word_counts(spark: SparkSession, folder: str, batch_files: int = 256) -> DataFrame:
    """Running word counts over the corpus, taken file batch by file batch into a fresh state."""
    state = work_path(spark, "incremental-word-counts")
    lines = read_table(spark, folder, "corpus_lines")
    listing = read_table(spark, folder, "corpus_files")
    return incremental_word_counts_job(spark, lines, listing, state, batch_files)
