"""Word counts over the speech feed as a Structured Streaming query.

Deliveries arrive in ``received_at`` order; a correction replaces the earlier
version of its speech. Each micro-batch is merged into a log of versions: a
folder per batch with the speeches that became newer in it, each beside the
version it replaces. The words of the new versions are then added to a
versioned totals table and those of the replaced ones taken off. Both tables
are keyed by batch id, so a replayed batch is applied once, and a stopped query
resumes where it left off.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlex.functions import text as T
from parlex.sources import versioned
from parlex.streaming import sinks

SPEECH_SCHEMA = (
    "speech_id bigint, session_date date, chapter_no int, speaker_id bigint, lang string, "
    "spoken_at timestamp_ntz, received_at timestamp_ntz, text string"
)
#: Versions compare field by field: a later arrival wins, then a present text, then the greater text.
VERSION = "struct<received_at: timestamp_ntz, text: string, spoken_at: timestamp_ntz>"
LOG_SCHEMA = f"speech_id bigint, version {VERSION}, replaced {VERSION}"


def speech_stream(spark: SparkSession, input_dir: str, max_files: int = 1) -> DataFrame:
    """The delivery feed as a stream of Parquet files, oldest first."""
    return (
        spark.readStream.schema(SPEECH_SCHEMA)
        .option("maxFilesPerTrigger", str(max_files))
        .option("recursiveFileLookup", "true")
        .parquet(input_dir)
    )


def newer_versions(batch: DataFrame, known: DataFrame) -> DataFrame:
    """``speech_id, version, replaced`` for the speeches of which ``batch`` has a newer version than ``known``.

    Only the known speeches between the smallest and the largest id of the
    batch are read, so Parquet skips the parts of the log that a batch of
    neighbouring ids cannot touch.
    """
    newest = batch.groupBy("speech_id").agg(F.max(F.struct("received_at", "text", "spoken_at")).alias("version"))
    low, high = batch.agg(F.min("speech_id"), F.max("speech_id")).first()
    near = known.filter(F.col("speech_id").between(low, high) | F.col("speech_id").isNull())
    current = near.groupBy(F.col("speech_id").alias("id")).agg(F.max("version").alias("replaced"))
    return (
        newest.join(current, F.col("speech_id").eqNullSafe(F.col("id")), "left")
        .filter(F.col("replaced").isNull() | (F.col("version") > F.col("replaced")))
        .select("speech_id", "version", "replaced")
    )


def merge_batch(batch: DataFrame, log: str, batch_id: int) -> DataFrame:
    """Merge a batch into the version log; return its changes as ``speech_id, spoken_at, text, sign``.

    New versions have the sign 1 and those they replace -1. A replayed batch
    finds its folder written and returns the same changes again.
    """
    spark = batch.sparkSession
    reader = spark.read.schema(LOG_SCHEMA)
    written = versioned.committed_versions(spark, log)
    if batch_id not in written:
        earlier = [f"{log}/{name}" for n, name in written.items() if n < batch_id]
        known = reader.parquet(*earlier) if earlier else spark.createDataFrame([], LOG_SCHEMA)
        versioned.write_version(newer_versions(batch, known), spark, log, batch_id)
        written = versioned.committed_versions(spark, log)
    merged = reader.parquet(f"{log}/{written[batch_id]}")
    added = merged.select("speech_id", "version.spoken_at", "version.text", F.lit(1).alias("sign"))
    taken_off = merged.filter("replaced is not null").select(
        "speech_id", "replaced.spoken_at", "replaced.text", F.lit(-1).alias("sign")
    )
    return added.unionByName(taken_off)


def _signed_words(batch: DataFrame, by_hour: bool) -> DataFrame:
    keys = [F.date_trunc("hour", F.col("spoken_at")).cast("timestamp_ntz").alias("window_start")] if by_hour else []
    return batch.select(*keys, "sign", F.explode(T.words("text")).alias("word")).select(
        *(["window_start"] if by_hour else []), "word", F.col("sign").cast("bigint").alias("n")
    )


def run_speech_word_counts(
    spark: SparkSession, input_dir: str, checkpoint_dir: str, totals_root: str, by_hour: bool = False
) -> DataFrame:
    """Process all deliveries now available and return ``[window_start,] word, n`` over current speeches."""
    keys: Sequence[str] = ["window_start", "word"] if by_hour else ["word"]
    add = sinks.add_deltas(totals_root, keys)

    def merge(batch: DataFrame, batch_id: int) -> None:
        add(_signed_words(merge_batch(batch, f"{totals_root}/speeches", batch_id), by_hour), batch_id)

    query = (
        speech_stream(spark, input_dir)
        .writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(sinks.once(merge, totals_root))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    totals = sinks.read_table(spark, totals_root)
    schema = ("window_start timestamp_ntz, " if by_hour else "") + "word string, n bigint"
    if totals is None:
        return spark.createDataFrame([], schema)
    return totals.filter(F.col("n") > 0).select(*keys, "n")


def run_watermarked_hourly_counts(
    spark: SparkSession, input_dir: str, checkpoint_dir: str, totals_root: str, delay: str = "2 hours"
) -> DataFrame:
    """Hourly word counts by ``spoken_at`` that drop deliveries behind the watermark.

    The watermark trails the latest ``spoken_at`` seen by ``delay``; a delivery
    whose ``spoken_at`` is older is dropped as late. Each speech counts once,
    as first delivered (duplicates within the watermark are dropped); counts of
    open windows are kept up to date in the totals table.
    """
    events = speech_stream(spark, input_dir).withColumn("event_time", F.col("spoken_at").cast("timestamp"))
    counted = (
        events.withWatermark("event_time", delay)
        .dropDuplicates(["speech_id", "event_time"])
        .select("event_time", F.explode(T.words("text")).alias("word"))
        .groupBy(F.window("event_time", "1 hour").alias("w"), "word")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), "word", "n")
    )
    query = (
        counted.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(sinks.replace_rows(totals_root))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    totals = sinks.latest_rows(spark, totals_root, ["window_start", "word"])
    if totals is None:
        return spark.createDataFrame([], "window_start timestamp_ntz, word string, n bigint")
    return totals.select("window_start", "word", F.col("n").cast("bigint"))
