"""Distributed row numbering in a global order."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlex.session import checkpoint_root, materialize


def with_line_numbers(spark: SparkSession, df: DataFrame, *order: str, name: str = "line_no") -> DataFrame:
    """Add ``name``, numbering rows from 1 in ascending ``order`` (which should be unique).

    The rows are range-partitioned and sorted, tagged with their partition and
    position, and checkpointed so the numbering sees one fixed layout. Only one
    count per partition reaches the driver, which turns those counts into
    starting offsets; no single task ever holds all rows.
    """
    checkpoint_root(spark)
    tagged = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    sizes = sorted((r["_pid"], r["count"]) for r in tagged.groupBy("_pid").count().collect())
    before = [0, *accumulate(count for _, count in sizes)]
    starts = spark.createDataFrame([(pid, start) for (pid, _), start in zip(sizes, before)], "_pid int, _start bigint")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    # One row for each partition, however many rows those hold.
    numbered = tagged.join(F.broadcast(starts), "_pid").withColumn(name, F.col("_start") + local + 1)
    return numbered.drop("_pid", "_mid", "_start")
