"""Small helpers that the operators of this package share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parlex.session import work_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared working folder and read it from there.

    Several later steps can then read the rows without computing them again,
    and a lost executor costs none of them.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_saved(df: DataFrame) -> None:
    """Delete the folder behind a table that ``saved`` wrote in this run."""
    jvm = df.sparkSession._jvm
    for folder in {f.rsplit("/", 1)[0] for f in df.inputFiles()}:
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def numbered(rows: DataFrame, by: Sequence[str], name: str, size: str | None = None) -> DataFrame:
    """``rows`` with ``name``, which numbers the rows of each group from 0 in their present order.

    Within each partition a group's rows must follow each other. ``size`` names
    a column for the number of rows in the group. Rows are written once and are
    not shuffled by group, so a group may hold most of them: the number of a row
    is its place in its partition and what the partitions before it hold.
    """
    kept = [c for c in rows.columns if c not in (name, size)]
    rows = saved(rows.select(*kept, F.monotonically_increasing_id().alias("_row")), "numbered")
    part = F.shiftright("_row", 33)
    groups = [f"_group{i}" for i in range(len(by))]
    keys = [F.col(c).alias(g) for c, g in zip(by, groups)]
    runs = rows.groupBy(*keys, part.alias("_part")).agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    group = Window.partitionBy(*groups, F.lit(0))
    before = F.sum("_rows").over(group.orderBy("_part")) - F.col("_rows")
    runs = runs.select(*groups, "_part", (F.col("_first") - before).alias("_start"), F.sum("_rows").over(group).alias("_group_rows"))
    same = part == F.col("_part")
    for c, g in zip(by, groups):
        same &= F.col(c).eqNullSafe(F.col(g))
    counted = [F.col("_group_rows").alias(size)] if size else []
    return rows.join(runs, same).select(*kept, (F.col("_row") - F.col("_start")).alias(name), *counted)


def is_held_out(doc_id: str) -> Column:
    """True for the third of the documents that no classifier may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Text and label of at most ``rows`` labelled documents outside the held-out third.

    The sample is chosen by a hash of the id, so it is the same in every run.
    Only its ids and labels are broadcast, at most ``rows`` of them; the texts
    of the corpus are not shuffled. Rows without a label are left out.
    """
    chosen = (
        labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label"))
        .filter(F.col("label").isNotNull() & F.col("_id").isNotNull() & ~is_held_out("_id"))
        .distinct()
        .orderBy(F.xxhash64("_id"), "_id", "label")
        .limit(rows)
    )
    texts = docs.select("doc_id", "text")
    return texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("doc_id", "text", "label")


def words_of(text: str) -> Column:
    """The words of a text column, cut at ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+"), "")
