"""Cutting marked-up transcripts into speaking turns.

A turn begins at a line ``<SPEAKER ...>`` and ends before the next such line or
``<CHAPTER ...>``. To find the tag above a line, files are cut into blocks of a
fixed number of bytes: tags are carried down inside each block, and the last tag of
each block is carried on to the blocks after it. So no task reads a whole large file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parlex.functions import text as T
from parlex.sources.tables import once_per_line

BLOCK_BYTES = 1 << 20


def attribute(tag: Column, name: str) -> Column:
    """The quoted value of an attribute; null if the tag has none."""
    return F.when(tag.contains(f' {name}="'), F.regexp_extract(tag, f' {name}="([^"]*)"', 1))


def speaking_turns(lines: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``file, offset, chapter_no, name, lang, words``: one row for each turn, at the offset of its tag.

    ``lines`` has ``file``, ``offset`` and ``text``, repeats allowed. ``words`` counts the words
    outside tag lines. Lines before the first turn of a chapter belong to none.
    """
    tag = T.markup_tag("text")
    opens = F.coalesce(tag.rlike("^<(SPEAKER|CHAPTER)[ \t>]"), F.lit(False))
    lines = once_per_line(
        lines, F.when(opens, tag).alias("tag"), F.when(tag.isNull(), F.size(T.words("text"))).otherwise(0).alias("words")
    ).withColumn("block", F.floor(F.col("offset") / block_bytes))
    chapter = F.when(F.col("tag").startswith("<CHAPTER"), F.regexp_extract("tag", " ID=([0-9]+)", 1))
    above = Window.partitionBy("file", "block").orderBy("offset")
    opened = F.when(F.col("tag").isNotNull(), F.struct("offset", "tag"))
    pieces = (
        lines.select(
            "file",
            "block",
            "words",
            F.last(opened, ignorenulls=True).over(above).alias("opened"),
            F.last(F.when(chapter != "", chapter.try_cast("bigint")), ignorenulls=True).over(above).alias("chapter"),
        )
        .groupBy("file", "block", "opened", "chapter")
        .agg(F.sum("words").alias("words"))
    )
    numbered = F.when(F.col("chapter").isNotNull(), F.struct("opened", "chapter"))
    ends = pieces.groupBy("file", "block").agg(F.max("opened").alias("last"), F.max(numbered).alias("numbered"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(
        "file",
        "block",
        F.last("last", ignorenulls=True).over(before).alias("last"),
        F.last("numbered.chapter", ignorenulls=True).over(before).alias("last_chapter"),
    )
    turns = (
        pieces.join(carried, ["file", "block"])
        .select("file", F.coalesce("opened", "last").alias("opened"), F.coalesce("chapter", "last_chapter").alias("chapter"), "words")
        .filter(F.col("opened.tag").startswith("<SPEAKER"))
        .groupBy("file", "opened")
        .agg(F.max("chapter").alias("chapter_no"), F.sum("words").alias("words"))
    )
    tag = F.col("opened.tag")
    return turns.select(
        "file",
        "opened.offset",
        "chapter_no",
        T.clean_name(attribute(tag, "NAME")).alias("name"),
        F.lower(attribute(tag, "LANGUAGE")).alias("lang"),
        "words",
    )
