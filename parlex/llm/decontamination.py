"""Documents that contain passages of a benchmark, found with spaced seeds.

A seed is a mask over consecutive words of which only some count, so a passage
with replaced words still shares seeds with the original. Seeds that meet are
checked around the hit: both texts are laid over each other at that offset and
compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlex.llm.common import saved

#: Which of the consecutive words count (1) and which may differ (0).
MASKS = ("11101011", "110110011", "1011100101")
FILTER_WORDS = 1 << 15
MISMATCH_COST = 3
ENOUGH = 12


def tokens(text: str) -> Column:
    """Hashes of the words of a text: runs of letters and digits, in lower case; none for null."""
    words = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.array_remove(words, ""), lambda word: F.xxhash64(word))


def seeded(rows: DataFrame, keep: list[str]) -> tuple[DataFrame, list[Column]]:
    """One row per word position of ``tokens``, and for each mask the hash of its words (null at the end)."""
    span = max(map(len, MASKS))
    shifted = [F.slice("tokens", i + 1, F.greatest(F.size("tokens"), F.lit(1))).alias(f"w{i}") for i in range(span)]
    views = rows.select(*keep, F.posexplode(F.arrays_zip(*shifted)).alias("position", "w"))
    seeds = []
    for number, mask in enumerate(MASKS):
        used = [F.col(f"w.w{i}") for i, bit in enumerate(mask) if bit == "1"]
        seeds.append(F.when(used[-1].isNotNull(), F.xxhash64(F.lit(number), *used)))
    return views, seeds


def bit_of(seed: Column) -> tuple[Column, Column]:
    """Where the filter keeps a seed: the number of its long, and the bit in it."""
    return F.pmod(F.shiftright(seed, 6), F.lit(FILTER_WORDS)).cast("int"), F.call_function(
        "shiftleft", F.lit(1).cast("long"), seed.bitwiseAND(F.lit(63)).cast("int")
    )


def seed_filter(seeds: DataFrame) -> Column:
    """A bitmap of fixed size over all ``seed`` values, as a scalar subquery.

    It only spares the join seeds that the benchmark does not have; a large
    benchmark fills it and makes the join larger, not wrong.
    """
    spark = seeds.sparkSession
    at, bit = bit_of(F.col("seed"))
    set_bits = seeds.select(at.alias("at"), bit.alias("bit"))
    every = spark.range(FILTER_WORDS).select(F.col("id").cast("int").alias("at"), F.lit(0).cast("long").alias("bit"))
    words = set_bits.union(every).groupBy("at").agg(F.bit_or("bit").alias("bits"))
    return words.agg(F.array_sort(F.collect_list(F.struct("at", "bits"))).alias("all")).select("all.bits").scalar()


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, matched_words, item_words)``: documents with a passage of a benchmark item.

    An overlap counts if its matching words less three for each differing word
    come to 12, or to three fifths of the item's words if that is less. Items of
    equal words are reported under their smallest item_id. Case, punctuation and
    white space do not matter. Items shorter than the shortest mask (8 words) are
    too common to search for. Null texts and rows without an id match nothing.
    """
    items = benchmark.filter("item_id is not null").select("item_id", tokens("text").alias("tokens"))
    items = saved(items.groupBy("tokens").agg(F.min("item_id").alias("item_id")), "items")
    views, seeds = seeded(items, ["item_id"])
    wanted = views.select("item_id", F.col("position").alias("item_position"), F.explode(F.array(*seeds)).alias("seed"))
    wanted = saved(wanted.filter("seed is not null"), "seeds")
    bitmap = seed_filter(wanted)

    def may_match(seed: Column) -> Column:
        at, bit = bit_of(seed)
        return F.coalesce(F.get(bitmap, at).bitwiseAND(bit) != 0, F.lit(False))

    texts = docs.select("doc_id", "text").filter("doc_id is not null")
    views, seeds = seeded(texts.select("doc_id", tokens("text").alias("tokens")), ["doc_id"])
    likely = views.select("doc_id", "position", F.array(*(F.when(may_match(s), s) for s in seeds)).alias("seeds"))
    hits = likely.select("doc_id", "position", F.explode(F.array_compact("seeds")).alias("seed")).join(wanted, "seed")
    offsets = hits.select("doc_id", "item_id", (F.col("position") - F.col("item_position")).alias("offset")).distinct()

    # Only documents with a hit are read again, and compared around their hits.
    laid = offsets.join(items.withColumnRenamed("tokens", "item"), "item_id")
    laid = laid.groupBy("doc_id").agg(F.collect_set(F.struct("item_id", "offset", "item")).alias("laid"))
    both = texts.join(laid, "doc_id").select("doc_id", tokens("text").alias("tokens"), "laid")
    return (
        both.select("doc_id", F.explode(F.transform("laid", lambda x: overlap(F.col("tokens"), x))).alias("o"))
        .select("doc_id", "o.*")
        .filter(F.col("score") >= F.least(F.lit(ENOUGH), F.ceil(F.col("item_words") * 0.6)))
        .groupBy("doc_id", "item_id", "item_words")
        .agg(F.max("matched").alias("matched_words"))
        .select("doc_id", "item_id", "matched_words", "item_words")
    )


def overlap(words: Column, laid: Column) -> Column:
    """Compare an item with the words it lies over; ``score`` is that of the best stretch."""
    skipped = F.greatest(F.lit(0), -laid.offset)
    under = F.slice(words, F.greatest(F.lit(0), laid.offset) + 1, F.size(laid.item) - skipped)
    over = F.slice(laid.item, skipped + 1, F.greatest(F.size(under), F.lit(0)))
    same = F.zip_with(under, over, lambda a, b: (a == b).cast("int"))
    start = F.struct(F.lit(0).alias("now"), F.lit(0).alias("best"))

    def step(state: Column, match: Column) -> Column:
        now = F.greatest(F.lit(0), state.now + match * (1 + MISMATCH_COST) - MISMATCH_COST)
        return F.struct(now.alias("now"), F.greatest(state.best, now).alias("best"))

    return F.struct(
        laid.item_id.alias("item_id"),
        F.size(laid.item).alias("item_words"),
        F.aggregate(same, F.lit(0), lambda total, match: total + match).alias("matched"),
        F.aggregate(same, start, step, lambda state: state.best).alias("score"),
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no passage of the benchmark."""
    found = contaminated_documents(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
