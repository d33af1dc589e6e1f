"""Near-duplicate documents by SimHash fingerprints, searched with vantage-point trees.

The distance between two fingerprints is the number of bits in which they
differ. A vantage-point tree splits fingerprints by their distance to a chosen
one: those within the median radius go to the near side, the rest to the far
side. By the triangle inequality, two fingerprints at most ``reach`` apart that
lie on different sides are both within ``reach`` of the boundary, so copying
the near side's boundary rows to the far side is enough to find every pair.

The upper levels deal the fingerprints out to shards, one task each. There is
one tree for each of ``reach + 1`` parts of the bits. Fingerprints that link are
equal in one part at least, so that part's tree has no boundary to copy and each
fingerprint goes to one shard of each tree. Only where very many fingerprints
are equal in a part does the tree go on with whole fingerprints and boundaries.

Inside a shard the same splitting goes on until few rows are left, which
are compared directly. No pair is lost and no pair is written out: a shard
returns one edge for each fingerprint that joins a component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from parlex.llm.common import saved
from parlex.llm.components import Forest, connected_components

SHARD_SIZE = 2_000
SAMPLE = 40_000
LEAST_SAMPLE = 8
DIRECT = 1 << 20
SEED = 42
ALL_BITS = np.uint64(2**64 - 1)


def fingerprint(text: str | None, words_per_shingle: int) -> int:
    """The SimHash of one text; 0 for null and for texts without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    width = min(words_per_shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    count = len(words) - width + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 1 << 14):
        part = hashes[start : start + (1 << 14)].view(np.uint8)
        ones += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = 4) -> DataFrame:
    """``(doc_id, code)`` for every row of ``docs``; the code is the fingerprint as a long."""

    @pandas_udf("long")
    def code(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words_per_shingle) for t in texts], dtype="int64")

    return docs.select("doc_id", code("text").alias("code"))


def distance(codes: np.ndarray, other) -> np.ndarray:
    return np.bitwise_count(codes ^ other)


def split_radius(distances: np.ndarray) -> int | None:
    """The median distance, lowered if nothing would lie beyond it; None if all are equal."""
    if distances.size == 0 or distances.min() == distances.max():
        return None
    return min(int(np.median(distances)), int(distances.max()) - 1)


def parts(reach: int) -> list[np.uint64]:
    """Masks that cut the 64 bits into ``reach + 1`` parts; at most ``reach`` changed bits leave one of them equal."""
    edges = [64 * i // (reach + 1) for i in range(reach + 2)]
    return [np.uint64((1 << high) - (1 << low)) for low, high in pairwise(edges)]


def build_tree(sample: np.ndarray, mask: np.uint64, reach: int, enough: int, numbers: Iterator[int]):
    """A tree of ``(vantage, mask, radius, reach, near, far)`` with the numbers of shards as its leaves.

    It splits by the bits of ``mask`` while they differ, then by all bits, until ``enough`` of the sample are left.
    """
    if sample.size > enough:
        for bits, overlap in ((mask, 0), (ALL_BITS, reach)):
            away = distance(sample & bits, sample[0] & bits)
            radius = split_radius(away)
            if radius is not None:
                halves = sample[away <= radius][::-1], sample[away > radius]
                return sample[0] & bits, bits, radius, overlap, *(build_tree(half, mask, reach, enough, numbers) for half in halves)
    return next(numbers)


def sides(codes: np.ndarray, home: np.ndarray, vantage, radius: int, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For the near and the far side: the rows that go there, and which of them are at home there.

    A row is at home on one side. Home rows visit the far side only, which
    finds each pair once; rows that are visitors already go wherever a partner may be.
    """
    away = distance(codes, vantage).astype(np.int16)
    inside = away <= radius
    yield np.flatnonzero(inside | (~home & (away <= radius + reach))), home & inside
    yield np.flatnonzero(away > radius - reach), home & ~inside


def route(tree, codes: np.ndarray, rows: np.ndarray, home: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Every shard that rows go to, with the rows and whether they are at home there."""
    if not isinstance(tree, tuple):
        yield tree, rows, home
        return
    vantage, bits, radius, overlap, *children = tree
    for child, (went, at_home) in zip(children, sides(codes & bits, home, vantage, radius, overlap), strict=True):
        if went.size:
            yield from route(child, codes[went], rows[went], at_home[went])


def close_pairs(codes: np.ndarray, rows: np.ndarray, home: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows at most ``reach`` bits apart of which one at least is at home."""
    at_home = np.flatnonzero(home)
    if not at_home.size:
        return
    vantage = codes[at_home[at_home.size // 2]]
    radius = split_radius(distance(codes[at_home], vantage)) if at_home.size * codes.size > DIRECT else None
    if radius is None:
        step = max(1, DIRECT // codes.size)
        for part in (at_home[i : i + step] for i in range(0, at_home.size, step)):
            a, b = np.nonzero(distance(codes[part][:, None], codes[None, :]) <= reach)
            yield rows[part[a]], rows[b]
        return
    for went, now_home in sides(codes, home, vantage, radius, reach):
        yield from close_pairs(codes[went], rows[went], now_home[went], reach)


def fingerprint_components(codes: DataFrame, reach: int = 4) -> DataFrame:
    """``(code, component)`` for each distinct fingerprint in ``codes(doc_id, code)``.

    Fingerprints link when they differ in ``reach`` bits or fewer. The component is the
    smallest doc_id reachable. Equal fingerprints are merged first, with
    partial aggregation, so a group of copies of any size is one row.
    """
    spark = codes.sparkSession
    distinct = saved(codes.groupBy("code").agg(F.min("doc_id").alias("id")).filter("id is not null"), "codes")
    chosen = distinct.orderBy(F.xxhash64("code"), "code").limit(SAMPLE).select("code").toPandas()["code"]
    sample, numbers = chosen.to_numpy(np.int64).view(np.uint64), count()
    enough = max(LEAST_SAMPLE, SHARD_SIZE * sample.size // max(1, distinct.count()))
    trees = spark.sparkContext.broadcast([build_tree(sample, mask, reach, enough, numbers) for mask in parts(reach)])

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["code"].to_numpy(np.int64).view(np.uint64)
            start = np.arange(len(batch)), np.ones(len(batch), bool)
            for tree in trees.value if len(batch) else ():
                shards, rows, home = zip(*route(tree, values, *start), strict=True)
                went = batch.iloc[np.concatenate(rows)]
                yield went.assign(home=np.concatenate(home), shard=np.repeat(shards, [len(r) for r in rows]))

    def join(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        ids, forest = group["id"].to_numpy(), Forest(len(group))
        values = group["code"].to_numpy(np.int64).view(np.uint64)
        for a, b in close_pairs(values, np.arange(len(group)), group["home"].to_numpy(bool), reach):
            forest.link(a, b)
        roots = forest.roots()
        joined = np.flatnonzero(roots != np.arange(len(group)))
        return pd.DataFrame({"a": ids[joined], "b": ids[roots[joined]]})

    dealt = distinct.mapInPandas(deal, "code long, id long, home boolean, shard int")
    edges = dealt.groupBy("shard").applyInPandas(join, "a long, b long")
    return distinct.join(connected_components(edges), F.col("id") == F.col("node"), "left").select(
        "code", F.coalesce("component", "id").alias("component")
    )


def near_duplicates(docs: DataFrame, words_per_shingle: int = 4, reach: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row for each row of ``docs``.

    Texts are lower-cased (A to Z) and cut into words at ASCII white space. A
    text with fewer words than a shingle is one shingle; null, empty and blank
    texts have the fingerprint zero and link like any other. Repeated rows are
    returned as often as they occur. Rows without a doc_id get the component of
    their fingerprint, which is null if no row with an id shares it.
    """
    codes = saved(fingerprints(docs, words_per_shingle), "fingerprints")
    return codes.join(fingerprint_components(codes, reach), "code", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id")
    )


def without_near_duplicates(docs: DataFrame, words_per_shingle: int = 4, reach: int = 4) -> DataFrame:
    """The rows of ``docs`` whose doc_id is the smallest of its component, and those without an id."""
    drop = near_duplicates(docs, words_per_shingle, reach).filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(drop, "doc_id", "left_anti").select(docs.columns)
