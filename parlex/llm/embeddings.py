"""Near-duplicate embeddings, found through balanced binary codes.

Iterative quantisation rotates the principal components of a sample so that the
signs of the rotated values lose as little as possible. The signs of a vector are
its code. Each of several tables files the codes under a few of their bits, so two
close vectors, whose codes differ in few bits, share a bucket of some table. How
many bits and tables that takes is measured on pairs just as close as asked for.
Inside the buckets the original vectors decide by their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlex.llm.common import saved
from parlex.llm.components import Forest, connected_components

SAMPLE = 10_000
LEARNED_ROTATIONS = 2
TABLE_BITS = 12
MAX_TABLES = 32
RECALL = 0.999
BLOCK = 2_000
GROUP_ROWS = 20_000


def usable(vector: np.ndarray | None) -> bool:
    """Whether a vector has a direction: no nulls, only finite components, not all zero."""
    if vector is None or not len(vector):
        return False
    values = np.asarray(vector, np.float64)
    return bool(np.isfinite(values).all() and values.any())


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def learn_rotation(sample: np.ndarray, seed: int, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """The mean of unit vectors and a projection whose signs are the code."""
    mean = sample.mean(axis=0)
    _, directions = np.linalg.eigh((sample - mean).T @ (sample - mean))
    values = (sample - mean) @ directions
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=directions.shape))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.sign(values @ rotation).T @ values)
        rotation = (left @ right).T
    return mean, directions @ rotation


def pairs_at(sample: np.ndarray, similarity: float, seed: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of unit vectors whose cosine is ``similarity``, and the kind of each.

    Pairs of kind 0 differ in the direction of another vector of the sample, those of kind 1 in any.
    """
    draw = np.random.default_rng(seed)
    a = sample[draw.integers(0, len(sample), SAMPLE)]
    toward = draw.normal(size=a.shape)
    toward[::2] = sample[draw.integers(0, len(sample), len(a[::2]))]
    across = toward - (toward * a).sum(axis=1, keepdims=True) * a
    length = np.linalg.norm(across, axis=1, keepdims=True)
    apart = length[:, 0] > 1e-9
    a, across, kind = a[apart], across[apart] / length[apart], np.arange(len(a))[apart] % 2
    cosine = np.clip(similarity, -1, 1)
    return a, cosine * a + np.sqrt(1 - cosine**2) * across, kind


def learn_tables(sample: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The mean of unit vectors and, for each table, the projection whose signs are its bucket.

    Takes the most bits with which at most ``MAX_TABLES`` tables find the share
    ``RECALL`` of each kind of pairs at the threshold, measured on vectors that
    the rotations were not learned from. If no number of bits does, one table
    without bits compares all vectors.
    """
    a, b, kind = pairs_at(sample[1::2] if len(sample) > 1 else sample, similarity)
    dimensions, rotations = sample.shape[1], []
    for width in range(min(TABLE_BITS, dimensions), 0, -2):
        tables, found = [], np.zeros(len(a), bool)
        while len(tables) < MAX_TABLES:
            rotation, place = divmod(len(tables), dimensions // width)
            if rotation == len(rotations):
                rotations.append(learn_rotation(sample[::2], rotation, 50 if rotation < LEARNED_ROTATIONS else 0))
            mean, projection = rotations[rotation]
            tables.append(projection[:, place * width : (place + 1) * width])
            found |= (((a - mean) @ tables[-1] > 0) == ((b - mean) @ tables[-1] > 0)).all(axis=1)
            if min((found[kind == k].mean() for k in np.unique(kind)), default=0) >= RECALL:
                return mean, np.stack(tables)
    return sample.mean(axis=0), np.zeros((1, dimensions, 0))


def table_keys(vectors: np.ndarray, mean: np.ndarray, tables: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """For each vector its bucket in every table; a bucket holds one label only."""
    buckets = ((vectors - mean) @ tables > 0) @ (1 << np.arange(tables.shape[2]))
    return (labels.astype(np.int64) << 24)[:, None] + (np.arange(len(tables)) << TABLE_BITS) + buckets.T


def in_cells(filed: DataFrame) -> DataFrame:
    """The rows of every pair of blocks of a bucket, dealt to cells of about ``GROUP_ROWS`` rows.

    A row is copied once for each block of its bucket, so the copies set the number of cells.
    """
    entries = filed.select(F.explode("keys").alias("key"))
    buckets = entries.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    blocks = saved(buckets.select("key", "n", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")), "buckets")
    copies = blocks.agg(F.sum(F.col("n") * F.col("blocks"))).first()[0] or 0
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = (
        filed.select("*", F.posexplode("keys").alias("table", "key"))
        .join(blocks.drop("n"), "key")
        .select("*", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("own"), other.alias("other"))
    )
    low, high = F.least("own", "other"), F.greatest("own", "other")
    cell = F.pmod(F.xxhash64("key", low, high), F.lit(copies // GROUP_ROWS + 1))
    return placed.withColumns({"low": low, "high": high, "cell": cell})


def linked_embeddings(vectors: DataFrame, similarity: float = 0.98) -> DataFrame:
    """``(vec_id, n_links, component_id)`` for each distinct row of ``vectors(vec_id, embedding, label)``.

    Vectors of the same label link when their cosine, in double precision, is
    ``similarity`` or more. ``n_links`` counts the other vectors linked
    directly, ``component_id`` is the smallest vec_id reachable by links.
    Vectors without a label or a direction (null, zero, or with a null or
    non-finite component) link with nothing, and only vectors of the same
    length can link. Identical rows count once.

    Equal vectors are merged before the search. Of the pairs just at the
    threshold, about one in a thousand may share no bucket. Buckets of any size are
    searched in blocks, which return a count and one edge per vector, not pairs.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "embedding", "label").distinct()
    merged = rows.filter("vec_id is not null and label is not null and embedding is not null")
    merged = merged.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    has_direction = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    merged = saved(merged.filter(has_direction & F.exists("embedding", lambda x: x != 0)), "vectors")

    learned = {}
    for size in [r.size for r in merged.select(F.size("embedding").alias("size")).distinct().collect()]:
        same_size = merged.filter(F.size("embedding") == size)
        sample = same_size.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("embedding").toPandas()["embedding"]
        sample = unit(np.stack(sample).astype(np.float64))
        learned[size] = learn_tables(sample, similarity)
    tables = spark.sparkContext.broadcast(learned)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["embedding"].map(len)):
                units = unit(np.stack(part["embedding"]).astype(np.float64))
                yield part.assign(keys=list(table_keys(units, *tables.value[size], part["label"].to_numpy())))

    filed = saved(
        merged.mapInPandas(file, "label int, embedding array<float>, id long, copies long, keys array<long>"), "filed"
    )
    placed = in_cells(filed)

    def search(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for (_, low, high), part in group.groupby(["key", "low", "high"], sort=False):
            if len(part) > 1:
                found += links_in(part.sort_values("id"), low != high, similarity)
        return pd.concat(found) if found else pd.DataFrame({"id": [], "root": [], "links": []})

    columns = ["cell", "key", "low", "high", "own", "table", "id", "copies", "embedding", "keys"]
    links = saved(placed.select(columns).groupBy("cell").applyInPandas(search, "id long, root long, links long"), "links")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    result = merged.join(counts, "id", "left").join(components, F.col("id") == F.col("node"), "left")
    result = result.select("label", "embedding", "id", "copies", "links", "component")
    return rows.join(result, ["label", "embedding"], "left").select(
        "vec_id",
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "id", "vec_id")).alias("component_id"),
    )


def links_in(part: pd.DataFrame, across: bool, similarity: float) -> list[pd.DataFrame]:
    """Links among the rows of one bucket, or only those between its two blocks.

    A pair that shares buckets of several tables is counted in the first of them.
    """
    vectors = [np.asarray(v, np.float64) for v in part["embedding"]]
    if len({len(v) for v in vectors}) > 1:
        sizes = part["embedding"].map(len)
        return [x for _, same in part.groupby(sizes) if len(same) > 1 for x in links_in(same, across, similarity)]
    units = unit(np.stack(vectors))
    a, b = np.nonzero(np.triu(units @ units.T >= similarity, 1))
    keys, table, own = np.stack(part["keys"]), int(part["table"].iloc[0]), part["own"].to_numpy()
    new = ~(keys[a, :table] == keys[b, :table]).any(axis=1)
    if across:
        new &= own[a] != own[b]
    a, b = a[new], b[new]
    if not a.size:
        return []
    copies, ids = part["copies"].to_numpy(), part["id"].to_numpy()
    links = np.bincount(a, copies[b], len(part)) + np.bincount(b, copies[a], len(part))
    forest = Forest(len(part))
    forest.link(a, b)
    linked = np.flatnonzero(links)
    return [pd.DataFrame({"id": ids[linked], "root": ids[forest.roots()[linked]], "links": links[linked].astype(np.int64)})]
