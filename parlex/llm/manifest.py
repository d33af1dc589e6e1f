"""A Merkle tree over the rows of a dataset, with a proof for each row.

Every row has a digest. The rows of a group, such as a source, form a tree in
which each node is the digest of up to three nodes below it; the groups' roots
form a last tree, whose root stands for the dataset. A row's proof is enough to
compute that root again, so anyone who has the root can check a single row.

Builders take aligned runs of nodes and log every node when it is complete, which
is postorder. Where a node lies in such a log follows from the sizes of the
subtrees before it, so the siblings of a proof are read by their position.

A proof is text: one step for each level from the row to the root, separated by
spaces. A step is the digests of the node's siblings, with ``*`` for the node.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from parlex.llm.common import numbered, saved

FAN = 3
HEIGHT = 6
RUN = FAN**HEIGHT
PROOF = "subroot string, root string, proof string"


def row_digest(*values: Column | str) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and its text; ``-`` for null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a row's digest and its proof lead to."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    steps = F.filter(F.split(proof, " "), lambda step: step != "")
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.replace(step, F.lit("*"), node), 256))


def height_of(size: int) -> int:
    """The levels above the leaves that a builder adds: up to the root, or to a full run of a larger tree."""
    return next(h for h in range(HEIGHT + 1) if FAN**h >= size or h == HEIGHT)


def completed(leaves: list[str], height: int) -> list[str]:
    """The log of a tree: its nodes in the order in which they are complete."""
    log: list[str] = []
    runs: list[list[str]] = [[] for _ in range(height + 1)]

    def add(level: int, node: str) -> None:
        log.append(node)
        runs[level].append(node)
        if len(runs[level]) == FAN:
            close(level)

    def close(level: int) -> None:
        run, runs[level] = runs[level], []
        add(level + 1, sha256("".join(run).encode()).hexdigest())

    for leaf in leaves:
        add(0, leaf)
    for level in range(height):
        if runs[level]:
            close(level)
    return log


def positions(level: int, leaves: int, height: int) -> np.ndarray:
    """Where the nodes of a level lie in the log of a tree: after all nodes that were complete before them."""
    first = np.arange(0, leaves, FAN**level)
    last = np.minimum(first + FAN**level, leaves)
    under = sum(-(-last // FAN**below) for below in range(level + 1))
    return under + sum(first // FAN**above for above in range(level + 1, height + 1)) - 1


def proofs(log: list[str], leaves: int, height: int, above: str) -> list[str]:
    """The proof of each leaf, where ``above`` is that of the tree's root."""
    found = [above]
    for level in reversed(range(height)):
        nodes = [log[i] for i in positions(level, leaves, height)]
        steps = []
        for i in range(len(nodes)):
            start = i - i % FAN
            own = "".join(nodes[start:i]) + "*" + "".join(nodes[i + 1 : start + FAN])
            steps.append(f"{own} {found[i // FAN]}".rstrip())
        found = steps
    return found


def build(nodes: DataFrame, by: Sequence[str]) -> list[DataFrame]:
    """The trees of all groups, level of builders by level: each row holds a run's log and, as ``leaf``, its top node."""
    levels = [nodes]
    schema = StructType([*nodes.select(*by, "number", "size", "leaf").schema])
    schema = schema.add("log", ArrayType(StringType()))

    def logged(run: pa.Table) -> pa.Table:
        run = run.sort_by("number")
        size = run["size"][0].as_py()
        log = completed(run["leaf"].to_pylist(), height_of(size))
        own = {c: run[c].slice(0, 1) for c in by}
        return pa.table(own | {"number": [run["number"][0].as_py() // RUN], "size": [-(-size // RUN)], "leaf": [log[-1]], "log": [log]})

    while len(levels) == 1 or not levels[-1].filter("size > 1").isEmpty():
        runs = levels[-1].select(*by, "number", "size", "leaf", F.floor(F.col("number") / RUN).alias("run"))
        levels.append(saved(runs.groupBy(*by, "run").applyInArrow(logged, schema), "tree"))
    return levels


def descend(levels: list[DataFrame], tops: DataFrame, by: Sequence[str]) -> DataFrame:
    """The rows of the first level with the columns of ``PROOF``; ``tops`` is the last level with them."""

    def extended(nodes: pa.Table, top: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("number").drop_columns(["run"])
        height = height_of(nodes["size"][0].as_py())
        above = {c: top[c][0].as_py() for c in ("subroot", "root", "proof")}
        found = proofs(top["log"][0].as_py(), len(nodes), height, above["proof"])
        for name in ("subroot", "root"):
            nodes = nodes.append_column(name, pa.array([above[name]] * len(nodes), pa.string()))
        return nodes.append_column("proof", pa.array(found, pa.string()))

    for nodes in reversed(levels[:-1]):
        schema = StructType([*nodes.schema, *StructType.fromDDL(PROOF)])
        left = nodes.withColumn("run", F.floor(F.col("number") / RUN)).groupBy(*by, "run")
        right = tops.select(*by, F.col("number").alias("run"), "log", "subroot", "root", "proof").groupBy(*by, "run")
        tops = left.cogroup(right).applyInArrow(extended, schema)
    return tops


def with_proofs(rows: DataFrame, group: str, key: str) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof``, which replace columns of those names.

    ``rows`` has the digest of each row in ``leaf``. A group's leaves are in the
    order of ``key`` (equal ones in that of ``leaf``), groups in their own order, each with
    nulls first. A group of one row has that row's digest as its root. An empty table
    gives no rows. No task holds more than a run of nodes, however large a group is.
    """
    others = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    rows = rows.select(F.col(group).alias("group"), F.col(key).alias("key"), "leaf", F.struct(*others).alias("kept"))
    order = ["group", "key", "leaf"]
    leaves = numbered(rows.repartitionByRange(*order).sortWithinPartitions(*order), ["group"], "number", "size")
    trees = build(leaves.drop("key"), ["group"])
    groups = numbered(trees[-1].repartitionByRange("group").sortWithinPartitions("group"), [], "number", "size")
    # The groups' own logs make way for that of the tree above them.
    whole = build(groups.withColumnRenamed("log", "own_log"), [])
    root = whole[-1].select("*", F.lit(None).cast("string").alias("subroot"), F.col("leaf").alias("root"), F.lit("").alias("proof"))
    tops = descend(whole, root, []).select(
        "group", F.lit(0).cast("long").alias("number"), F.col("own_log").alias("log"), F.col("leaf").alias("subroot"), "root", "proof"
    )
    return descend(trees, tops, ["group"]).select("kept.*", "subroot", "root", "proof")
