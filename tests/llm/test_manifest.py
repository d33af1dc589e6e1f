"""Proofs of a dataset's rows, against a tree that is built node by node. Rows are made up."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from parlex.llm import manifest


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each leaf the steps of its proof."""
    steps = [[] for _ in leaves]
    nodes = [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for start in range(0, len(nodes), 3):
            run = [n for n, _ in nodes[start : start + 3]]
            for place, (_, under) in enumerate(nodes[start : start + 3]):
                for i in under:
                    steps[i].append("".join([*run[:place], "*", *run[place + 1 :]]))
            above.append((digest(*run), [i for _, under in nodes[start : start + 3] for i in under]))
        nodes = above
    return nodes[0][0], steps


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 3, "": 1, "b": 2300, "é": 730, "z": 729}, {f"s{i:03}": 1 for i in range(800)}])
def test_proofs_equal_those_of_a_tree_built_node_by_node(spark, sizes):
    rows = [(g, None if i == 5 else i, digest(str(g), str(i)), "x", i) for g, n in sizes.items() for i in range(n)]
    rows.append(rows[-1])
    found = manifest.with_proofs(spark.createDataFrame(rows, "source string, k long, leaf string, root string, _log int"), "source", "k")
    order = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    parts = {g: sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] or 0, r[2])) for g in order}
    trees = {g: tree([r[2] for r in part]) for g, part in parts.items()}
    root, tops = tree([trees[g][0] for g in order])
    expected = sorted(
        (r[2], trees[g][0], root, " ".join([*steps, *top]), r[4])
        for g, top in zip(order, tops)
        for r, steps in zip(parts[g], trees[g][1])
    )
    found = found.withColumn("folded", manifest.folded("leaf", "proof")).collect()
    # Of two equal rows either may take the first place.
    assert sorted((r.leaf, r.subroot, r.root, r.proof, r._log) for r in found) == expected
    assert all(r.folded == root for r in found)


def test_a_changed_row_leads_to_another_root(spark):
    docs = spark.range(50).selectExpr("id", "'s' AS source", "CAST(NULL AS string) AS lang", "concat('text é ', id) AS text")
    rows = docs.withColumn("leaf", manifest.row_digest("id", "source", "lang", "text"))
    first = next(r for r in rows.collect() if r.id == 10)
    assert first.leaf == digest("2:10", "1:s", "-", "10:text é 10")
    found = manifest.with_proofs(rows, "source", "id")
    changed = manifest.row_digest("id", "source", "lang", F.when(F.col("id") == 7, "other").otherwise(F.col("text")))
    assert [r.id for r in found.filter(manifest.folded(changed, "proof") != F.col("root")).collect()] == [7]


def test_an_empty_table_has_no_proofs(spark):
    found = manifest.with_proofs(spark.createDataFrame([], "source string, k long, leaf string"), "source", "k")
    assert found.count() == 0 and {"subroot", "root", "proof"} <= set(found.columns)
