"""Exact near-duplicate detection over sets of shingles.

Pipeline, all DataFrame operations:

1. Files with identical shingle sets are collapsed to one representative,
   using an order-independent fingerprint (set size and the parity of two
   hashes). This keeps every later step from generating pairs among copies.
2. All shingles are put in one order, the rarest first. Two sets of ``n`` and
   ``m >= n`` shingles with a Jaccard index of at least ``t`` share ``t * m`` of
   them or more, so the first ``n - ceil(t * n) + 1`` shingles of each have one in
   common. Only these are joined, and a rare shingle has few partners. The first
   ``k`` shingles more have ``k`` more in common, which rules out most chance partners.
3. Every candidate pair is verified by an exact intersection count (a join on
   the shingle), and the exact Jaccard index is reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parlex.operators.graph import connected_components
from parlex.session import materialize, materialize_by


def set_sizes(sets: DataFrame) -> DataFrame:
    """``file, size``: the number of items of each file."""
    return sets.groupBy("file").agg(F.count(F.lit(1)).alias("size"))


def collapse_identical(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``sets``: distinct ``file, item``. Returns ``(representatives, members)``.

    ``representatives``: ``file, item`` for one file per identical set.
    ``members``: ``file, rep, size`` mapping every file to its representative,
    checkpointed, since it is read several times downstream.
    """
    prints = sets.groupBy("file").agg(
        F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("item")).alias("s1"), F.bit_xor(F.xxhash64(F.lit(1), "item")).alias("s2")
    )
    prints = materialize(prints)
    reps = prints.groupBy("size", "s1", "s2").agg(F.min("file").alias("rep"))
    members = materialize(prints.join(reps, ["size", "s1", "s2"]).select("file", "rep", "size"))
    return sets.join(members.filter(F.col("file") == F.col("rep")).select("file"), "file", "left_semi"), members


def rarest_items(sets: DataFrame, threshold: float, spare: float = 0.0, bins: int = 16) -> DataFrame:
    """``file, item, size``: of each set the items that a set as similar as ``threshold`` must share one of.

    With ``spare``, that share of the set is taken in addition, and as many items more must be shared.

    An item's place in the common order is the number of files that have it,
    then a bin of its hash. Where a file's share ends is read off the number of
    its items per place, so no task has to sort all items of one large file. The
    last place is taken as a whole. Items that only one file has come first and lead
    nowhere, so they are only counted.
    """
    files = F.count(F.lit(1)).over(Window.partitionBy("item"))
    place = F.struct("files", F.pmod(F.xxhash64("item"), F.lit(bins)).alias("bin"))
    placed = sets.select("file", "item", files.alias("files")).filter("files > 1").select("file", "item", place.alias("place"))
    placed = materialize_by(placed, "file")
    per_place = placed.groupBy("file", "place").agg(F.count(F.lit(1)).alias("n")).join(set_sizes(sets), "file")
    whole = Window.partitionBy("file")
    alone = F.col("size") - F.sum("n").over(whole)
    before = alone + F.sum("n").over(whole.orderBy("place")) - F.col("n")
    # The small deduction keeps rounding from making the share too short.
    needed = F.col("size") - F.ceil(F.col("size") * threshold - 1e-6) + 1 + F.floor(F.col("size") * spare)
    taken = per_place.select("file", "place", "size", before.alias("before")).filter(F.col("before") < needed)
    ends = taken.groupBy("file", "size").agg(F.max("place").alias("end"))
    return placed.join(ends, "file").filter("place <= end").select("file", "item", "size")


def candidate_pairs(sets: DataFrame, threshold: float, spare: float = 0.1) -> DataFrame:
    """Pairs ``a < b`` of files that may reach ``threshold``; no pair that does is missing.

    A few rare items in common are not enough: the smaller set's ``spare`` must be shared, too.
    """
    index = rarest_items(sets, threshold, spare)
    left = index.select(F.col("file").alias("a"), "item", F.col("size").alias("na"))
    right = index.select(F.col("file").alias("b"), "item", F.col("size").alias("nb"))
    fits = F.least("na", "nb") >= F.greatest("na", "nb") * threshold - 1e-6
    met = left.join(right, "item").filter((F.col("a") < F.col("b")) & fits)
    shared = met.groupBy("a", "b", F.least("na", "nb").alias("least")).agg(F.count(F.lit(1)).alias("shared"))
    return shared.filter(F.col("shared") > F.floor(F.col("least") * spare)).select("a", "b")


def exact_jaccard(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``a, b, shared, similarity``: the number of items in both sets of a pair, and the exact Jaccard index."""
    sizes = set_sizes(sets)
    second = sets.join(pairs.select(F.col("b").alias("file")).distinct(), "file", "left_semi")
    inter = (
        pairs.join(sets.select(F.col("file").alias("a"), "item"), "a")
        .join(second.select(F.col("file").alias("b"), "item"), ["b", "item"])
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    sa = sizes.select(F.col("file").alias("a"), F.col("size").alias("na"))
    sb = sizes.select(F.col("file").alias("b"), F.col("size").alias("nb"))
    return inter.join(sa, "a").join(sb, "b").select(
        "a", "b", "shared", (F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared"))).alias("similarity")
    )


def similar_pairs(sets: DataFrame, threshold: float = 0.8) -> DataFrame:
    """All pairs ``a < b`` with Jaccard at least ``threshold``: ``shared`` items and the exact index.

    Exact copies are linked to each other with similarity 1; those pairs are
    part of the result, so their number is the size of the output.
    """
    reps, members = collapse_identical(materialize_by(sets, "file", distinct=True))
    verified = exact_jaccard(materialize(candidate_pairs(reps, threshold)), reps).filter(F.col("similarity") >= threshold)
    ma = members.select(F.col("rep").alias("a"), F.col("file").alias("fa"))
    mb = members.select(F.col("rep").alias("b"), F.col("file").alias("fb"))
    across = verified.join(ma, "a").join(mb, "b").select("fa", "fb", "shared", "similarity")
    copies = (
        members.alias("x")
        .join(members.alias("y"), F.col("x.rep") == F.col("y.rep"))
        .filter(F.col("x.file") != F.col("y.file"))
        .select(F.col("x.file").alias("fa"), F.col("y.file").alias("fb"), F.col("x.size").alias("shared"), F.lit(1.0).alias("similarity"))
    )
    allp = across.union(copies)
    return allp.select(
        F.least("fa", "fb").alias("a"), F.greatest("fa", "fb").alias("b"), "shared", "similarity"
    ).distinct()


def first_partners(index: DataFrame) -> DataFrame:
    """Pairs ``a < b``: for each item of ``index(file, item, size)``, its first file with each of the others."""
    firsts = index.groupBy("item").agg(F.min("file").alias("a"))
    return index.join(firsts, "item").filter("a < file").select("a", F.col("file").alias("b")).distinct()


def partners_across(index: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """Pairs of files that share an item of ``index`` but not their component in ``groups(node, component)``.

    Items lead from a file to other components first and only from there to their files,
    so files of one component never meet, however many share an item.
    """
    known = index.join(groups, F.col("file") == F.col("node"), "left")
    known = materialize(known.select("item", "file", "size", F.coalesce("component", "file").alias("home")))
    others = known.select("item", F.col("home").alias("other")).distinct()
    there = known.select("item", F.col("home").alias("other"), F.col("file").alias("b"), F.col("size").alias("nb"))
    met = known.join(others, "item").filter("home < other").join(there, ["item", "other"])
    fits = F.least("size", "nb") >= F.greatest("size", "nb") * threshold - 1e-6
    return met.filter(fits).select(F.least("file", "b").alias("a"), F.greatest("file", "b").alias("b")).distinct()


def similarity_links(sets: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Edges ``a, b`` whose connected components equal those of the similarity graph.

    Every copy is linked to its representative. Representatives are first compared with one
    file for each item they share, which joins most near copies. After that only files
    of different components are compared, so a group of near copies costs about as many
    comparisons as it has files, not as many as it has pairs.
    """
    reps, members = collapse_identical(materialize_by(sets, "file", distinct=True))
    index = materialize(rarest_items(reps, threshold))

    def verified(pairs: DataFrame) -> DataFrame:
        return materialize(exact_jaccard(materialize(pairs), reps).filter(F.col("similarity") >= threshold).select("a", "b"))

    near = verified(first_partners(index))
    groups = connected_components(sets.sparkSession, near)
    far = verified(partners_across(index, groups, threshold))
    copies = members.filter(F.col("file") != F.col("rep")).select(F.col("file").alias("a"), F.col("rep").alias("b"))
    return near.union(far).union(copies)
