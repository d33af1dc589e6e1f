"""Graph jobs over the corpus: word transition rank and near-duplicate files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlex.operators import windows as W
from parlex.operators.graph import connected_components, pagerank
from parlex.operators.similarity import similar_pairs, similarity_links
from parlex.operators.tokens import words
from parlex.session import materialize
from parlex.sources.tables import corpus_lines, readable_lines


def word_follow_rank(spark: SparkSession, folder: str, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """PageRank of words on the graph of adjacent-word transitions within lines."""
    lines = corpus_lines(spark, folder)
    edges = (
        W.bigrams(lines)
        .groupBy(F.col("first").alias("src"), F.col("second").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )
    nodes = words(lines).select(F.col("word").alias("node")).distinct()
    ranks = pagerank(spark, edges, nodes, damping, tol)
    return ranks.select(F.col("node").alias("word"), "score")


def shingle_sets(spark: SparkSession, folder: str, size: int = 5) -> DataFrame:
    """``file, item``: each file's 5-word shingles (repeats add nothing to a set).

    Paths and shingles are given as 64-bit hashes, which are much shorter than their text.
    """
    shingles = W.shingles(readable_lines(spark, folder), size)
    return shingles.select(F.xxhash64("file").alias("file"), F.xxhash64("shingle").alias("item"))


def file_names(spark: SparkSession, folder: str) -> DataFrame:
    """``id, file``: the path behind each hash of :func:`shingle_sets`."""
    return readable_lines(spark, folder).select("file").distinct().select(F.xxhash64("file").alias("id"), "file")


def near_duplicate_files(spark: SparkSession, folder: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of files whose shingle sets have Jaccard index at least ``threshold`` (exact index)."""
    pairs = similar_pairs(shingle_sets(spark, folder), threshold)
    names = materialize(file_names(spark, folder))
    pairs = pairs.join(names.select(F.col("id").alias("a"), F.col("file").alias("one")), "a")
    pairs = pairs.join(names.select(F.col("id").alias("b"), F.col("file").alias("other")), "b")
    return pairs.select(F.least("one", "other").alias("file_a"), F.greatest("one", "other").alias("file_b"), "similarity")


def near_duplicate_file_groups(spark: SparkSession, folder: str, threshold: float = 0.8) -> DataFrame:
    """Connected components of the near-duplicate graph, one row per file in a group of two or more."""
    links = similarity_links(shingle_sets(spark, folder), threshold)
    comp = connected_components(spark, links).join(file_names(spark, folder), F.col("node") == F.col("id"))
    comp = materialize(comp.select("component", "file"))
    groups = comp.groupBy("component").agg(F.min("file").alias("group_id"), F.count(F.lit(1)).alias("size"))
    return comp.join(groups.filter(F.col("size") >= 2), "component").select("file", "group_id", F.col("size").cast("bigint"))


NEAR_DUPLICATE_FILE_GROUPS_SQL = r"""
WITH RECURSIVE lines AS (
  SELECT DISTINCT file, "offset", text FROM corpus_lines WHERE NOT regexp_matches(file, '(^|/)[_.][^/]*$')
), arr AS (
  SELECT file, regexp_extract_all(lower(regexp_replace(text, '[^A-Za-z0-9 \t\n\r\f]', '', 'g')), '[a-z0-9]+') AS w
  FROM lines
), sh AS (
  SELECT DISTINCT file, array_to_string(w[i:i + 4], ' ') AS s
  FROM (SELECT file, w, unnest(range(1, len(w) - 3)) AS i FROM arr WHERE len(w) >= 5)
), sz AS (SELECT file, count(*) AS n FROM sh GROUP BY file),
inter AS (
  SELECT x.file AS a, y.file AS b, count(*) AS k FROM sh x JOIN sh y ON x.s = y.s AND x.file < y.file GROUP BY 1, 2
), links AS (
  SELECT a, b FROM inter JOIN sz sa ON sa.file = a JOIN sz sb ON sb.file = b WHERE k / (sa.n + sb.n - k) >= 0.8
), edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach(node, label) AS (
  SELECT a, a FROM edges
  UNION
  SELECT e.b, r.label FROM reach r JOIN edges e ON e.a = r.node
), comp AS (SELECT node, min(label) AS group_id FROM reach GROUP BY node)
SELECT node AS file, group_id, (count(*) OVER (PARTITION BY group_id))::BIGINT AS size FROM comp
"""
