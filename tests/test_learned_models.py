"""Learned and approximate results: held against labels, exact numbers and groups planted in made-up lines."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from parlex.functions.text import lang_of
from parlex.operators import features
from parlex.plans import corpus_queries, graph_queries, model_queries, sketch_queries
from parlex.sources.tables import current_speeches, read_table


@pytest.fixture
def planted(spark, tmp_path):
    """Twenty files, the even ones on fishing and the odd ones on taxes."""
    draw = random.Random(6)
    topics = [["boat", "net", "sea", "cod", "harbour", "quota"], ["tax", "budget", "levy", "income", "audit", "fund"]]
    rows = [(f"file:/c/txt/en/{i}.txt", n, " ".join(draw.choices(topics[i % 2], k=12))) for i in range(20) for n in range(8)]
    spark.createDataFrame(rows, "file string, offset long, text string").write.parquet(f"{tmp_path}/corpus_lines.parquet")
    return str(tmp_path)


def number(file: str) -> int:
    return int(file.rsplit("/", 1)[1].split(".")[0])


def test_languages_are_recognised(spark, odd):
    labels = read_table(spark, odd, "corpus_lines").select(lang_of("file").alias("lang")).distinct()
    known = current_speeches(spark, odd).select("speech_id", F.lower(F.trim("lang")).alias("lang")).join(labels, "lang", "left_semi")
    found = model_queries.language_identifier(spark, odd).join(known, "speech_id")
    right, all_speeches = found.agg(F.count_if(F.col("predicted_lang") == F.col("lang")), F.count("*")).first()
    assert all_speeches > 200 and right >= 0.95 * all_speeches


def test_clusters_are_the_planted_groups(spark, planted):
    found = {number(r.file): r.cluster for r in model_queries.file_clusters(spark, planted, k=2).collect()}
    assert len(found) == 20
    assert {found[i] for i in range(0, 20, 2)}.isdisjoint(found[i] for i in range(1, 20, 2))


def test_topics_are_the_planted_groups(spark, planted):
    mixes = defaultdict(dict)
    for r in model_queries.topic_model(spark, planted, k=2, max_iter=40).collect():
        mixes[number(r.file)][r.topic] = r.weight
    main = {i: max(mix, key=mix.get) for i, mix in mixes.items()}
    assert {round(sum(mix.values()), 6) for mix in mixes.values()} == {1}
    assert {main[i] for i in range(0, 20, 2)}.isdisjoint(main[i] for i in range(1, 20, 2))


def test_estimated_vocabularies_are_near_the_exact_ones(spark, odd):
    exact = {r.lang: r.unique_words for r in corpus_queries.vocabulary_size_by_language(spark, odd).collect()}
    rows = sketch_queries.approx_vocabulary_size_by_language(spark, odd).collect()
    column = next(c for c in rows[0].asDict() if c != "lang")
    assert {r.lang: r[column] for r in rows} == pytest.approx(exact, rel=0.05)


def test_word_ranks_of_a_small_corpus(spark, tmp_path):
    lines = [("a", 0, "x y x z"), ("a", 9, "Y z!"), ("a", 9, "Y z!"), ("b", 0, "w"), ("_b", 0, "x x")]
    spark.createDataFrame(lines, "file string, offset long, text string").write.parquet(f"{tmp_path}/corpus_lines.parquet")
    # By how often one word follows another: x-y, y-x, x-z, y-z once each.
    follows = {"x": {"y": 0.5, "z": 0.5}, "y": {"x": 0.5, "z": 0.5}, "z": {}, "w": {}}
    ranks = dict.fromkeys(follows, 0.25)
    for _ in range(200):
        lost = sum(ranks[v] for v in follows if not follows[v])
        ranks = {w: 0.15 / 4 + 0.85 * (lost / 4 + sum(ranks[v] * follows[v].get(w, 0) for v in follows)) for w in follows}
    found = {r.word: r.score for r in graph_queries.word_follow_rank(spark, str(tmp_path)).collect()}
    assert found == pytest.approx(ranks, abs=1e-8)


def test_character_trigrams(spark):
    lines = spark.createDataFrame([("A\n\tb\U0001f600",), ("",)], "text string")
    found = [r.grams for r in model_queries._char_grams(lines, "text").collect()]
    assert found == [["  a", " a ", "a b", " b\U0001f600", "b\U0001f600 ", "\U0001f600  "], ["   ", "   "]]


def test_vectors_are_built_from_plain_arrays(spark):
    row = spark.sql("SELECT array(1, 5) AS buckets, array(2D, 3D) AS counts")
    vector = row.select(features._to_sparse(8)("buckets", "counts")).first()[0]
    assert vector.toArray().tolist() == [0, 2, 0, 0, 0, 3, 0, 0]
