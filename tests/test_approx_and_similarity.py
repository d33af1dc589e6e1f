"""Sketch error bounds against exact counts, and near-duplicates against brute force."""

from __future__ import annotations

import bisect
import itertools
import random

import pytest

from parlex.operators.similarity import candidate_pairs, first_partners, partners_across, rarest_items, similar_pairs, similarity_links
from parlex.operators.graph import connected_components
from parlex.plans import corpus_queries, dedupe_queries, sketch_queries
from parlex.session import materialize_by


@pytest.fixture(scope="module")
def exact(spark, odd):
    return {r.word: r.n for r in corpus_queries.word_counts(spark, odd).collect()}


def test_approx_distinct_within_bound(spark, odd, exact):
    est = sketch_queries.approx_vocabulary_size(spark, odd).first()[0]
    assert abs(est - len(exact)) <= 0.05 * len(exact)


def test_count_min_never_under_and_mostly_close(spark, odd, exact):
    total = sum(exact.values())
    est = {r.word: r.n_est for r in sketch_queries.approx_word_counts(spark, odd).collect()}
    assert set(est) == set(exact)
    assert all(est[w] >= n for w, n in exact.items())
    assert sum(est[w] <= n + 0.0005 * total for w, n in exact.items()) >= 0.99 * len(exact)


def test_heavy_hitters_bounds(spark, odd, exact):
    total = sum(exact.values())
    got = {r.word: r.n_est for r in sketch_queries.heavy_hitter_words(spark, odd).collect()}
    assert {w for w, n in exact.items() if n >= 0.001 * total} <= set(got)
    assert all(exact[w] >= (0.001 - 0.0001) * total for w in got)
    assert all(exact[w] <= n <= exact[w] + 0.0001 * total for w, n in got.items())


def test_quantiles_fall_in_their_rank_range(spark, odd, exact):
    values = sorted(exact.values())
    for r in sketch_queries.word_frequency_quantiles(spark, odd).collect():
        lo = bisect.bisect_left(values, r.q) / len(values)
        hi = bisect.bisect_right(values, r.q) / len(values)
        assert r.q in exact.values()
        assert lo - 0.01 <= r.p <= hi + 0.01


def test_sample_is_reproducible_and_near_fraction(spark, odd):
    a = dedupe_queries.sample_corpus_lines(spark, odd, 0.1, seed=3)
    b = dedupe_queries.sample_corpus_lines(spark, odd, 0.1, seed=3)
    rows = sorted(tuple(r) for r in a.collect())
    assert rows == sorted(tuple(r) for r in b.repartition(7).collect())
    lines = spark.read.parquet(f"{odd}/corpus_lines.parquet").select("file", "offset").distinct().count()
    sd = (lines * 0.1 * 0.9) ** 0.5
    assert abs(len(rows) - 0.1 * lines) <= 4 * sd
    assert len({(f, o) for f, o, _ in rows}) == len(rows)


def _sets(spark, data):
    rows = [(f, item) for f, items in data.items() for item in items]
    return spark.createDataFrame(rows, "file string, item string").distinct()


def _brute(data, threshold):
    out = {}
    for a, b in itertools.combinations(sorted(data), 2):
        sa, sb = set(data[a]), set(data[b])
        j = len(sa & sb) / len(sa | sb)
        if j >= threshold:
            out[(a, b)] = round(j, 6)
    return out


def test_near_duplicates_match_brute_force(spark):
    base = [f"s{i}" for i in range(40)]
    data = {
        "a": base,
        "b": base[:38] + ["x1", "x2"],
        "c": base,
        "d": base[:30] + [f"y{i}" for i in range(10)],
        "e": [f"z{i}" for i in range(40)],
        "f": [f"z{i}" for i in range(36)] + ["q"],
        "g": ["lonely"],
    }
    got = {(r.a, r.b): round(r.similarity, 6) for r in similar_pairs(_sets(spark, data), 0.8).collect()}
    assert got == _brute(data, 0.8)
    comp = {r.node: r.component for r in connected_components(spark, similarity_links(_sets(spark, data), 0.8)).collect()}
    assert comp["a"] == comp["b"] == comp["c"] == "a"
    assert comp["e"] == comp["f"] == "e"
    assert "g" not in comp and "d" not in comp


def test_no_near_duplicate_is_missed(spark):
    """Sets of 1 to 30 items, made up by changing a few items of earlier ones."""
    rng = random.Random(5)
    data = {}
    for i in range(150):
        base = rng.choice(list(data.values())) if data and i % 3 else {f"i{rng.randrange(400)}" for _ in range(rng.randint(1, 30))}
        data[f"f{i:03}"] = set(rng.sample(sorted(base), len(base) - len(base) // 12)) | {f"i{rng.randrange(400)}" for _ in range(len(base) // 12)}
    want = _brute(data, 0.8)
    assert len(want) > 200
    assert {(r.a, r.b): round(r.similarity, 6) for r in similar_pairs(_sets(spark, data), 0.8).collect()} == want
    found = connected_components(spark, similarity_links(_sets(spark, data), 0.8)).collect()
    group = {f: f for pair in want for f in pair}
    for _ in group:
        for a, b in want:
            group[a] = group[b] = min(group[a], group[b])
    assert {r.node: r.component for r in found} == group


def test_near_copies_are_not_compared_pair_by_pair(spark):
    base = [f"s{i}" for i in range(60)]
    data = {f"f{i:03}": base[:i % 60] + base[i % 60 + 1 :] + [f"own{i}"] for i in range(120)}
    index = rarest_items(_sets(spark, data), 0.8).cache()
    first = first_partners(index)
    assert first.count() < 10 * len(data)
    assert partners_across(index, connected_components(spark, first), 0.8).count() == 0


def test_sets_with_a_few_rare_items_in_common_are_not_compared(spark):
    data = {f"f{i:02}": [f"own{i}-{k}" for k in range(60)] + [f"rare{i // 2}"] for i in range(20)}
    data["copy"] = data["f00"][:58] + ["new1", "new2"]
    assert [tuple(r) for r in candidate_pairs(_sets(spark, data), 0.8).collect()] == [("copy", "f00")]


def test_rows_stored_by_key_are_not_shuffled_again(spark):
    stored = materialize_by(spark.range(1000).selectExpr("id % 50 AS file", "id % 100 AS item"), "file", distinct=True)
    counts = stored.groupBy("file").count()
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()
    assert {(r.file, r["count"]) for r in counts.collect()} == {(i, 2) for i in range(50)}


def test_duplicate_files_verifies_content(spark, tmp_path):
    lines = [
        ("p1", 0, "same"), ("p1", 5, "text"),
        ("p2", 0, "same"), ("p2", 5, "text"),
        ("p3", 0, "text"), ("p3", 5, "same"),
        ("p4", 0, "same"),
    ]
    folder = str(tmp_path)
    spark.createDataFrame(lines, "file string, offset long, text string").write.parquet(f"{folder}/corpus_lines.parquet")
    got = {tuple(r) for r in dedupe_queries.duplicate_files(spark, folder).collect()}
    assert got == {("p1", "p1", 2), ("p2", "p1", 2)}
