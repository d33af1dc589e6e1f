"""Rules that only show on large, nested or interrupted inputs, on small rows made up for the tests."""

from __future__ import annotations

import math
import os

import pytest

from parlex.operators.features import bucket_words, hashed_vectors
from parlex.plans import sketch_queries, speech_queries
from parlex.plans.corpus_queries import pmi, word_counts_by_file
from parlex.session import FixedPlans, session_settings
from parlex.sources import tables, versioned
from parlex.sources.corpus import NestedInputError, _check_input, read_corpus
from parlex.sources.tables import clean_lines, read_table


def test_every_word_and_every_file_reaches_the_vectors(spark):
    counts = spark.range(20_000).selectExpr("'a' AS file", "concat('w', id) AS word", "1L AS n")
    files = spark.createDataFrame([("a",), ("empty",)], "file string")
    vectors = {r.file: r.features for r in hashed_vectors(counts, files, "file", 1 << 18).collect()}
    assert vectors["a"].values.sum() == 20_000
    assert vectors["empty"].numNonzeros() == 0
    assert bucket_words(counts, 16).count() == 16


def test_mutual_information_of_very_frequent_words(spark):
    rows = spark.createDataFrame([(10**9, 10**13, 4 * 10**9, 5 * 10**9)], "n long, total long, a long, b long")
    assert rows.select(pmi("n", "total", "a", "b")).first()[0] == pytest.approx(math.log(10**22 / (20 * 10**18)))


def test_the_cluster_sizes_the_job():
    assert "spark.sql.shuffle.partitions" not in session_settings(None, 8, "16g")
    assert session_settings("local[2]", 8, "16g")["spark.sql.shuffle.partitions"] == "8"


def test_next_version_after_a_half_written_one(spark, tmp_path):
    root = f"file:{tmp_path}/table"
    versioned.write_next(spark.range(1), spark, root)
    os.makedirs(tmp_path / "table/v=1/_temporary")
    assert versioned.write_next(spark.range(5), spark, root) == 1
    assert versioned.read_latest(spark, root).count() == 5


@pytest.mark.parametrize("path", ["top/*", "top/one", ["top/two", "top/one"]])
def test_flat_reads_refuse_nested_folders(spark, tmp_path, path):
    for name in ("one/1.txt", "one/sub/2.txt", "two/3.txt", "two/_hidden/4.txt"):
        os.makedirs((tmp_path / "top" / name).parent, exist_ok=True)
        (tmp_path / "top" / name).write_text("line\n")
    full = [f"file:{tmp_path}/{p}" for p in ([path] if isinstance(path, str) else path)]
    with pytest.raises(NestedInputError):
        read_corpus(spark, full[0] if len(full) == 1 else full)
    assert read_corpus(spark, f"file:{tmp_path}/top/two").count() == 1
    with pytest.raises(FileNotFoundError):
        read_corpus(spark, f"file:{tmp_path}/none/*")


def test_quantiles_meet_the_bound_where_some_count_does(spark):
    values = [1] * 60 + [2] * 21 + [3] * 8 + [4] * 2 + [5] * 8 + [90]
    counts = spark.createDataFrame([(v,) for v in values], "n long")
    found = dict(map(tuple, sketch_queries.count_quantiles(counts, [0.5, 0.9, 0.99, 0.999], 0.01).collect()))
    assert found == {0.5: 1, 0.9: 3, 0.99: 5, 0.999: 90}


def test_failing_speeches_are_written_apart(spark, odd, tmp_path):
    outcome = speech_queries.route_speeches(spark, odd, f"file:{tmp_path}/bad", f"file:{tmp_path}/good")
    bad = outcome.filter("reason is not null").count()
    assert 0 < bad == spark.read.parquet(f"file:{tmp_path}/bad").count()
    assert spark.read.parquet(f"file:{tmp_path}/good").count() == outcome.count() - bad


def test_only_lines_that_may_be_repeated_are_shuffled(spark, odd):
    lines = read_table(spark, odd, "corpus_lines")
    filtered = clean_lines(lines, large=0)
    columns = ["file", "offset", "text"]
    assert sorted(map(tuple, filtered.select(columns).collect())) == sorted(map(tuple, clean_lines(lines).select(columns).collect()))
    once, repeated = filtered._jdf.queryExecution().optimizedPlan().children().mkString("\n---\n").split("\n---\n")
    assert "Aggregate [file" not in once and "Aggregate [file" in repeated
    assert lines.groupBy("file", "offset").count().filter("count > 1").count() > 0


def test_files_keep_their_names(spark, tmp_path):
    for name in ("b c%1.txt", "a+b.txt", "é ü.txt", "%20.txt"):
        (tmp_path / name).write_text("one\ntwo\n")
    found = read_corpus(spark, f"file:{tmp_path}").groupBy("file").count().collect()
    assert {(r.file.rsplit("/", 1)[1], r["count"]) for r in found} == {("b c%1.txt", 2), ("a+b.txt", 2), ("é ü.txt", 2), ("%20.txt", 2)}


def test_files_of_a_flat_folder_are_not_looked_at_one_by_one(spark, tmp_path, monkeypatch):
    (tmp_path / "1.txt").write_text("line\n")
    fs, path, jvm = versioned._fs(spark, f"file:{tmp_path}")

    class Unlisted:
        def __getattr__(self, name):
            assert name != "listStatus"
            return getattr(fs, name)

    monkeypatch.setattr(versioned, "_fs", lambda *_: (Unlisted(), path, jvm))
    _check_input(spark, f"file:{tmp_path}", recursive=False)


def test_small_files_share_a_task(spark, tmp_path):
    for i in range(600):
        (tmp_path / f"{i}.txt").write_text(f"line {i}\n")
    read = read_corpus(spark, f"file:{tmp_path}")
    assert read.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism + 1
    assert read.sparkSession._jsparkSession.equals(spark._jsparkSession)
    assert {r.text for r in read.collect()} == {f"line {i}" for i in range(600)}


def test_more_lines_are_cleaned_in_more_tasks(spark, tmp_path, monkeypatch):
    rows = spark.range(5000).selectExpr("concat('/txt/en/', id % 7) AS file", "id AS offset", "sha1(string(id)) AS text")
    rows.union(rows).write.parquet(f"file:{tmp_path}/lines")
    monkeypatch.setattr(tables, "TASK_BYTES", 10_000)
    cleaned = clean_lines(spark.read.parquet(f"file:{tmp_path}/lines"))
    with FixedPlans(spark):
        assert cleaned.select("*").rdd.getNumPartitions() > 20
    assert cleaned.count() == 5000


def test_words_of_more_files_are_counted_in_more_tasks(spark, tmp_path, monkeypatch):
    rows = spark.range(5000).selectExpr("concat('/txt/en/', id % 7) AS file", "id << 12 AS offset", "concat('the ', sha1(string(id))) AS text")
    rows.union(rows).write.parquet(f"file:{tmp_path}/corpus_lines.parquet")
    monkeypatch.setattr(tables, "TASK_BYTES", 10_000)
    counts = word_counts_by_file(spark, f"file:{tmp_path}")
    with FixedPlans(spark):
        assert counts.select("*").rdd.getNumPartitions() > 20
    assert counts.count() == 5007
    assert sorted(r.n for r in counts.filter("word = 'the'").collect()) == [714] * 5 + [715] * 2
