"""The corpus jobs end to end: text folders in, tab-separated lines out."""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest

from parlex.plans import jobs
from parlex.sources.corpus import NestedInputError, read_corpus

# A small made-up corpus of three files.
THREE_FILES = {
    "a.txt": "We want peace, not war. The war is over; our people want peace.\nI said: my vote is mine!\n",
    "b.txt": "<CHAPTER ID=1>\nWar and peace concern us all, and the US too.\nDon't tell me the café is done.\n",
    "c.txt": "After the war\npeace came -- war is over\n",
}


def _write_tree(files: dict[str, bytes | str]) -> str:
    root = tempfile.mkdtemp(prefix="parlex-test-")
    for name, body in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        data = body.encode("utf-8") if isinstance(body, str) else body
        with open(path, "wb") as fh:
            fh.write(data)
    return root


def _out() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="parlex-out-"), "out")


def _read_lines(spark, path):
    return [r.value for r in spark.read.text(path).collect()]


@pytest.fixture(scope="module")
def corpus():
    return _write_tree(THREE_FILES)


def test_summaries(spark, corpus):
    lines = read_corpus(spark, corpus)
    assert jobs.raw_vocabulary_size_of(lines).first()[0] == 37
    assert jobs.vocabulary_size_of(lines).first()[0] == 29
    assert jobs.rare_word_count_of(lines).first()[0] == 25
    assert jobs.single_file_word_count_of(lines).first()[0] == 24
    assert tuple(jobs.stopword_summary_of(lines).first()) == (29, 15, 46, 24)


def test_top_following_words(spark, corpus):
    top = [tuple(r) for r in jobs.top_following_words_of(read_corpus(spark, corpus)).collect()]
    assert top == [("is", 2), ("over", 2), ("all", 1), ("and", 1), ("concern", 1)]


def test_summary_job_writes_label_lines_and_refuses_existing_output(spark, corpus):
    out = _out()
    jobs.run_vocabulary_size(spark, corpus, out)
    assert _read_lines(spark, out) == ["unique_words\t29"]
    with pytest.raises(Exception):
        jobs.run_vocabulary_size(spark, corpus, out)


def test_stopword_job_writes_four_lines_in_order(spark, corpus):
    out = _out()
    jobs.run_stopword_summary(spark, corpus, out)
    assert _read_lines(spark, out) == ["unique_before\t29", "unique_after\t15", "total_before\t46", "total_after\t24"]


def test_word_counts_job(spark, corpus):
    out = _out()
    totals = jobs.run_word_counts(spark, corpus, out)
    assert totals == {"words_written": 29, "occurrences": 46, "me_count": 4, "we_count": 4}
    lines = _read_lines(spark, out)
    assert len(lines) == 29
    assert lines[0] == "after\t1" and lines[-1] == "we\t1"
    assert lines == sorted(lines, key=lambda s: s.split("\t")[0].encode())
    assert dict(x.split("\t") for x in lines)["war"] == "5"


def test_ranked_output(spark, corpus):
    out = _out()
    jobs.run_top_following_words(spark, corpus, out)
    assert _read_lines(spark, out) == ["is\t2", "over\t2", "all\t1", "and\t1", "concern\t1"]


def test_recursive_and_flat_reads(spark):
    root = _write_tree({**THREE_FILES, "sub/a.txt": "nested Peace peace\n"})
    lines = read_corpus(spark, root, recursive=True)
    assert jobs.raw_vocabulary_size_of(lines).first()[0] == 39
    files = {r.file for r in lines.select("file").distinct().collect()}
    assert len([f for f in files if f.endswith("/a.txt")]) == 2
    with pytest.raises(NestedInputError):
        read_corpus(spark, root)


def test_line_ends_bom_gzip_and_hidden_files(spark):
    root = _write_tree(
        {
            "x.txt": "\ufeffone\rtwo\r\nthree\nfour",
            "y.txt.gz": gzip.compress("gz line\n".encode()),
            "_skip.txt": "hidden",
            ".skip.txt": "hidden",
            "empty.txt": "",
        }
    )
    got = sorted(r.text for r in read_corpus(spark, root).collect())
    assert got == sorted(["one", "two", "three", "four", "gz line"])


def test_empty_corpus(spark):
    root = _write_tree({"empty.txt": ""})
    lines = read_corpus(spark, root)
    assert tuple(jobs.stopword_summary_of(lines).first()) == (0, 0, 0, 0)
    assert jobs.vocabulary_size_of(lines).first()[0] == 0
    assert jobs.top_following_words_of(lines).count() == 0


def test_missing_input(spark):
    with pytest.raises(FileNotFoundError):
        read_corpus(spark, "/nonexistent/parlex/input")
