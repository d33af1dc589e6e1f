"""Incremental and streaming word counts: equal to the batch result, and restartable."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from parlex.plans import corpus_queries, speech_queries
from parlex.streaming.incremental import incremental_word_counts_job
from parlex.streaming.speech_stream import SPEECH_SCHEMA, merge_batch, run_speech_word_counts, run_watermarked_hourly_counts
from parlex.sources.tables import read_table
from parlex.sources.versioned import committed_versions


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="parlex-stream-")


def _as_dict(df, key="word"):
    return {r[key]: r["n"] for r in df.collect()}


def test_incremental_resumes_without_recount(spark, small):
    lines = read_table(spark, small, "corpus_lines")
    listing = read_table(spark, small, "corpus_files")
    state = os.path.join(_fresh(), "state")
    partial = incremental_word_counts_job(spark, lines, listing, state, batch_files=20, max_batches=2)
    assert 0 < sum(_as_dict(partial).values())
    final = incremental_word_counts_job(spark, lines, listing, state, batch_files=20)
    again = incremental_word_counts_job(spark, lines, listing, state, batch_files=20)
    expected = _as_dict(corpus_queries.word_counts(spark, small))
    assert _as_dict(final) == expected
    assert _as_dict(again) == expected


def test_incremental_batches_grow_with_the_files_done(spark):
    state = os.path.join(_fresh(), "state")
    lines = spark.range(40).selectExpr("concat('/in/', id, '.txt') AS file", "0L AS offset", "'war and peace' AS text")
    listing = lines.selectExpr("file AS path", "timestamp_ntz '2010-01-01 10:00:00' AS modified")
    partial = incremental_word_counts_job(spark, lines, listing, state, batch_files=2, max_batches=3)
    assert _as_dict(partial) == dict.fromkeys(["war", "and", "peace"], 8)
    assert _as_dict(incremental_word_counts_job(spark, lines, listing, state, batch_files=2)) == dict.fromkeys(["war", "and", "peace"], 40)
    assert len(committed_versions(spark, state)) == 6


def _write_files(root: str, files: dict[str, str], stamp: int) -> None:
    for name, body in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(body)
        os.utime(path, (stamp, stamp))


def _speech(sid, received, text, spoken=None):
    spoken = spoken or dt.datetime(2010, 1, 1, 10, 0)
    return (sid, dt.date(2010, 1, 1), 1, 7, "en", spoken, received, text)


def _write_feed(spark, root, batches):
    for i, rows in enumerate(batches):
        path = os.path.join(root, f"batch-{i}")
        spark.createDataFrame(rows, SPEECH_SCHEMA).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (2_000_000 + i, 2_000_000 + i))


def test_speech_stream_takes_back_corrected_versions(spark):
    base = _fresh()
    feed, ckpt, totals = os.path.join(base, "feed"), os.path.join(base, "ckpt"), os.path.join(base, "totals")
    t = dt.datetime(2010, 1, 1, 11, 0)
    # Invented speeches: a first delivery, an exact re-delivery, a correction and a null text.
    _write_feed(
        spark,
        feed,
        [
            [_speech(1, t, "war is over"), _speech(2, t, None)],
            [_speech(1, t, "war is over"), _speech(1, t + dt.timedelta(hours=1), "peace is here")],
        ],
    )
    got = _as_dict(run_speech_word_counts(spark, feed, ckpt, totals))
    assert got == {"peace": 1, "is": 1, "here": 1}
    again = _as_dict(run_speech_word_counts(spark, feed, ckpt, totals))
    assert again == got


def test_replayed_batch_gives_the_same_changes(spark):
    log = os.path.join(_fresh(), "log")
    t, hour = dt.datetime(2010, 1, 1, 11, 0), dt.timedelta(hours=1)
    # Invented speeches: the second batch corrects speech 1, and brings speech 2 late and out of date.
    first = spark.createDataFrame([_speech(1, t, "war"), _speech(2, t + hour, "tea"), _speech(None, t, None)], SPEECH_SCHEMA)
    second = spark.createDataFrame([_speech(1, t + hour, "peace"), _speech(2, t, "milk")], SPEECH_SCHEMA)

    def changes(batch, batch_id):
        merged = merge_batch(batch, log, batch_id)
        assert "Python" not in merged._jdf.queryExecution().toString()
        return {(r.speech_id, r.text, r.sign) for r in merged.collect()}

    assert changes(first, 0) == {(1, "war", 1), (2, "tea", 1), (None, None, 1)}
    for _ in range(2):
        assert changes(second, 1) == {(1, "war", -1), (1, "peace", 1)}


def test_speech_stream_matches_batch_counts(spark, odd):
    base = _fresh()
    feed = os.path.join(base, "feed")
    deliveries = read_table(spark, odd, "speeches")
    deliveries.repartitionByRange(4, "received_at", "speech_id").write.parquet(feed)
    names = sorted(n for n in os.listdir(feed) if n.endswith(".parquet"))
    for i, name in enumerate(names):
        os.utime(os.path.join(feed, name), (3_000_000 + i, 3_000_000 + i))
    got = _as_dict(run_speech_word_counts(spark, feed, os.path.join(base, "c"), os.path.join(base, "t")))
    assert got == _as_dict(speech_queries.speech_word_counts(spark, odd))
    hourly = run_speech_word_counts(spark, feed, os.path.join(base, "c2"), os.path.join(base, "t2"), by_hour=True)
    per_word = hourly.groupBy("word").agg(F.sum("n").alias("n"))
    assert _as_dict(per_word) == got


def test_watermark_drops_late_rows(spark):
    base = _fresh()
    feed = os.path.join(base, "feed")
    t = dt.datetime(2010, 1, 1, 10, 0)
    # Invented speeches: the second batch moves event time on by a day; lateness is decided
    # against the previous batch's watermark, so the late arrival comes two batches later.
    day = dt.timedelta(days=1)
    _write_feed(
        spark,
        feed,
        [
            [_speech(1, t, "alpha", spoken=t)],
            [_speech(2, t + day, "beta", spoken=t + day)],
            [_speech(3, t + day, "delta", spoken=t + day + dt.timedelta(minutes=30))],
            [_speech(4, t + day, "gamma", spoken=t + dt.timedelta(hours=1))],
        ],
    )
    got = {r.word for r in run_watermarked_hourly_counts(spark, feed, base + "/c", base + "/t").collect()}
    assert got == {"alpha", "beta", "delta"}
