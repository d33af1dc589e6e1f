"""Removal of long word sequences that an earlier document already has.

The suffixes of all documents, one starting at each word, form a suffix tree of
which only the part down to ``WINDOW`` words matters: a node at that depth that
suffixes of two documents pass is a repeat. The tree is never held in one place.

- Each suffix is assigned to a subtree by a prefix of variable length. The
  prefix ends with the ``PREFIX``-word sequence that has the smallest hash within
  the window, so equal windows always meet in one subtree, and neighbouring
  suffixes share one.
- Subtrees that only one document reaches hold no repeats and are dropped
  before any suffix is written. This leaves a small part of the corpus.
- The remaining suffixes descend to their node at full depth, named by a
  128-bit digest of its path, where the smallest doc_id is kept. Spark merges
  nodes before they are shuffled, so a passage that very many documents share
  is one row per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlex.llm.common import saved, words_of

WINDOW = 50
PREFIX = 16
FACTORS = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], np.uint64)


def sequence_hashes(words: np.ndarray, length: int, factor: np.uint64) -> np.ndarray:
    """A hash of the ``length`` words from each position on, joined from runs of doubling length."""
    total, done, run, size, power = None, 0, words, 1, factor
    while True:
        if length & size:
            part = run[done:] if total is not None else run
            total = part if total is None else total[: len(part)] * power + part
            done += size
        if done == length:
            return total[: len(words) - length + 1]
        run = run[:-size] * power + run[size:]
        size, power = 2 * size, np.uint64(int(power) ** 2 % 2**64)


def subtrees(words: np.ndarray, window: int, prefix: int) -> np.ndarray:
    """For the window from each position on, the hash of the sequence that ends its prefix."""
    hashes = sequence_hashes(words, prefix, FACTORS[0])
    order = (hashes ^ (hashes >> np.uint64(31))) * FACTORS[1]
    views = np.lib.stride_tricks.sliding_window_view(order, window - prefix + 1)
    return order[np.arange(len(views)) + views.argmin(axis=1)]


def as_long(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values).view(np.int64)


def repeated_passages(docs: DataFrame, window: int = WINDOW, prefix: int = PREFIX) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_text, sha256)`` for every row of ``docs``.

    Every word inside a run of ``window`` words that also starts in a document
    with a smaller doc_id counts as removed; all runs are judged on the input.
    ``kept_text`` has the other words, joined by a space, and is null where
    nothing was removed; ``sha256`` is the digest of all words joined by a space.

    Null texts have no words. Rows that share a doc_id are taken as copies of
    one row and get the same result. Nothing is removed from rows without a
    doc_id, nor because of them.
    """

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, whole = [], []
            for row in batch["words"]:
                words = np.asarray(row, np.int64).view(np.uint64)
                long_enough = len(words) >= window
                keys.append(as_long(np.unique(subtrees(words, window, prefix))) if long_enough else np.zeros(0, np.int64))
                whole.append([sequence_hashes(words, len(words), f)[0] if long_enough else 0 for f in FACTORS])
            digests = as_long(np.array(whole, np.uint64).reshape(-1, 2))
            yield batch.drop(columns="words").assign(n_words=batch["words"].map(len), a=digests[:, 0], b=digests[:, 1], keys=keys)

    texts = docs.select("doc_id", "text")
    words = texts.select("doc_id", words_of("text").alias("words"))
    hashed = words.select("doc_id", F.sha2(F.array_join("words", " "), 256).alias("sha256"), F.transform("words", lambda w: F.xxhash64(w)).alias("words"))
    profiles = saved(
        hashed.mapInPandas(profile, "doc_id long, sha256 string, n_words long, a long, b long, keys array<long>"), "profiles"
    )

    # Of equal texts only the first can hold anything new; the others go as a whole.
    long_texts = profiles.filter((F.col("n_words") >= window) & F.col("doc_id").isNotNull())
    firsts = long_texts.groupBy("a", "b", "n_words").agg(F.min("doc_id").alias("first"), F.min_by("keys", "doc_id").alias("keys"))
    reached = saved(firsts.select(F.col("first").alias("doc_id"), F.explode("keys").alias("key")), "subtrees")
    shared = reached.groupBy("key").agg(F.count("*").alias("documents")).filter("documents > 1").select("key")
    suspects = reached.join(shared, "key").groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
    suspects = saved(texts.dropDuplicates(["doc_id"]).join(suspects, "doc_id"), "suspects")

    def suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, row, keys in zip(batch["doc_id"], batch["words"], batch["keys"], strict=True):
                words = np.asarray(row, np.int64).view(np.uint64)
                start = np.flatnonzero(np.isin(as_long(subtrees(words, window, prefix)), keys))
                a, b = (as_long(sequence_hashes(words, window, f)[start]) for f in FACTORS)
                yield pd.DataFrame({"a": a, "b": b, "doc_id": doc_id, "start": start.astype(np.int32)})

    hashed = suspects.select("doc_id", F.transform(words_of("text"), lambda w: F.xxhash64(w)).alias("words"), "keys")
    nodes = hashed.mapInPandas(suffixes, "a long, b long, doc_id long, start int")
    repeats = nodes.groupBy("a", "b").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    covered = nodes.join(repeats.drop("last"), ["a", "b"]).filter("doc_id > first").groupBy("doc_id").agg(F.collect_set("start").alias("starts"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept, removed = [], []
            for words, starts in zip(batch["words"], batch["starts"], strict=True):
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, starts, 1)
                np.add.at(edges, np.asarray(starts) + window, -1)
                keep = np.cumsum(edges)[:-1] == 0
                kept.append(" ".join(np.asarray(words, object)[keep]))
                removed.append(int((~keep).sum()))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "removed": removed, "kept": kept})

    partly = suspects.select("doc_id", words_of("text").alias("words")).join(covered, "doc_id")
    partly = partly.mapInPandas(cut, "doc_id long, removed long, kept string")
    first_ids = firsts.select(F.col("first").alias("doc_id"), F.lit(True).alias("is_first"))
    copied = (F.col("n_words") >= window) & F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    return (
        profiles.select("doc_id", "n_words", "sha256")
        .join(first_ids, "doc_id", "left")
        .join(partly, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.when(copied, F.col("n_words")).otherwise(F.coalesce("removed", F.lit(0))).alias("n_removed"),
            F.when(copied, "").otherwise(F.col("kept")).alias("kept_text"),
            "sha256",
        )
    )
