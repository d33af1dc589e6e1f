"""Packing documents into training sequences of a fixed length.

Each document becomes token ids and is cut only if it is longer than a sequence.
How many pieces there are of each length is all that the packing needs to know:
it fills one sequence after the other with the lengths that leave the least room
beside the longest piece left (minimum bin slack), and the pieces then take the
places of their length in turn.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator, Mapping
from itertools import accumulate
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, pandas_udf

from parlex.llm.common import numbered, saved

END_ID = 2
TEXTS_AT_ONCE = 5_000
# How the vocabulary's own tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space beside other white space, or at the end: words around it can't be encoded apart from each other.
JOINED_SPACES = r"[\t-\r\x{85}\p{Z}] | [\t-\r\x{85}\p{Z}]| $"


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class Encoder:
    """Token ids of many texts at once; each different word is encoded once."""

    def __init__(self, ranks: bytes):
        vocabulary = {base64.b64decode(word): int(i) for word, i in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens={})
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[i for word, i in vocabulary.items() if word.startswith(b" ")]] = True

    def encode(self, text: str) -> bytes:
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def encode_words(self, words: pa.Array) -> pa.Array:
        """The ids of each word with a space before it. Ids that start with a space show where a word begins."""
        line = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[0].as_py()
        ids = np.array(self.encoding.encode_ordinary(f" {line}") if len(words) else [], np.uint32)
        starts = np.append(np.flatnonzero(self.spaced[ids]), len(ids)).astype(np.int32) * 4
        return pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(starts), pa.py_buffer(ids)])

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text as unsigned 32-bit integers; none for null."""
        texts = texts.fill_null("")
        whole = pc.match_substring_regex(texts, JOINED_SPACES)
        lists = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        words = lists.flatten()
        first = np.zeros(len(words), bool)
        first[ends - sizes] = True
        found = words.filter(pa.array(~first)).dictionary_encode()
        ids = self.encode_words(found.dictionary).take(found.indices)
        _, offsets, data = ids.buffers()
        # The first word of each text has no space before it, so it is encoded by itself.
        stops = np.frombuffer(offsets, np.int32)[np.append(0, ends - np.arange(1, len(ends) + 1))]
        data = memoryview(data or b"")
        for text, alone, start, stop in zip(texts, whole, stops, stops[1:]):
            text = text.as_py()
            yield self.encode(text) if alone.as_py() else self.encode(text.partition(" ")[0]) + data[start:stop]


def cut_documents(docs: DataFrame, length: int = 1024, ranks: str | None = None) -> DataFrame:
    """``docs`` without their text, one row for each piece: ``piece``, ``start``, ``length`` and ``ids_crc32``.

    A document is the ids of its text and an end id, so a null or empty text
    is one id. Longer ones are cut into pieces of ``length`` ids, of which the
    first has what is left over. ``ranks`` is the path of a byte-level
    vocabulary; names of special tokens in a text are read as ordinary text.
    """
    with open(ranks or default_ranks(), "rb") as file:
        encoder = docs.sparkSession.sparkContext.broadcast(Encoder(file.read()))
    end = array("I", [END_ID]).tobytes()

    def sums(ids: bytes) -> list[int]:
        first = (len(ids) // 4 - 1) % length + 1
        cuts = [0, *range(first * 4, len(ids) + 1, length * 4)]
        return [crc32(ids[a:b]) for a, b in zip(cuts, cuts[1:])]

    @arrow_udf("struct<ids:long,sums:array<long>>")
    def encoded(texts: pa.Array) -> pa.Array:
        sizes, found = [], []
        for i in range(0, len(texts), TEXTS_AT_ONCE):
            for ids in encoder.value.encode_all(texts[i : i + TEXTS_AT_ONCE]):
                sizes.append(len(ids) // 4 + 1)
                found.append(sums(ids + end))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int64()))], ["ids", "sums"])

    others = [c for c in docs.columns if c not in ("text", "piece", "start", "length", "ids_crc32")]
    # Otherwise Spark would encode once for each field that later columns use.
    rows = docs.select(F.struct(*others).alias("kept"), encoded.asNondeterministic()("text").alias("found"))
    pieces = rows.select("kept", "found.ids", F.posexplode("found.sums").alias("piece", "ids_crc32"))
    first = (F.col("ids") - 1) % length + 1
    start = F.when(F.col("piece") == 0, 0).otherwise(first + (F.col("piece") - 1) * length)
    size = F.when(F.col("piece") == 0, first).otherwise(length)
    return pieces.select("kept.*", "piece", start.cast("long").alias("start"), size.cast("long").alias("length"), "ids_crc32")


def fullest(counts: Mapping[int, int], length: int) -> dict[int, int]:
    """How many pieces of each length fill one sequence best, together with the longest piece there is.

    Of equally full choices, that with the longest pieces is taken, since short ones
    are easier to place later. The sums that the lengths up to some length can reach
    are the bits of one integer.
    """
    longest = max(counts)
    room = length - longest
    reached = [1]
    lengths = sorted(size for size in counts if size <= room)
    left = {size: min(counts[size] - (size == longest), room // size) for size in lengths}
    for size in lengths:
        sums, copies, step = reached[-1], left[size], 1
        while copies:
            step = min(step, copies)
            sums |= sums << step * size & (2 << room) - 1
            copies -= step
            step *= 2
        reached.append(sums)
    total, chosen = reached[-1].bit_length() - 1, {longest: 1}
    for size, below in zip(reversed(lengths), reversed(reached[:-1])):
        uses = next(n for n in range(min(left[size], total // size), -1, -1) if below >> total - n * size & 1)
        if uses:
            chosen[size] = chosen.get(size, 0) + uses
            total -= uses * size
    return chosen


def fill_sequences(counts: Mapping[int, int], length: int) -> list[tuple[int, int, int, int, int, int]]:
    """Which places the pieces of each length take: ``(length, from, uses, copies, sequence, offset)``.

    The best filling is repeated for as long as the pieces last, so the number of steps depends
    on ``length`` alone, not on how many pieces there are.
    """
    left, taken, sequence, places = dict(counts), dict.fromkeys(counts, 0), 0, []
    while left:
        chosen = fullest(left, length)
        copies = min(left[size] // uses for size, uses in chosen.items())
        starts = accumulate((size * uses for size, uses in chosen.items()), initial=0)
        for (size, uses), start in zip(chosen.items(), starts):
            places.append((size, taken[size], uses, copies, sequence, start))
            taken[size] += uses * copies
            left[size] -= uses * copies
            if not left[size]:
                del left[size]
        sequence += copies
    return places


def packed(pieces: DataFrame, length: int = 1024) -> DataFrame:
    """``pieces`` with the sequence that each belongs to and its place there: ``sequence_id``, ``offset``.

    ``pieces`` has a column ``length`` from 1 to ``length``. The driver gets one
    number for each length. Sequences have no gaps before their end; an empty
    table gives no rows. Other columns stay, those two are replaced.
    """
    others = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    pieces = pieces.select("length", F.struct(*others).alias("kept"))
    pieces = numbered(pieces.sortWithinPartitions("length"), ["length"], "number")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = np.array(sorted(fill_sequences(counts, length)), np.int64).reshape(-1, 6)
    # One ascending key for both columns: pieces of a length lie between its multiple of a large number and the next.
    most = max(counts.values(), default=0) + 1
    keys = places[:, 0] * most + places[:, 1]

    @pandas_udf("struct<sequence_id:long,offset:long>")
    def place(size: pd.Series, number: pd.Series) -> pd.DataFrame:
        row = places[np.searchsorted(keys, size * most + number, side="right") - 1]
        copy, use = np.divmod(number - row[:, 1], row[:, 2])
        return pd.DataFrame({"sequence_id": row[:, 4] + copy, "offset": row[:, 5] + use * size})

    found = pieces.select("kept", place.asNondeterministic()("length", "number").alias("found"))
    return found.select("kept.*", "found.*")


def pack_documents(docs: DataFrame, length: int = 1024, ranks: str | None = None) -> DataFrame:
    """The pieces of all documents with their places in as few sequences as can be; see ``cut_documents`` and ``packed``."""
    return packed(saved(cut_documents(docs, length, ranks), "pieces"), length)
