"""SentencePiece encoding, decoding and token counts over whole texts.

An Aho-Corasick automaton holds the vocabulary. It reads a text once; at each
position its output links list every piece that ends there, and each of these
pieces extends the best path to the position where it begins.

What makes a path best depends on the kind of model, so that the ids equal
those of the SentencePiece library:

- unigram models: the greatest sum of scores, in the library's precision; on a
  tie the longer last piece wins;
- BPE models: the sum of scores does not decide there. A piece may follow
  another only if merging their joint text would give just these two pieces.
  Exactly one path to each position meets this rule.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Callable, Iterable
from functools import cached_property
from struct import pack, unpack

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from sentencepiece import sentencepiece_model_pb2 as model_pb2

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
REMEMBERED = 500_000
SIGNS = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum())


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def float32(x: float) -> float:
    return unpack("f", pack("f", x))[0]


class Remembered(dict):
    """Results of ``find`` by part of a text. Only those of short parts stay, and a bounded number of them.

    ``cut`` tells where a part falls into two that can be looked up one by one, or 0.
    """

    def __init__(self, find: Callable, cut: Callable[[str], int]):
        self.find, self.cut = find, cut

    def __missing__(self, part: str):
        if at := self.cut(part):
            return self[part[:at]] + self[part[at:]]
        found = self.find(part)
        if len(part) < 64 and len(self) < REMEMBERED:
            self[part] = found
        return found


class PieceModel:
    """A SentencePiece model given as the bytes of its file."""

    def __init__(self, data: bytes):
        proto = model_pb2.ModelProto.FromString(data)
        kind = model_pb2.ModelProto.SentencePiece
        self.data = data
        self.merges = proto.trainer_spec.model_type == model_pb2.TrainerSpec.BPE
        if not self.merges and proto.trainer_spec.model_type != model_pb2.TrainerSpec.UNIGRAM:
            raise ValueError("only unigram and BPE models are supported")
        self.types = [p.type for p in proto.pieces]
        self.names = [p.piece for p in proto.pieces]
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type in (kind.NORMAL, kind.USER_DEFINED)}
        if self.merges and kind.USER_DEFINED in self.types:
            raise ValueError("BPE models with user-defined pieces are not supported")
        normal = [p.score for p in proto.pieces if p.type == kind.NORMAL]
        self.scores = [
            len(p.piece.encode()) * max(normal) - 0.1 if p.type == kind.USER_DEFINED else p.score for p in proto.pieces
        ]
        self.unknown = self.types.index(kind.UNKNOWN)
        self.unknown_score = min(normal) - UNKNOWN_PENALTY
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == kind.BYTE}
        self.dummy_prefix = proto.normalizer_spec.add_dummy_prefix
        self.joins: dict[int, bool] = {}
        self.encoded, self.counted = Remembered(self.encode_part, self.cut), Remembered(self.count_part, self.cut)

    def __reduce__(self):
        return PieceModel, (self.data,)

    @cached_property
    def normalizer(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.data)

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            found.add_word(piece, (len(piece), i))
        found.make_automaton()
        return found

    @cached_property
    def neighbours(self) -> frozenset[str]:
        """All pairs of characters that stand next to each other in some piece."""
        return frozenset(p[i : i + 2] for p in self.ids for i in range(len(p) - 1))

    @cached_property
    def parts(self) -> re.Pattern:
        """Cuts a normalized text before space marks, if no piece can cross there, so that words can be remembered.

        Sums of scores are rounded along the whole text, so unigram models get the text in one part.
        """
        crossing = any(pair[1] == SPACE != pair[0] for pair in self.neighbours)
        return re.compile("(?s).+" if crossing or not self.merges else f"{SPACE}*[^{SPACE}]+|{SPACE}+")

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging neighbours, the best-scored merge first."""
        parts: list[str | None] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue: list[tuple[float, int, str]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < len(parts) and (i_j := parts[i] + parts[j]) in self.ids:
                heapq.heappush(queue, (-self.scores[self.ids[i_j]], i, i_j))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while queue:
            _, i, joined = heapq.heappop(queue)
            if parts[i] is None or (j := after[i]) >= len(parts) or parts[i] + parts[j] != joined:
                continue
            parts[i], parts[j], after[i] = joined, None, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [p for p in parts if p is not None]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging the text of two pieces gives just these two; remembered for each pair."""
        pair = [self.names[left], self.names[right]]
        known = self.merged("".join(pair)) == pair
        if len(self.joins) < REMEMBERED:
            self.joins[left * len(self.names) + right] = known
        return known

    def best_path(self, part: str) -> tuple[list[int], list[int], list[int]]:
        """The best path to each position: where its last piece begins, that piece's id, and the number of ids so far.

        A character outside the vocabulary stands by itself, with the id -1. It counts as its
        bytes, or else as one unknown id together with unknown characters before it.
        """
        size = len(part)
        begins, lasts, counts = [-1] * (size + 1), [-1] * (size + 1), [0] * (size + 1)
        fill = self._merged_path if self.merges else self._scored_path
        fill(part, begins, lasts, counts)
        return begins, lasts, counts

    def _unknown_count(self, part: str, at: int, begins: list[int], lasts: list[int]) -> int:
        if self.bytes:
            return len(part[at - 1].encode())
        return int(begins[at - 1] < 0 or lasts[at - 1] >= 0)

    def _merged_path(self, part: str, begins: list[int], lasts: list[int], counts: list[int]) -> None:
        size, joins = len(self.names), self.joins

        def settle(end: int) -> None:
            first = end
            while first and begins[first] < 0:
                first -= 1
            for at in range(first + 1, end + 1):
                counts[at] = counts[at - 1] + self._unknown_count(part, at, begins, lasts)
                begins[at] = at - 1

        for last, (length, piece) in self.automaton.iter(part):
            end = last + 1
            if begins[end] >= 0:
                continue
            begin = end - length
            if begin:
                if begins[begin] < 0:
                    settle(begin)
                if (left := lasts[begin]) >= 0:
                    fits = joins.get(left * size + piece)
                    if not (self.may_follow(left, piece) if fits is None else fits):
                        continue
            begins[end], lasts[end], counts[end] = begin, piece, counts[begin] + 1
        settle(len(part))

    def _scored_path(self, part: str, begins: list[int], lasts: list[int], counts: list[int]) -> None:
        best = [0.0] + [float("-inf")] * len(part)
        settled = 0

        def settle(end: int) -> None:
            for at in range(settled + 1, end + 1):
                total = float32(best[at - 1] + self.unknown_score)
                if part[at - 1] not in self.ids and total > best[at]:
                    counts[at] = counts[at - 1] + self._unknown_count(part, at, begins, lasts)
                    begins[at], lasts[at], best[at] = at - 1, -1, total

        for last, (length, piece) in self.automaton.iter(part):
            begin = last + 1 - length
            if last > settled:
                settle(last)
                settled = last
            if (total := float32(best[begin] + self.scores[piece])) > best[last + 1]:
                begins[last + 1], lasts[last + 1], best[last + 1] = begin, piece, total
                counts[last + 1] = counts[begin] + 1
        settle(len(part))

    def encode_part(self, part: str) -> bytes:
        """The ids of a part as 32-bit integers."""
        begins, lasts, _ = self.best_path(part)
        path, end = [], len(part)
        while end:
            path.append((lasts[end], end))
            end = begins[end]
        ids: list[int] = []
        for piece, end in reversed(path):
            if piece >= 0:
                ids.append(piece)
            elif self.bytes:
                ids += [self.bytes[b] for b in part[end - 1].encode()]
            elif not ids or ids[-1] != self.unknown:
                ids.append(self.unknown)
        return pack(f"{len(ids)}i", *ids)

    def count_part(self, part: str) -> int:
        """The number of ids of a part, as the best path carries it; the path itself is not walked."""
        return self.best_path(part)[2][-1]

    def _split(self, text: str | None) -> Iterable[str]:
        return self.parts.findall(self.normalizer.normalize(text)) if text else ()

    def cut(self, part: str) -> int:
        """Where the signs at the end of a word begin, if no piece joins them to it; else 0."""
        at = len(part.rstrip(SIGNS))
        return at if self.merges and 0 < at < len(part) and part[at - 1 : at + 1] not in self.neighbours else 0

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text; none for null and empty texts."""
        return np.frombuffer(b"".join(map(self.encoded.__getitem__, self._split(text))), np.int32)

    def count(self, text: str | None) -> int:
        """The number of ids that ``encode`` would return."""
        return sum(map(self.counted.__getitem__, self._split(text)))

    @cached_property
    def spelled(self) -> list[bytes]:
        """What each id stands for, as bytes of text."""
        kind = model_pb2.ModelProto.SentencePiece
        out = [
            b"" if t == kind.CONTROL else " ⁇ ".encode() if t == kind.UNKNOWN else p.replace(SPACE, " ").encode()
            for p, t in zip(self.names, self.types, strict=True)
        ]
        for b, i in self.bytes.items():
            out[i] = bytes([b])
        return out

    def decode(self, ids: Iterable[int]) -> str:
        text = b"".join(map(self.spelled.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(" ") if self.dummy_prefix else text


def read_model(docs: DataFrame, path: str | None):
    """The model file, read on the driver and broadcast; a vocabulary does not grow with the data."""
    with open(path or default_model(), "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(PieceModel(file.read()))


def id_lists(pieces: PieceModel, texts: pa.Array) -> pa.Array:
    """The ids of each text, held as one run of integers; null for null."""
    ids = [pieces.encode(t.as_py()) for t in texts]
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    values = np.concatenate([np.zeros(0, np.int32), *ids])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values), mask=texts.is_null())


def id_texts(pieces: PieceModel, lists: pa.Array) -> pa.Array:
    """The text that each list of ids stands for; null for null."""
    return pa.array((None if x.values is None else pieces.decode(x.values.to_pylist()) for x in lists), pa.string())


def encoded(docs: DataFrame, model: str | None = None, column: str = "piece_ids") -> DataFrame:
    """``docs`` with the ids of each text in a further column, which replaces one of that name.

    Null texts get null, empty texts an empty list. ``model`` is the path of a
    SentencePiece model file.
    """
    pieces = read_model(docs, model)

    @arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return id_lists(pieces.value, texts)

    # Otherwise Spark would encode again for each later column that uses the ids.
    return docs.withColumn(column, ids.asNondeterministic()("text"))


def decoded(rows: DataFrame, model: str | None = None, ids: str = "piece_ids", column: str = "decoded") -> DataFrame:
    """``rows`` with the text that each list of ids stands for in a further column; null for null."""
    pieces = read_model(rows, model)

    @arrow_udf("string")
    def text(lists: pa.Array) -> pa.Array:
        return id_texts(pieces.value, lists)

    return rows.withColumn(column, text(ids))


def encoded_and_decoded(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``docs`` with the columns of both ``encoded`` and ``decoded``, in one pass with one copy of the model."""
    pieces = read_model(docs, model)

    @arrow_udf("struct<piece_ids:array<int>,decoded:string>")
    def both(texts: pa.Array) -> pa.Array:
        ids = id_lists(pieces.value, texts)
        return pa.StructArray.from_arrays([ids, id_texts(pieces.value, ids)], ["piece_ids", "decoded"])

    # Otherwise Spark would encode once for each of the two columns.
    found = docs.withColumn("_both", both.asNondeterministic()("text"))
    return found.withColumns({name: F.col(f"_both.{name}") for name in ("piece_ids", "decoded")}).drop("_both")


def token_counts(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``(doc_id, n_tokens)`` for every row of ``docs``; null and empty texts have 0 tokens."""
    pieces = read_model(docs, model)

    @arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array((pieces.value.count(t.as_py()) for t in texts), pa.int64())

    return docs.select("doc_id", count("text").alias("n_tokens"))
