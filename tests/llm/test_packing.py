"""Documents packed into sequences, against the tokenizer library and the least number of sequences. Texts are made up."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from struct import pack
from zlib import crc32

import pytest
from tokenizers import Tokenizer

from parlex.llm import packing

SIGNS = [" ", "  ", "\n", " \n", "\t", "a", "Bé", "12", ".", "'s", " ", "\u0085", "\u001c", "😀", "мир", "<|endoftext|>", "漢字", "word "]


def ids_of(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, packing.END_ID] for t in texts]


def test_every_piece_has_its_ids_and_a_place_of_its_own(spark):
    draw = random.Random(5)
    texts = [None, "", " ", "same words again", "same words again"] + ["".join(draw.choices(SIGNS, k=draw.randint(1, 90))) for _ in range(300)]
    texts.append("many words and more " * 500)
    rows = [(i, t, "x", 7, None) for i, t in enumerate(texts)] + [(None, "no id", "y", 8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _place string, offset int, _found string").repartition(3)
    found = packing.pack_documents(docs, 64).collect()
    expected = []
    for i, ids in zip([*range(len(texts)), None], ids_of([*texts, "no id"])):
        cuts = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        expected += [(i, k, a, b - a, crc32(pack(f"<{b - a}I", *ids[a:b]))) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == Counter(expected)
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = [0, *(a + n for a, n in sorted(places))]
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64
    assert len(sequences) <= -(-sum(r.length for r in found) // 64) + 1


def test_no_documents_need_no_sequence(spark):
    found = packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"))
    assert found.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    assert found.count() == 0


@pytest.mark.parametrize("sizes", [(1, 100), (34, 60), (1, 20), (51, 100)])
def test_fillings_are_about_as_few_as_can_be(sizes):
    draw = random.Random(1)
    pieces = [draw.randint(*sizes) for _ in range(4000)]
    filled = Counter()
    for size, _, uses, copies, sequence, _ in packing.fill_sequences(Counter(pieces), 100):
        for copy in range(copies):
            filled[sequence + copy] += size * uses
    assert sum(filled.values()) == sum(pieces) and max(filled.values()) <= 100
    longer_than_half = sum(p > 50 for p in pieces)
    assert len(filled) <= 1.01 * max(-(-sum(pieces) // 100), longer_than_half, len(pieces) // (100 // sizes[0])) + 1


def test_the_fullest_choice_equals_a_search_of_all():
    draw = random.Random(2)
    for _ in range(100):
        pieces = [draw.randint(1, 30) for _ in range(draw.randint(1, 9))]
        sums = {max(pieces)}
        rest = sorted(pieces)[:-1]
        for p in rest:
            sums |= {s + p for s in sums if s + p <= 40}
        chosen = packing.fullest(Counter(pieces), 40)
        assert sum(size * n for size, n in chosen.items()) == max(sums)
        assert not Counter(chosen) - Counter(pieces)
