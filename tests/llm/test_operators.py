"""The operators for training corpora, against brute force and the tokenizer library.

All texts are made up for the tests, credentials and toxic phrases included.
"""

from __future__ import annotations

import os
import random
import re
from itertools import combinations, count

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from parlex.llm import decontamination, embeddings, licenses, pieces, quality, secrets, simhash, substrings, toxicity
from parlex.llm.components import connected_components

DOCS = "doc_id long, text string, code string, words int, label string, _id string"
VOCABULARY = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ra", "so") for b in ("n", "r", "st", "th", "va", "zi", "")]


def prose(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(VOCABULARY, k=n)


def frame(spark, texts):
    """Documents with the ids 0, 1, ... and further columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, "x", 1, "y", "z") for i, t in enumerate(texts)], DOCS)


def components(n, links):
    root = list(range(n))
    for _ in range(n):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_connected_components_follow_long_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (150, 149), (None, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 151), 100)}


def test_near_duplicates_equal_a_search_of_all_pairs(spark):
    base = prose(1, 300)
    texts = [None, "", " \t ", "One", "ONE", "one two three"] + [" ".join(prose(i, 120)) for i in range(30)]
    for i in range(25):
        copy = list(base)
        copy[i * 7] = "changed"
        texts.append(" ".join(copy))
    texts += [" ".join(base)] * 5
    codes = [simhash.fingerprint(t, 4) % 2**64 for t in texts]
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if (codes[a] ^ codes[b]).bit_count() <= 4]
    rows = {r.doc_id: r for r in simhash.near_duplicates(frame(spark, texts)).collect()}
    assert [rows[i].fingerprint for i in range(len(texts))] == [f"{c:016x}" for c in codes]
    assert [rows[i].component_id for i in range(len(texts))] == components(len(texts), links)
    kept = simhash.without_near_duplicates(frame(spark, texts))
    assert {r.doc_id for r in kept.collect()} == set(components(len(texts), links))
    assert kept.columns == frame(spark, []).columns


@pytest.mark.parametrize("equal_bits", [0, 30])
def test_tree_search_finds_every_close_pair(equal_bits):
    draw = np.random.default_rng(3)
    codes = draw.integers(0, 2**64, 4000, dtype=np.uint64)
    codes[:3000] &= ~np.uint64(2**equal_bits - 1)
    near = codes[:1000].copy()
    for _ in range(4):
        near ^= np.uint64(1) << draw.integers(0, 64, 1000).astype(np.uint64)
    codes = np.unique(np.concatenate([codes, near]))
    sample, numbers = draw.permutation(codes)[:2000], count()
    found, shards = set(), []
    for mask in simhash.parts(4):
        tree = simhash.build_tree(sample, mask, 4, 100, numbers)
        for shard, rows, home in simhash.route(tree, codes, np.arange(len(codes)), np.ones(len(codes), bool)):
            shards.append((shard, len(rows)))
            for a, b in simhash.close_pairs(codes[rows], rows, home, 4):
                found |= {(min(x), max(x)) for x in zip(a.tolist(), b.tolist(), strict=True)}
    expected = {(i, i + 1 + j) for i in range(len(codes)) for j in np.flatnonzero(simhash.distance(codes[i + 1 :], codes[i]) <= 4)}
    assert {(a, b) for a, b in found if a != b} == expected
    assert len(dict(shards)) == len(shards) > 100
    if not equal_bits:
        assert sum(rows for _, rows in shards) == 5 * len(codes)


def removed_by_definition(texts, window):
    words, first, out = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts], {}, []
    for i, w in enumerate(words):
        for p in range(len(w) - window + 1):
            first.setdefault(tuple(w[p : p + window]), i)
    for i, w in enumerate(words):
        covered = {p + k for p in range(len(w) - window + 1) if first[tuple(w[p : p + window])] < i for k in range(window)}
        out.append([x for k, x in enumerate(w) if k not in covered])
    return words, out


def test_repeated_passages_equal_their_definition(spark):
    shared, other = prose(1, 70), prose(2, 60)
    texts = [None, "", "a b", " ".join(prose(3, 90))]
    texts += [" ".join(prose(i, 30) + shared + prose(i + 1, i) + other[i % 3 :]) for i in range(10, 18)]
    texts += [texts[4]] * 3 + ["again " * 200, "again\t" * 130, " ".join(shared[:49]), " ".join(shared[:50])]
    words, kept = removed_by_definition(texts, 50)
    rows = {r.doc_id: r for r in substrings.repeated_passages(frame(spark, texts)).collect()}
    for i, w in enumerate(words):
        assert (rows[i].n_words, rows[i].n_removed) == (len(w), len(w) - len(kept[i]))
        assert rows[i].kept_text == (" ".join(kept[i]) if len(kept[i]) < len(w) else None)


@pytest.fixture(scope="module")
def model_file():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@pytest.mark.parametrize("kind", ["merges", "scores", "scores without bytes"])
def test_pieces_equal_the_tokenizer_library(model_file, kind):
    proto = model_pb2.ModelProto.FromString(model_file)
    if kind != "merges":
        # The same pieces as a unigram model, with made-up scores that often tie.
        proto.trainer_spec.model_type = model_pb2.TrainerSpec.UNIGRAM
        for i, piece in enumerate(proto.pieces):
            if piece.type == piece.NORMAL:
                piece.score = -3 - i % 97 / 10
    if kind == "scores without bytes":
        proto.trainer_spec.byte_fallback = False
        kept = [p for p in proto.pieces if p.type != p.BYTE]
        del proto.pieces[:]
        proto.pieces.extend(kept)
    data = proto.SerializeToString()
    ours, theirs = pieces.PieceModel(data), sentencepiece.SentencePieceProcessor(model_proto=data)
    draw = random.Random(4)
    signs = ["a", "the", " ", "   ", "▁", "\n", "é", "漢", "😀", "1", "ing", "!!", ".", "Word", "\t"]
    texts = ["".join(draw.choices(signs, k=draw.randint(0, 40))) for _ in range(800)] + ["x" * 3000, " " * 99]
    for text in texts:
        ids = theirs.encode(text)
        assert ours.encode(text).tolist() == ids
        assert ours.count(text) == len(ids)
        assert ours.decode(ids) == theirs.decode(ids)


def test_encoding_round_trip_and_counts(spark):
    texts = [None, "", "One two,  three\n", "漢字 😀"]
    rows = pieces.decoded(pieces.encoded(frame(spark, texts))).orderBy("doc_id").collect()
    assert [r.decoded for r in rows] == texts
    assert pieces.encoded_and_decoded(frame(spark, texts)).orderBy("doc_id").collect() == rows
    counts = {r.doc_id: r.n_tokens for r in pieces.token_counts(frame(spark, texts)).collect()}
    assert counts == {i: len(r.piece_ids or []) for i, r in enumerate(rows)}


def test_benchmark_passages_are_found_despite_replaced_words(spark):
    item = prose(5, 40)
    changed = [w if k % 9 else "other" for k, w in enumerate(item)]
    texts = [None, "", " ".join(prose(6, 200)), " ".join(prose(7, 50) + item), ", ".join(item).upper(), " ".join(changed + ["end"])]
    texts += [" ".join(prose(8, 30) + item[:20] + prose(9, 30)), " ".join(item[:6])]
    benchmark = spark.createDataFrame([(5, " ".join(item)), (3, " ".join(item)), (9, None), (10, "short text")], "item_id long, text string")
    found = decontamination.contaminated_documents(frame(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(3, 3), (4, 3), (5, 3), (6, 3)}
    kept = decontamination.without_benchmark(frame(spark, texts), benchmark)
    assert {r.doc_id for r in kept.collect()} == {0, 1, 2, 7}


def test_linked_embeddings_equal_all_cosines(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 16))
    rows = [(i, (centres[i % 6] + draw.normal(size=16) * 0.06).tolist(), i % 2) for i in range(150)]
    rows += [(200 + i, rows[3][1], 1) for i in range(20)] + [(300, None, 1), (301, [0.0] * 16, 1), (302, rows[0][1], None)]
    rows += [(303, [float("nan")] + [1.0] * 15, 0), (304, [None] + [1.0] * 15, 0), (305, [1.0, 0.0], 0), (3, rows[3][1], 1)]
    found = {r.vec_id: r for r in embeddings.linked_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    good = [r for r in rows[:170]]
    units = np.array([np.float32(v) for _, v, _ in good], np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([x for *_, x in good])
    near = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    root = components(len(good), np.argwhere(near).tolist())
    for k, (i, *_) in enumerate(good):
        assert (found[i].n_links, found[i].component_id) == (near[k].sum(), good[root[k]][0])
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i in range(300, 306))


@pytest.mark.parametrize(("dimensions", "mean"), [(2, 0), (8, 0), (16, 0), (32, 0), (64, 0), (64, 0.95)])
def test_close_embeddings_share_a_bucket(dimensions, mean):
    draw = np.random.default_rng(8)
    centre = np.eye(dimensions)[0] * mean

    def off_centre(n):
        return embeddings.unit(centre + draw.normal(size=(n, dimensions)) * np.sqrt((1 - mean**2) / dimensions))

    learned, a = embeddings.learn_tables(off_centre(5000), 0.98), off_centre(4000)
    for noise in (0.05, 0.1, 0.15, 0.19):
        b = embeddings.unit(a + draw.normal(size=a.shape) * noise / np.sqrt(dimensions))
        close = (a * b).sum(axis=1) >= 0.98
        keys = [embeddings.table_keys(x[close], *learned, np.zeros(close.sum())) for x in (a, b)]
        assert (keys[0] == keys[1]).any(axis=1).mean() > 0.995


def test_cells_stay_small_when_one_bucket_is_hot(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 20)
    monkeypatch.setattr(embeddings, "GROUP_ROWS", 200)
    filed = spark.range(2000).selectExpr("id", "array(if(id < 1000, 0L, id), 5000 + id % 400) as keys")
    cells = embeddings.in_cells(filed).groupBy("cell").count().collect()
    assert sum(r["count"] for r in cells) == 1000 * 50 + 2000
    assert max(r["count"] for r in cells) < 5 * 200


def test_secrets_and_their_redaction(spark):
    # All credentials here are made up.
    key, letters = "AKIA" + "Q7" * 10, secrets.ENCODINGS[-2][1]
    texts = [None, "", f"é API_KEY = 'abc.def1' and {key}.", "secret=token:abcdefgh", "hash " + "0a1b2c3d" * 5, "see " + "Ab1" * 15]
    texts += ["password: abc", "supercalifragilisticexpialidocious " * 3] + ["é " + "".join(random.Random(i).choices(letters, k=44)) for i in range(60)]
    rows = {r.doc_id: r for r in secrets.secrets(frame(spark, texts)).collect()}
    base = {i: [(s.kind, s.start, s.end) for s in rows[i].base] for i in rows}
    assert base[2] == [("assign", 2, 21), ("access", 27, 51)]
    assert base[3] == [] and base[6] == [] and base[0] == []
    assert base[4] == [("hex", 5, 45)]
    assert rows[5].added == rows[7].added == []
    random_tokens = [[(s.start, s.end) for s in rows[i].added] for i in range(8, 68)]
    assert random_tokens.count([(2, 46)]) > 50
    clean = {r.doc_id: r.text for r in secrets.redacted(frame(spark, texts)).collect()}
    assert clean[2] == "é [SECRET]' and [SECRET]."
    assert [clean[i] for i in (0, 1, 3, 6)] == [texts[i] for i in (0, 1, 3, 6)]


def test_redaction_of_rows_without_an_id_of_their_own(spark):
    # The passwords are made up for this test.
    rows = [(1, "password=abcdef1", 16, "x"), (1, "so password=abcdef2 it is", 25, "y"), (None, "token: abcdef3", 14, None)]
    rows += [(1, "password=abcdef1", 16, "x"), (2, None, None, "z"), (None, "", 0, "z"), (3, "calm", 99, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, base string")
    found = secrets.redacted(docs)
    assert found.schema.names == docs.schema.names and found.dtypes == docs.dtypes
    expected = [(1, "[SECRET]", 8, "x"), (1, "so [SECRET] it is", 17, "y"), (None, "[SECRET]", 8, None)]
    expected += [(1, "[SECRET]", 8, "x"), (2, None, None, "z"), (None, "", 0, "z"), (3, "calm", 99, "z")]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
    assert secrets.redacted(docs.limit(0)).count() == 0


def test_license_notices_and_whole_texts(spark):
    full = dict(licenses.KNOWN_TEXTS)["ISC"]
    texts = [None, "", "Text.\nreleased under the MIT licence\nMore.", full.upper().replace("<YEAR> <OWNER>", "2020 A. Name"), "MIT"]
    found = {(r.doc_id, r.license_id, r.is_whole_text) for r in licenses.license_matches(frame(spark, texts)).collect()}
    assert found == {(2, "MIT", False), (3, "ISC", True)}


def test_whole_licenses_with_a_holder_filled_in(spark):
    known = [(name, text) for name, text in licenses.KNOWN_TEXTS if "\n" in text]
    texts = [re.sub("<(owner|copyright holders)>", "A. Name", text.replace("<year>", "2020")) for _, text in known]
    mit = [name for name, _ in known].index("MIT")
    texts.append(texts[mit].replace("2020 ", ""))
    found = {(r.doc_id, r.license_id) for r in licenses.license_matches(frame(spark, texts)).filter("is_whole_text").collect()}
    assert found == {(i, name) for i, (name, _) in enumerate([*known, known[mit]])}


def test_whole_licenses_in_their_usual_forms(spark):
    known = {name: text for name, text in licenses.KNOWN_TEXTS if "\n" in text}
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0"} < set(known)
    bsd = known["BSD-3-Clause"].replace("the University", "A. Name Inc.").replace("THE REGENTS", "A. NAME INC.")
    forms = [
        ("MIT", "The MIT License (MIT)\n\n" + known["MIT"]),
        ("MIT", " ".join(known["MIT"].split("\n\n", 1)[1].split())),
        ("BSD-3-Clause", "BSD 3-Clause License\n\n" + re.sub(r"(?m)^\d\.", "*", bsd)),
        ("Apache-2.0", known["Apache-2.0"].split("APPENDIX")[0]),
        ("Apache-2.0", re.sub(r"(?<=\S)\n(?=\s*\S)", " ", known["Apache-2.0"].split("END OF TERMS")[0])),
        (None, known["MIT"] + "\nOnly on Sundays."),
        (None, "MIT License"),
    ]
    found = {r.doc_id: r.license_id for r in licenses.license_matches(frame(spark, [text for _, text in forms])).filter("is_whole_text").collect()}
    assert found == {i: name for i, (name, _) in enumerate(forms) if name}


def labelled(spark, texts, labels, column):
    rows = [(i, x) for i, x in enumerate(labels)] + [(5000, 1), (1, None)]
    return frame(spark, texts), spark.createDataFrame(rows, f"doc_id long, {column} int")


def test_toxicity_on_held_out_documents(spark):
    labels = [int(i % 4 == 0) for i in range(600)]
    texts = [" ".join(prose(i, 60) + ["you", "blarg" + VOCABULARY[i % 40], "idiot"][: 3 * x] + prose(i + 1, 20)) for i, x in enumerate(labels)]
    docs, marks = labelled(spark, texts + [None, ""], labels, "toxic")
    scores = {r.doc_id: r.score for r in toxicity.scored(docs, marks).collect()}
    assert np.mean([(scores[i] >= 0.7) == x for i, x in enumerate(labels)]) > 0.97
    assert all(0 <= s <= 1 for s in scores.values()) and scores[600] == scores[601] < 0.7
    assert toxicity.without_toxic(docs, marks).columns == docs.columns
    none = toxicity.scored(docs, marks.filter("false"))
    assert {r.score for r in none.collect()} == {0.0}


def test_quality_on_held_out_documents(spark):
    labels = [int(i % 3 > 0) for i in range(300)]
    texts = [" ".join(prose(i, 80) + (prose(i, 80) if x else ["Buy!!", "$$$"] * 40)) for i, x in enumerate(labels)]
    docs, marks = labelled(spark, texts + [None, ""], labels, "quality")
    scores = {r.doc_id: r.score for r in quality.scored(docs, marks).collect()}
    assert np.mean([(scores[i] >= 0.5) == x for i, x in enumerate(labels)]) > 0.97
    assert scores[300] == scores[301] and 0 <= scores[300] <= 1


def test_attention_gradients_match_differences():
    draw = np.random.default_rng(2)
    model, x, starts, labels = quality.AttentionModel(), draw.normal(size=(9, quality.N_FEATURES)), np.array([0, 4, 5]), np.array([1.0, 0, 1])

    def loss():
        y = model.forward(x, starts)["y"]
        return -np.sum(labels * np.log(y) + (1 - labels) * np.log(1 - y))

    f = model.forward(x, starts)
    for name, gradient in model.gradients(f, starts, f["y"] - labels).items():
        weight = model.weights[name].reshape(-1)
        before, weight[0] = weight[0], weight[0] + 1e-6
        changed, weight[0] = loss(), before
        assert (changed - loss()) / 1e-6 == pytest.approx(gradient.reshape(-1)[0], abs=1e-4)


def test_empty_tables(spark):
    docs = frame(spark, [])
    marks = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    results = [
        simhash.near_duplicates(docs), substrings.repeated_passages(docs), decontamination.contaminated_documents(docs, benchmark),
        secrets.secrets(docs), licenses.license_matches(docs), pieces.encoded(docs), pieces.token_counts(docs),
        toxicity.scored(docs, marks), quality.scored(docs, marks), embeddings.linked_embeddings(vectors),
    ]
    assert [r.count() for r in results] == [0] * len(results)
