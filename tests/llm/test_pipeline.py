"""The whole preparation of training data on small tables.

All texts are made up for the test, insults and the password included.
"""

from __future__ import annotations

import corpus_pipeline
from tests.llm.test_operators import VOCABULARY, prose


def test_every_stage_takes_effect_on_its_documents_only(spark, tmp_path):
    toxic = {i for i in range(600) if i % 4 == 0}
    texts = {i: " ".join(prose(i, 60) + (["you", "blarg" + VOCABULARY[i % 40], "idiot"] if i in toxic else []) + prose(i + 7000, 20)) for i in range(600)}
    question = " ".join(f"{w}x" for w in prose(9001, 25))
    secret = " ".join(prose(9002, 60)) + " password = abcDEF123 " + " ".join(prose(9003, 20))
    copied = texts[1].upper()
    texts |= {1001: copied, 1002: copied, 1003: f"{' '.join(prose(9004, 40))} {question.upper()}! {' '.join(prose(9005, 40))}", 1004: secret}
    rows = [(i, text, "en", None if i % 2 else "web", len(text)) for i, text in texts.items()] + [(1005, None, None, None, None)]
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, 1, int(i in toxic)) for i in range(600)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, question), (2, None)], "item_id long, text string"),
    }
    for name, (content, schema) in tables.items():
        spark.createDataFrame(content, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = {r.doc_id: r.text for r in found.collect()}
    clean = set(range(600)) - toxic
    assert len(clean & set(kept)) > 0.98 * len(clean) and len(toxic & set(kept)) < 0.05 * len(toxic)
    assert set(kept) - set(range(600)) == {1004, 1005} and 1 in kept
    assert kept[1004] == secret.replace("password = abcDEF123", "[SECRET]") and kept[1005] is None
    assert all(kept[i] == texts[i] for i in clean & set(kept))
