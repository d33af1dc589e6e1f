"""Document quality by attention over passages, learned from labels of whole documents.

A text is a bag of passages. Each passage is described by a few ratios and
encoded by a hidden layer; a gated attention layer weighs the encoded passages,
and the document's score is that of their weighted mean. Only the documents have
labels: training decides which passages matter.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from parlex.llm.common import labelled_sample

LABELLED_ROWS = 6_000
PASSAGE_WORDS = 64
HIDDEN = 16
EPOCHS = 400

#: Groups of bytes: upper case, lower case, digits, ends of sentences and commas, other signs, and non-ASCII.
KINDS = np.full(256, 5, np.uint8)
KINDS[:128] = 4
KINDS[65:91] = 0
KINDS[97:123] = 1
KINDS[48:58] = 2
KINDS[[44, 46, 39, 45]] = 3
KINDS[:33] = 6
N_FEATURES = 12


def passage_features(words: list[str]) -> list[float]:
    """Ratios that tell prose from lists, shouting, symbol noise and repetition."""
    n = len(words)
    data = np.frombuffer("".join(words).encode("utf-8", "replace"), np.uint8)
    shares = np.bincount(KINDS[data], minlength=7)[:6] / len(data)
    distinct = len(set(words))
    repeated = sum(map(str.__eq__, words, words[1:]))
    return [
        *shares,
        distinct / n,
        repeated / n,
        len(data) / n / 10,
        sum(not w[0].isalnum() for w in words) / n,
        sum(not w[-1].isalnum() for w in words) / n,
        min(n, PASSAGE_WORDS) / PASSAGE_WORDS,
    ]


def bag(text: str | None) -> np.ndarray:
    """One row of features per passage; a single row of zeros for null and blank texts."""
    words = (text or "").split()
    rows = [passage_features(words[i : i + PASSAGE_WORDS]) for i in range(0, len(words), PASSAGE_WORDS)]
    return np.array(rows or [[0.0] * N_FEATURES])


class AttentionModel:
    """``encode``: tanh(x E); attention: softmax over passages of w (tanh(h V) * sigmoid(h U)); score: sigmoid(z c)."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.mean, self.scale = np.zeros(N_FEATURES), np.ones(N_FEATURES)
        shapes = {"E": (N_FEATURES + 1, HIDDEN), "V": (HIDDEN, HIDDEN), "U": (HIDDEN, HIDDEN), "w": (HIDDEN,), "c": (HIDDEN,), "b": (1,)}
        self.weights = {k: draw.normal(0, 0.3, s) for k, s in shapes.items()}

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """All documents at once; ``starts`` has the first passage of each."""
        p = self.weights
        x = np.hstack([(x - self.mean) / self.scale, np.ones((len(x), 1))])
        lengths = np.diff(np.append(starts, len(x)))
        h = np.tanh(x @ p["E"])
        t, s = np.tanh(h @ p["V"]), 1 / (1 + np.exp(-(h @ p["U"])))
        e = (t * s) @ p["w"]
        a = np.exp(e - np.repeat(np.maximum.reduceat(e, starts), lengths))
        a /= np.repeat(np.add.reduceat(a, starts), lengths)
        z = np.add.reduceat(a[:, None] * h, starts)
        return {"x": x, "h": h, "t": t, "s": s, "a": a, "z": z, "lengths": lengths, "y": 1 / (1 + np.exp(-(z @ p["c"] + p["b"])))}

    def gradients(self, f: dict[str, np.ndarray], starts: np.ndarray, error: np.ndarray) -> dict[str, np.ndarray]:
        """Of the loss by each weight, given its derivative ``error`` by the documents' linear scores."""
        p, lengths = self.weights, f["lengths"]
        dz = np.repeat(error[:, None] * p["c"], lengths, axis=0)
        da = (dz * f["h"]).sum(1)
        de = f["a"] * (da - np.repeat(np.add.reduceat(f["a"] * da, starts), lengths))
        dts = de[:, None] * p["w"]
        dt, ds = dts * f["s"] * (1 - f["t"] ** 2), dts * f["t"] * f["s"] * (1 - f["s"])
        dh = (f["a"][:, None] * dz + dt @ p["V"].T + ds @ p["U"].T) * (1 - f["h"] ** 2)
        return {
            "E": f["x"].T @ dh, "V": f["h"].T @ dt, "U": f["h"].T @ ds,
            "w": (f["t"] * f["s"]).T @ de, "c": f["z"].T @ error, "b": error.sum(keepdims=True),
        }

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS) -> AttentionModel:
        """Adam over all documents at once, on the cross-entropy of their labels."""
        x, starts = np.vstack(bags), np.cumsum([0, *(len(b) for b in bags[:-1])])
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-3
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, epochs + 1):
            f = self.forward(x, starts)
            for k, g in self.gradients(f, starts, (f["y"] - labels) / len(labels)).items():
                g = g + 1e-4 * self.weights[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                self.weights[k] -= 0.02 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
        return self

    def predict(self, bags: list[np.ndarray]) -> np.ndarray:
        if not bags:
            return np.zeros(0)
        return self.forward(np.vstack(bags), np.cumsum([0, *(len(b) for b in bags[:-1])]))["y"]


def fit(texts: DataFrame) -> AttentionModel:
    """Learn from ``(text, label)``. The texts become passage features on the executors; only these reach the driver."""

    @pandas_udf("array<float>")
    def flat(column: pd.Series) -> pd.Series:
        return pd.Series([bag(t).ravel().astype(np.float32) for t in column])

    rows = texts.select("label", flat("text").alias("x")).collect()
    model = AttentionModel()
    if not rows:
        return model
    return model.fit([np.reshape(r.x, (-1, N_FEATURES)) for r in rows], np.array([float(r.label) for r in rows]))


def scored(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> DataFrame:
    """``docs`` with the quality ``score`` of each whole text, from 0 to 1; higher is better.

    The model learns from at most ``rows`` labelled documents, none of them in
    the held-out third. Null and empty texts are scored as one empty passage.
    Without labelled rows the scores carry no meaning. A column named ``score``
    is replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(labelled_sample(docs, labels, "quality", rows)))

    @pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([model.value.predict([bag(t) for t in column[i : i + 500]]) for i in range(0, len(column), 500)] or [[]]))

    return docs.withColumn("score", score("text"))
