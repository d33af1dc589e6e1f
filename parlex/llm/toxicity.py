"""Toxicity scores: gradient-boosted trees over a few densities of a text, with isotonic calibration.

The word list has two parts: common insults given below, and stems learned from
the labelled texts. A stem is a whole word or its first letters, so inflected
and compound forms of an insult count too, in any language.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from parlex.llm.common import labelled_sample, saved

#: Common insults in English, German, French and Spanish.
INSULTS = """
idiot moron stupid dumb imbecile loser scum trash pathetic worthless disgusting clown bastard bitch
asshole retard jerk fool filth vermin garbage crap shit fuck fucking dumbass
arschloch dummkopf trottel schwachkopf abschaum wichser hurensohn dreckig
connard salaud abruti crétin ordure imbécile débile enculé
idiota estúpido imbécil gilipollas cabrón basura pendejo asqueroso
""".split()

#: Words that address the reader, in the same languages.
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine euch tu toi ton ta vous votre tú ti tus usted ustedes".split()

#: Signs that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$!", "oieastasi")

LABELLED_ROWS = 8_000
STEMS = 1_000
STEM_LETTERS = range(4, 11)
NEAR = 5
WORD = re.compile(r"[^\W\d_]+")
DISGUISED = re.compile(r"[^\W\d_]+(?:[013457@$!*.]+[^\W\d_]+)+")
N_FEATURES = 10


def stems_of(word: str) -> list[str]:
    """The stems a word may be listed under; ``$`` marks the end of a whole word."""
    return [word + "$", *(word[:k] for k in STEM_LETTERS if k < len(word))]


def features(text: str | None, stems: frozenset[str], known: dict[str, bool]) -> list[float]:
    """Densities of one text; all zero for null and blank texts. ``known`` remembers words that were looked up."""
    text = text or ""
    size = len(text.encode("utf-8", "replace"))
    if not size or text.isspace():
        return [0.0] * N_FEATURES
    signs = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    words = WORD.findall(text.lower())

    def listed(word: str) -> bool:
        if (hit := known.get(word)) is None:
            hit = not stems.isdisjoint(stems_of(word))
            if len(known) < 300_000:
                known[word] = hit
        return hit

    hits = [i for i, w in enumerate(words) if listed(w)]
    near = sum(not SECOND.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in hits)
    disguised = [w for w in DISGUISED.findall(text)] if any(c in text for c in "@$*0134") else []
    unmasked = sum(listed(re.sub(r"[*.]", "", w.lower().translate(DISGUISES))) for w in disguised)
    n = max(1, len(words))
    return [
        len(hits) / n,
        float(np.log1p(len(hits))),
        float(len({words[i] for i in hits})),
        near / n,
        float(np.log1p(near)),
        float(signs[65:91].sum()) / size,
        float(signs[33] + signs[63]) / size,
        float(signs[33:48].sum() + signs[58:65].sum()) / size,
        len(disguised) / n,
        float(np.log1p(unmasked)),
    ]


SECOND = frozenset(SECOND_PERSON)


def learned_stems(texts: DataFrame) -> list[str]:
    """Stems that occur almost only in toxic texts of ``(text, label)``, at most ``STEMS`` of them."""

    @pandas_udf("array<string>")
    def stems(column: pd.Series) -> pd.Series:
        return pd.Series([list({s for w in set(WORD.findall(t.lower())) for s in stems_of(w)}) for t in column])

    toxic = F.count_if(F.col("label") == 1)
    counts = texts.filter("text is not null").select("label", F.explode(stems("text")).alias("stem")).groupBy("stem")
    rare_elsewhere = counts.agg(toxic.alias("toxic"), F.count("*").alias("n")).filter("toxic >= 5 and toxic >= 0.9 * n")
    return [r.stem for r in rare_elsewhere.orderBy(F.desc("toxic"), "stem").limit(STEMS).collect()]


def fit(texts: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Learn from ``(doc_id, text, label)`` and return a function that adds ``score`` to rows with ``text``.

    A quarter of the rows is kept from the trees and calibrates their output.
    Without rows of both labels, every text gets the share of toxic rows as its
    score (0 without any rows).
    """
    spark = texts.sparkSession
    texts = texts.withColumn("calibrates", F.crc32(F.concat(F.lit("calibration"), F.col("doc_id").cast("string"))) % 4 == 0)
    texts = saved(texts, "labelled")
    stems = spark.sparkContext.broadcast(frozenset([w + "$" for w in INSULTS] + learned_stems(texts.filter("not calibrates"))))
    known: dict[str, bool] = {}

    @pandas_udf("array<float>")
    def measured(column: pd.Series) -> pd.Series:
        return pd.Series([np.array(features(t, stems.value, known), np.float32) for t in column])

    rows = saved(texts.select("calibrates", F.col("label").cast("double").alias("label"), measured("text").alias("x")).coalesce(2), "features")
    by_part = {(r.calibrates, r.label): r["count"] for r in rows.groupBy("calibrates", "label").count().collect()}
    if len(by_part) < 4:
        total = sum(by_part.values())
        share = sum(n for (_, label), n in by_part.items() if label == 1) / total if total else 0.0
        return lambda docs: docs.withColumn("score", F.lit(share))
    rows = rows.withColumn("features", array_to_vector("x"))
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.3, seed=7, minInstancesPerNode=3).fit(rows.filter("not calibrates"))
    raw = vector_to_array("probability")[1]
    curve = IsotonicRegression(featuresCol="raw", predictionCol="calibrated").fit(trees.transform(rows.filter("calibrates")).withColumn("raw", raw))

    def score(docs: DataFrame) -> DataFrame:
        kept = [F.col(f"row.{c}") for c in docs.columns if c != "score"]
        inputs = docs.select(F.struct(*docs.columns).alias("row"), array_to_vector(measured("text")).alias("features"))
        scored = curve.transform(trees.transform(inputs).withColumn("raw", raw))
        return scored.select(*kept, F.greatest(F.lit(0.0), F.least(F.lit(1.0), "calibrated")).alias("score"))

    return score


def scored(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> DataFrame:
    """``docs`` with the toxicity ``score`` of each whole text, from 0 to 1.

    The model learns from at most ``rows`` labelled documents, none of them in
    the held-out third. Null and empty texts are scored like a text without
    words. A column named ``score`` is replaced.
    """
    return fit(labelled_sample(docs, labels, "toxic", rows))(docs)


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose toxicity score is below ``threshold``."""
    previous = "score" in docs.columns
    rows = docs.withColumnRenamed("score", "earlier_score") if previous else docs
    kept = scored(rows, labels).filter(F.col("score") < threshold).drop("score")
    return (kept.withColumnRenamed("earlier_score", "score") if previous else kept).select(docs.columns)
