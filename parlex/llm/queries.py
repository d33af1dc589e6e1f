"""The operators of this package applied to whole tables of one folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parlex.llm import decontamination, embeddings, licenses, packing, pieces, quality, secrets, simhash, substrings, toxicity, whitening
from parlex.llm.common import is_held_out
from parlex.sources.tables import read_table


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of every document, and the text that they decode to."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return pieces.encoded_and_decoded(documents).drop("text")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document, for budgets and sampling weights."""
    return pieces.token_counts(read_table(spark, folder, "documents"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The known licences that documents consist of or name in a line of their own."""
    return licenses.license_matches(read_table(spark, folder, "documents"))


def with_prediction(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; those from 0.7 on count as toxic."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_prediction(toxicity.scored(documents, read_table(spark, folder, "labels")), 0.7)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document; those from 0.5 on count as good."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_prediction(quality.scored(documents, read_table(spark, folder, "labels")), 0.5)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document are removed as repeats, and the digest of the words that stay."""
    found = substrings.repeated_passages(read_table(spark, folder, "documents"))
    kept = F.coalesce(F.sha2("kept_text", 256), F.col("sha256"))
    return found.select("doc_id", "n_words", "n_removed", kept.alias("kept_sha256"))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that contain a passage of the benchmark, with the item it comes from."""
    return decontamination.contaminated_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """How many vectors each embedding is linked with, and which vector of its group stays."""
    linked = embeddings.linked_embeddings(read_table(spark, folder, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Where secrets lie in every document, and how many there are of each known form."""
    found = secrets.secrets(read_table(spark, folder, "documents"))

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *(number(kind) for kind, *_ in secrets.FORMS),
        F.sha2(secrets.listed(F.col("base")), 256).alias("base_sha256"),
        secrets.listed(F.array_sort(F.concat("base", "added"))).alias("spans"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document, or each piece of a long one, lies in training sequences of 1024 tokens."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return packing.pack_documents(documents, 1024)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 16 axes of most variance, one row for each axis."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    found = whitening.whitened(whitening.on_grid(vectors, "embedding"), "embedding", 16)
    return found.select(
        "vec_id", "n", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("i", "whitened")
    ).select(
        "vec_id",
        (F.col("i") + 1).alias("component"),
        "n",
        F.col("deviation").cast("long").alias("deviation"),
        "whitened",
        F.get("explained", "i").alias("explained"),
        "identity_error",
    )
