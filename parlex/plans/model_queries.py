"""Models learned from the corpus with Spark MLlib.

* language identifier: character trigram counts and multinomial Naive Bayes,
  trained on corpus lines labelled by their language folder, applied to the
  current speeches;
* topic model: LDA over per-file word counts;
* file clusters: k-means over per-file TF-IDF vectors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import LDA, KMeans
from pyspark.ml.feature import IDF, HashingTF, IndexToString, Normalizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlex.functions import text as T
from parlex.operators import counts as C
from parlex.operators.features import bucket_words, hashed_vectors
from parlex.plans.corpus_queries import word_counts_by_file
from parlex.session import checkpoint_root, materialize
from parlex.sources.tables import corpus_lines, current_speeches, readable_lines


def _char_grams(df: DataFrame, text_col: str) -> DataFrame:
    """``grams``: every three neighbouring characters of the lower-cased text, padded with spaces, found in one pass."""
    padded = F.concat(F.lit("  "), F.lower(F.regexp_replace(text_col, r"\s+", " ")), F.lit("  "))
    return df.withColumn("grams", F.regexp_extract_all(padded, F.lit("(?s)(?=(...))."), 1))


def language_identifier(spark: SparkSession, folder: str, features: int = 1 << 18) -> DataFrame:
    """Predict each current speech's language from corpus lines labelled by folder."""
    train = (
        corpus_lines(spark, folder)
        .select(T.lang_of("file").alias("label_text"), "text")
        .filter(F.col("label_text").isNotNull() & (F.length(F.trim("text")) > 0))
    )
    indexer = StringIndexer(inputCol="label_text", outputCol="label").fit(train)
    stages = [
        HashingTF(inputCol="grams", outputCol="features", numFeatures=features),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=0.5),
    ]
    model = Pipeline(stages=stages).fit(indexer.transform(_char_grams(train, "text")))
    speeches = current_speeches(spark, folder).filter(F.col("text").isNotNull() & (F.col("text") != ""))
    scored = model.transform(_char_grams(speeches.select("speech_id", "text"), "text"))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_lang", labels=indexer.labels)
    return to_label.transform(scored).select("speech_id", "predicted_lang")


def _file_vectors(spark: SparkSession, folder: str, most: int) -> tuple[DataFrame, DataFrame, int]:
    """Non-stop word counts per file, the count vector of every file, and its length; both tables are written once.

    Vectors have some two places for each word, up to ``most``. Many empty places would
    draw all files of a small corpus into one topic.
    """
    checkpoint_root(spark)
    counts = materialize(word_counts_by_file(spark, folder).filter(C.keep_expr()))
    files = readable_lines(spark, folder).select("file").distinct()
    vocabulary = counts.select("word").distinct().count()
    buckets = min(most, 1 << max(4, (2 * vocabulary).bit_length()))
    return counts, materialize(hashed_vectors(counts, files, "file", buckets)), buckets


def topic_model(spark: SparkSession, folder: str, k: int = 8, buckets: int = 1 << 18, max_iter: int = 20) -> DataFrame:
    """Per file, its mixture over ``k`` LDA topics: ``file, topic, weight``, plus ``top_words`` of the topic.

    A file without words has weight 0 for every topic.
    """
    counts, vectors, buckets = _file_vectors(spark, folder, buckets)
    lda = LDA(k=k, maxIter=max_iter, seed=3, optimizer="online", featuresCol="features")
    model = lda.fit(vectors)
    mixes = model.transform(vectors).select("file", vector_to_array("topicDistribution").alias("mix"))
    topics = model.describeTopics(5).select(
        F.col("topic").cast("int").alias("topic"), F.col("termIndices").alias("terms")
    )
    words_of = (
        topics.select("topic", F.posexplode("terms").alias("pos", "bucket"))
        .join(bucket_words(counts, buckets), "bucket")
        .groupBy("topic")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "word"))), lambda s: s["word"]), " ").alias("top_words"))
    )
    rows = mixes.select("file", F.posexplode("mix").alias("topic", "weight"))
    # A topic that no file uses may have no words to describe it.
    return rows.join(F.broadcast(words_of), "topic", "left").select("file", F.col("topic").cast("int"), "weight", "top_words")


def file_clusters(spark: SparkSession, folder: str, k: int = 8, buckets: int = 1 << 16) -> DataFrame:
    """Each file's k-means cluster over L2-normalized TF-IDF vectors: ``file, cluster``."""
    _, vectors, _ = _file_vectors(spark, folder, buckets)
    tfidf = IDF(inputCol="features", outputCol="tfidf").fit(vectors).transform(vectors)
    normed = Normalizer(inputCol="tfidf", outputCol="unit", p=2.0).transform(tfidf)
    model = KMeans(k=k, seed=5, featuresCol="unit", predictionCol="cluster").fit(normed)
    return model.transform(normed).select("file", F.col("cluster").cast("int"))

