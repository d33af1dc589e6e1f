"""Word statistics over the corpus line table.

Every function takes ``(spark, folder)``, where ``folder`` holds the corpus
tables as Parquet, and returns a DataFrame. Most are lazy; the summaries and the frequency
table are first written as text to a new folder below ``spark.checkpoint.dir``. All of them start from the
same cleaned corpus (distinct lines of readable files, see
:func:`parlex.sources.tables.clean_lines`).

The ``*_SQL`` constants restate a query in DuckDB SQL over the raw tables;
the tests run both and compare.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parlex.functions import text as T
from parlex.functions.wordlists import PRONOUNS, STOPWORDS
from parlex.operators import counts as C
from parlex.operators import tokens as K
from parlex.operators import windows as W
from parlex.session import checkpoint_root, materialize, work_path
from parlex.sources.sinks import read_tab_lines, write_counts, write_ranked, written_summary
from parlex.sources.tables import corpus_blocks, corpus_lines, once_per_line, read_table, readable_lines

# ---------------------------------------------------------------------------
# Shared SQL prelude: the cleaned corpus, its words and the frequency table.
CORPUS_SQL_PRELUDE = r"""
WITH lines AS (
  SELECT DISTINCT file, "offset", text FROM corpus_lines
  WHERE NOT regexp_matches(file, '(^|/)[_.][^/]*$')
), words AS (
  SELECT file, "offset",
         unnest(regexp_extract_all(lower(regexp_replace(text, '[^A-Za-z0-9 \t\n\r\f]', '', 'g')), '[a-z0-9]+')) AS word
  FROM lines
), counts AS (
  SELECT word, count(*) AS n FROM words GROUP BY word
)
"""

STOP_SQL_LIST = ", ".join(f"'{w}'" for w in STOPWORDS)


def _sql(body: str) -> str:
    return CORPUS_SQL_PRELUDE + body


def _words(spark: SparkSession, folder: str, keep: Sequence[str] = ()) -> DataFrame:
    return K.words(corpus_lines(spark, folder), keep=keep)


def _counts(spark: SparkSession, folder: str) -> DataFrame:
    return C.word_counts(_words(spark, folder))


def _with_lang(df: DataFrame) -> DataFrame:
    return df.withColumn("lang", T.lang_of("file"))


# ---------------------------------------------------------------------------
# Vocabulary summaries


def raw_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw tokens, with case and punctuation kept (repeated lines add no tokens)."""
    toks = K.tokens(readable_lines(spark, folder))
    found = toks.select("token").distinct().agg(F.count(F.lit(1)).alias("unique_tokens"))
    return written_summary(found, work_path(spark, "raw-vocabulary-size"))


RAW_VOCABULARY_SIZE_SQL = _sql(r"""
SELECT count(DISTINCT token)::BIGINT AS unique_tokens
FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS token FROM lines)
""")


def vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct normalized words (repeated lines add no words, so they are not removed first)."""
    words = K.words(readable_lines(spark, folder))
    found = words.select("word").distinct().agg(F.count(F.lit(1)).alias("unique_words"))
    return written_summary(found, work_path(spark, "vocabulary-size"))


VOCABULARY_SIZE_SQL = _sql("SELECT count(*)::BIGINT AS unique_words FROM counts")


def rare_word_count(spark: SparkSession, folder: str, below: int = 4) -> DataFrame:
    """Distinct words occurring fewer than ``below`` times."""
    return written_summary(C.rare_word_count(_counts(spark, folder), below), work_path(spark, "rare-word-count"))


RARE_WORD_COUNT_SQL = _sql("SELECT count(*)::BIGINT AS rare_words FROM counts WHERE n < 4")


def rare_words(spark: SparkSession, folder: str, below: int = 4) -> DataFrame:
    """The words occurring fewer than ``below`` times, with their counts."""
    return C.rare_words(_counts(spark, folder), below)


RARE_WORDS_SQL = _sql("SELECT word, n::BIGINT AS n FROM counts WHERE n < 4")


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of every word, written as sorted text and read back."""
    path = work_path(spark, "word-counts")
    write_counts(_counts(spark, folder), path)
    return read_tab_lines(spark, path, "word", "n")


WORD_COUNTS_SQL = _sql("SELECT word, n::BIGINT AS n FROM counts")


def pronoun_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of first-person singular against plural pronouns.

    Counted per line from the word array, so no word rows are generated.
    """
    lines = readable_lines(spark, folder).withColumn("w", T.words("text"))
    per_line = once_per_line(lines, *[_member_count("w", terms).alias(name) for name, terms in PRONOUNS.items()])
    return per_line.agg(*[F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in PRONOUNS])


def _member_count(array_col: str, terms: Sequence[str]) -> Column:
    """Number of elements of an array column that are among ``terms``."""
    terms = list(terms)
    return F.size(F.filter(array_col, lambda x: x.isin(terms)))


PRONOUN_TOTALS_SQL = _sql("""
SELECT count(*) FILTER (WHERE word IN ('i','me','mine','my'))::BIGINT AS me_count,
       count(*) FILTER (WHERE word IN ('our','ours','us','we'))::BIGINT AS we_count
FROM words
""")


def word_group_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each named group of terms from the ``term_groups`` table.

    Terms are normalized like words; the (group, term) pairs are a small
    dimension joined to the frequency table, never to the raw occurrences.
    """
    groups = read_table(spark, folder, "term_groups")
    terms = (
        groups.select("group_name", T.normalize_term("term").alias("word"))
        .filter(F.col("word").isNotNull() & (F.col("word") != ""))
        .distinct()
    )
    matched = terms.join(_counts(spark, folder), "word").groupBy("group_name").agg(F.sum("n").alias("n"))
    names = groups.select("group_name").distinct()
    return names.join(matched, "group_name", "left").select(
        "group_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


WORD_GROUP_TOTALS_SQL = _sql("""
, terms AS (
  SELECT DISTINCT group_name, lower(regexp_replace(term, '[^A-Za-z0-9]', '', 'g')) AS word FROM term_groups
)
SELECT g.group_name, coalesce(sum(c.n), 0)::BIGINT AS n
FROM (SELECT DISTINCT group_name FROM term_groups) g
LEFT JOIN terms t ON t.group_name = g.group_name AND t.word <> ''
LEFT JOIN counts c ON c.word = t.word
GROUP BY g.group_name
""")


def single_file_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct words whose occurrences all lie in one file.

    Only the set of (word, file) pairs matters, so repeated lines are not
    removed first; the pairs are de-duplicated map-side before the shuffle.
    """
    pairs = K.words(readable_lines(spark, folder), keep=["file"]).select("word", "file").distinct()
    per_word = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("units"))
    found = per_word.agg(F.count_if(F.col("units") == 1).cast("bigint").alias("single_file_words"))
    return written_summary(found, work_path(spark, "single-file-word-count"))


SINGLE_FILE_WORD_COUNT_SQL = _sql("""
SELECT count(*)::BIGINT AS single_file_words
FROM (SELECT word FROM words GROUP BY word HAVING count(DISTINCT file) = 1)
""")


def single_file_words(spark: SparkSession, folder: str) -> DataFrame:
    """The words found in exactly one file, with that file and their count."""
    stats = C.unit_word_stats(_words(spark, folder, keep=["file"]), "file")
    return stats.filter(F.col("units") == 1).select("word", F.col("first_unit").alias("file"), "n")


SINGLE_FILE_WORDS_SQL = _sql("""
SELECT word, min(file) AS file, count(*)::BIGINT AS n
FROM words GROUP BY word HAVING count(DISTINCT file) = 1
""")


def document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """For every word, the number of distinct files it occurs in and its total."""
    stats = C.unit_word_stats(_words(spark, folder, keep=["file"]), "file")
    return stats.select("word", F.col("units").alias("files"), "n")


DOCUMENT_FREQUENCY_SQL = _sql("""
SELECT word, count(DISTINCT file)::BIGINT AS files, count(*)::BIGINT AS n FROM words GROUP BY word
""")


def stopword_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct and total words before and after stop-word removal."""
    return written_summary(C.stopword_summary(_counts(spark, folder)), work_path(spark, "stopword-summary"))


STOPWORD_SUMMARY_SQL = _sql(f"""
SELECT count(*)::BIGINT AS unique_before,
       count(*) FILTER (WHERE word NOT IN ({STOP_SQL_LIST}))::BIGINT AS unique_after,
       coalesce(sum(n), 0)::BIGINT AS total_before,
       coalesce(sum(n) FILTER (WHERE word NOT IN ({STOP_SQL_LIST})), 0)::BIGINT AS total_after
FROM counts
""")


def summary_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The stop-word summary as one labelled row per number."""
    return C.summary_rows(stopword_summary(spark, folder))


SUMMARY_ROWS_SQL = _sql(f"""
, s AS (
  SELECT count(*)::BIGINT AS unique_before,
         count(*) FILTER (WHERE word NOT IN ({STOP_SQL_LIST}))::BIGINT AS unique_after,
         coalesce(sum(n), 0)::BIGINT AS total_before,
         coalesce(sum(n) FILTER (WHERE word NOT IN ({STOP_SQL_LIST})), 0)::BIGINT AS total_after
  FROM counts
)
SELECT 'unique_before' AS metric, unique_before AS value FROM s
UNION ALL SELECT 'unique_after', unique_after FROM s
UNION ALL SELECT 'total_before', total_before FROM s
UNION ALL SELECT 'total_after', total_after FROM s
""")


def stopword_free_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word frequencies with the stop words removed (filter pushed below the shuffle)."""
    return _counts(spark, folder).filter(C.keep_expr())


STOPWORD_FREE_COUNTS_SQL = _sql(f"SELECT word, n::BIGINT AS n FROM counts WHERE word NOT IN ({STOP_SQL_LIST})")


def top_words(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent words with their rank."""
    return C.top_k(_counts(spark, folder), k, with_rank=True)


TOP_WORDS_SQL = _sql("""
SELECT row_number() OVER (ORDER BY n DESC, word)::INTEGER AS rank, word, n::BIGINT AS n
FROM counts ORDER BY n DESC, word LIMIT 5
""")


def word_length_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct words and occurrences per word length."""
    return (
        _counts(spark, folder)
        .groupBy(F.length("word").cast("int").alias("length"))
        .agg(F.count(F.lit(1)).alias("distinct_words"), F.sum("n").cast("bigint").alias("occurrences"))
    )


WORD_LENGTH_DISTRIBUTION_SQL = _sql("""
SELECT length(word)::INTEGER AS length, count(*)::BIGINT AS distinct_words, sum(n)::BIGINT AS occurrences
FROM counts GROUP BY 1
""")


# ---------------------------------------------------------------------------
# Token- and word-level rows


def raw_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per raw token with its 1-based place in the line."""
    return K.tokens(corpus_lines(spark, folder), keep=["file", "offset"])


RAW_TOKENS_SQL = _sql(r"""
SELECT file, "offset", (generate_subscripts(t, 1))::INTEGER AS position, unnest(t) AS token
FROM (SELECT file, "offset", regexp_extract_all(text, '[^ \t\n\r\f]+') AS t FROM lines)
""")


def normalized_words(spark: SparkSession, folder: str) -> DataFrame:
    """One row per word occurrence with its token place in the line."""
    return K.word_positions(corpus_lines(spark, folder), keep=["file", "offset"])


NORMALIZED_WORDS_SQL = _sql(r"""
SELECT file, "offset", position, word FROM (
  SELECT file, "offset", (generate_subscripts(t, 1))::INTEGER AS position,
         lower(regexp_replace(unnest(t), '[^A-Za-z0-9]', '', 'g')) AS word
  FROM (SELECT file, "offset", regexp_extract_all(text, '[^ \t\n\r\f]+') AS t FROM lines)
) WHERE word <> ''
""")


def normalized_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each line normalized whole, as the keyword-window job sees it."""
    return K.normalized_lines(corpus_lines(spark, folder), keep=["file", "offset"])


NORMALIZED_LINES_SQL = _sql(r"""
SELECT file, "offset", lower(regexp_replace(text, '[^A-Za-z0-9 \n\r]', '', 'g')) AS norm_text FROM lines
""")


def bigram_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of every pair of adjacent words within a line."""
    return W.bigrams(corpus_lines(spark, folder)).groupBy("first", "second").agg(F.count(F.lit(1)).alias("n"))


BIGRAM_COUNTS_SQL = _sql(r"""
, arr AS (
  SELECT regexp_extract_all(lower(regexp_replace(text, '[^A-Za-z0-9 \t\n\r\f]', '', 'g')), '[a-z0-9]+') AS w FROM lines
), pairs AS (
  SELECT w[i] AS first, w[i + 1] AS second
  FROM (SELECT w, unnest(range(1, len(w))) AS i FROM arr WHERE len(w) >= 2)
)
SELECT first, second, count(*)::BIGINT AS n FROM pairs GROUP BY 1, 2
""")


def pmi(pair: str, total: str, first: str, second: str) -> Column:
    """Pointwise mutual information from counts, as a sum of logarithms, which no count can overflow."""
    return F.log(pair) + F.log(total) - F.log(first) - F.log(second)


def collocations(spark: SparkSession, folder: str, min_count: int = 5) -> DataFrame:
    """Adjacent pairs with their pointwise mutual information, for pairs seen ``min_count`` times.

    The pair counts feed four aggregates and joins, so they are checkpointed
    once rather than re-tokenizing the corpus for each.
    """
    checkpoint_root(spark)
    pairs = materialize(bigram_counts(spark, folder))
    firsts = pairs.groupBy(F.col("first").alias("a")).agg(F.sum("n").alias("n_a"))
    seconds = pairs.groupBy(F.col("second").alias("b")).agg(F.sum("n").alias("n_b"))
    total = pairs.agg(F.sum("n").alias("p_total")).withColumn("_one", F.lit(1))
    kept = pairs.filter(F.col("n") >= min_count).withColumn("_one", F.lit(1))
    joined = (
        kept.join(F.broadcast(total), "_one")
        .join(firsts, kept["first"] == firsts["a"])
        .join(seconds, kept["second"] == seconds["b"])
    )
    return joined.select(
        "first",
        "second",
        F.col("n").alias("n_ab"),
        pmi("n", "p_total", "n_a", "n_b").alias("pmi"),
    )


COLLOCATIONS_SQL = _sql(r"""
, arr AS (
  SELECT regexp_extract_all(lower(regexp_replace(text, '[^A-Za-z0-9 \t\n\r\f]', '', 'g')), '[a-z0-9]+') AS w FROM lines
), pairs AS (
  SELECT w[i] AS first, w[i + 1] AS second
  FROM (SELECT w, unnest(range(1, len(w))) AS i FROM arr WHERE len(w) >= 2)
), pc AS (SELECT first, second, count(*) AS n FROM pairs GROUP BY 1, 2),
fa AS (SELECT first, sum(n) AS n_a FROM pc GROUP BY 1),
sb AS (SELECT second, sum(n) AS n_b FROM pc GROUP BY 1),
tot AS (SELECT sum(n) AS p FROM pc)
SELECT pc.first, pc.second, pc.n::BIGINT AS n_ab, ln(pc.n * tot.p / (fa.n_a * sb.n_b)) AS pmi
FROM pc JOIN fa ON fa.first = pc.first JOIN sb ON sb.second = pc.second, tot
WHERE pc.n >= 5
""")


def word_counts_job_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Write the frequency table as text and return the totals that were counted while writing."""
    totals = write_counts(_counts(spark, folder), work_path(spark, "word-counts"))
    return spark.createDataFrame([totals], ", ".join(f"{name} bigint" for name in totals))


WORD_COUNTS_JOB_TOTALS_SQL = f"""
SELECT count(*)::BIGINT AS words_written, coalesce(sum(n), 0)::BIGINT AS occurrences,
       coalesce(sum(n) FILTER (WHERE word IN ('i', 'me', 'mine', 'my')), 0)::BIGINT AS me_count,
       coalesce(sum(n) FILTER (WHERE word IN ('our', 'ours', 'us', 'we')), 0)::BIGINT AS we_count
FROM ({WORD_COUNTS_SQL})
"""


def keyword_in_context(spark: SparkSession, folder: str, keyword: str = "war", width: int = 5) -> DataFrame:
    """Every occurrence of a keyword with up to ``width`` words on each side."""
    return W.keyword_in_context(readable_lines(spark, folder), keyword, width).distinct()


KEYWORD_IN_CONTEXT_SQL = _sql(r"""
, arr AS (
  SELECT file, "offset",
         regexp_extract_all(lower(regexp_replace(text, '[^A-Za-z0-9 \t\n\r\f]', '', 'g')), '[a-z0-9]+') AS w
  FROM lines
), hits AS (
  SELECT file, "offset", w, i FROM (SELECT file, "offset", w, unnest(range(1, len(w) + 1)) AS i FROM arr)
  WHERE w[i] = 'war'
)
SELECT file, "offset", i::INTEGER AS position,
       array_to_string(w[greatest(i - 5, 1):i - 1], ' ') AS "left",
       array_to_string(w[i + 1:i + 5], ' ') AS "right"
FROM hits
""")


# ---------------------------------------------------------------------------
# Keyword windows


def following_words(spark: SparkSession, folder: str, keyword: str = "war", window: int = 5) -> DataFrame:
    """Every word emitted by the non-overlapping windows after a keyword, with its place."""
    return W.following_words_positioned(readable_lines(spark, folder), keyword, window).distinct()


def following_words_sql(keyword: str = "war") -> str:
    """Positions of emitted words, from a running sum of piece sizes per line."""
    return _sql(rf"""
, pieces AS (
  SELECT file, "offset", unnest(p) AS piece, unnest(range(1, len(p) + 1)) AS idx
  FROM (SELECT file, "offset",
               regexp_extract_all(lower(regexp_replace(text, '[^A-Za-z0-9 \n\r]', '', 'g')),
                                  '\b{keyword}(?: +[a-z0-9]+){{1,5}}|[a-z0-9]+') AS p
        FROM lines)
), sized AS (SELECT file, "offset", idx, string_split_regex(piece, ' +') AS ws FROM pieces)
, placed AS (
  SELECT *, sum(len(ws)) OVER (PARTITION BY file, "offset" ORDER BY idx) - len(ws) + 1 AS start FROM sized
)
SELECT file, "offset", start::INTEGER AS window_start, k::INTEGER AS k, ws[k + 1] AS word
FROM (SELECT *, unnest(range(1, len(ws))) AS k FROM placed WHERE len(ws) > 1)
""")


FOLLOWING_WORDS_SQL = following_words_sql("war")


def top_following_words(spark: SparkSession, folder: str, keyword: str = "war", window: int = 5, k: int = 5) -> DataFrame:
    """The ``k`` most frequent words in the windows after ``keyword``."""
    emitted = W.following_word_array(T.normalize_line("text"), keyword, window).alias("w")
    hits = once_per_line(readable_lines(spark, folder), emitted)
    path = work_path(spark, "top-following-words")
    write_ranked(C.top_k(C.word_counts(hits.select(F.explode("w").alias("word"))), k), path)
    return read_tab_lines(spark, path, "word", "n")


def top_following_words_sql(keyword: str = "war") -> str:
    return _sql(rf"""
, spans AS (
  SELECT unnest(regexp_extract_all(lower(regexp_replace(text, '[^A-Za-z0-9 \n\r]', '', 'g')),
                                   '\b{keyword}((?: +[a-z0-9]+){{1,5}})', 1)) AS span FROM lines
), followers AS (SELECT unnest(regexp_extract_all(span, '[a-z0-9]+')) AS word FROM spans)
SELECT word, count(*)::BIGINT AS n FROM followers GROUP BY word ORDER BY n DESC, word LIMIT 5
""")


TOP_FOLLOWING_WORDS_SQL = top_following_words_sql("war")


def top_following_words_per_keyword(
    spark: SparkSession, folder: str, keywords: Sequence[str] = ("war", "peace", "people"), window: int = 5, k: int = 5
) -> DataFrame:
    """Per keyword the ``k`` most frequent words of its windows, each keyword scanned separately.

    The normalized line is computed once; each keyword adds one regex pass
    over it, and all keywords share one shuffle and one ranked limit.
    """
    lines = readable_lines(spark, folder).select("file", "offset", T.normalize_line("text").alias("norm"))
    emitted = F.array(
        *[
            F.struct(F.lit(kw).alias("keyword"), W.following_word_array(F.col("norm"), kw, window).alias("w"))
            for kw in keywords
        ]
    )
    rows = (
        lines.select("file", "offset", F.explode(emitted).alias("e"))
        .filter(F.size("e.w") > 0)
        .distinct()
        .select("e.keyword", F.explode("e.w").alias("word"))
    )
    counts = rows.groupBy("keyword", "word").agg(F.count(F.lit(1)).alias("n"))
    return C.top_k_per_group(counts, ["keyword"], k)


TOP_FOLLOWING_WORDS_PER_KEYWORD_SQL = _sql(r"""
, norm AS (SELECT lower(regexp_replace(text, '[^A-Za-z0-9 \n\r]', '', 'g')) AS t FROM lines)
, spans AS (
  SELECT 'war' AS keyword, unnest(regexp_extract_all(t, '\bwar((?: +[a-z0-9]+){1,5})', 1)) AS span FROM norm
  UNION ALL
  SELECT 'peace', unnest(regexp_extract_all(t, '\bpeace((?: +[a-z0-9]+){1,5})', 1)) FROM norm
  UNION ALL
  SELECT 'people', unnest(regexp_extract_all(t, '\bpeople((?: +[a-z0-9]+){1,5})', 1)) FROM norm
), emitted AS (SELECT keyword, unnest(regexp_extract_all(span, '[a-z0-9]+')) AS word FROM spans)
, c AS (SELECT keyword, word, count(*) AS n FROM emitted GROUP BY 1, 2)
SELECT keyword, rank::INTEGER AS rank, word, n::BIGINT AS n FROM (
  SELECT keyword, word, n, row_number() OVER (PARTITION BY keyword ORDER BY n DESC, word) AS rank FROM c
) WHERE rank <= 5
""")


# ---------------------------------------------------------------------------
# Per-file and per-language statistics


def word_counts_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every word in every file.

    The words of each block of a file are counted where its lines are cleaned. Only these counts are shuffled,
    to a number of tasks that follows the table's size, so that larger tables don't need more memory in a task.
    """
    lines, tasks = corpus_blocks(spark, folder)
    if tasks == 1:
        return C.word_counts(_words(spark, folder, keep=["file"]), by=["file"])
    counts = C.word_counts(K.words(lines, keep=["file", "block"]), by=["file", "block"])
    return counts.repartition(tasks, "file", "word").groupBy("file", "word").agg(F.sum("n").alias("n"))


WORD_COUNTS_BY_FILE_SQL = _sql("SELECT file, word, count(*)::BIGINT AS n FROM words GROUP BY 1, 2")


def top_words_by_file(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent non-stop words of each file."""
    counts = word_counts_by_file(spark, folder).filter(C.keep_expr())
    return C.top_k_per_group(counts, ["file"], k)


TOP_WORDS_BY_FILE_SQL = _sql(f"""
, c AS (SELECT file, word, count(*) AS n FROM words WHERE word NOT IN ({STOP_SQL_LIST}) GROUP BY 1, 2)
SELECT file, rank::INTEGER AS rank, word, n::BIGINT AS n FROM (
  SELECT file, word, n, row_number() OVER (PARTITION BY file ORDER BY n DESC, word) AS rank FROM c
) WHERE rank <= 5
""")


def tf_idf_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF of each word in each file, with natural-log IDF over files with words.

    The per-file counts feed the file totals, the document frequencies and the
    final join, so they are checkpointed once.
    """
    checkpoint_root(spark)
    per_file_word = materialize(word_counts_by_file(spark, folder))
    file_totals = per_file_word.groupBy("file").agg(F.sum("n").alias("file_words"))
    dfreq = per_file_word.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    n_files = file_totals.agg(F.count(F.lit(1)).alias("n_files")).withColumn("_one", F.lit(1))
    joined = (
        per_file_word.join(file_totals, "file")
        .join(dfreq, "word")
        .withColumn("_one", F.lit(1))
        .join(F.broadcast(n_files), "_one")
    )
    return joined.select(
        "file",
        "word",
        "n",
        "df",
        (F.col("n") / F.col("file_words") * F.log(F.col("n_files") / F.col("df"))).alias("tf_idf"),
    )


TF_IDF_BY_FILE_SQL = _sql("""
, fw AS (SELECT file, word, count(*) AS n FROM words GROUP BY 1, 2)
, ft AS (SELECT file, sum(n) AS t FROM fw GROUP BY 1)
, dfq AS (SELECT word, count(*) AS df FROM fw GROUP BY 1)
, nf AS (SELECT count(*) AS nfiles FROM ft)
SELECT fw.file, fw.word, fw.n::BIGINT AS n, dfq.df::BIGINT AS df, (fw.n / ft.t) * ln(nf.nfiles / dfq.df) AS tf_idf
FROM fw JOIN ft USING (file) JOIN dfq USING (word), nf
""")


def stopword_share_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Share of stop-word occurrences among the word occurrences of each file."""
    lines = readable_lines(spark, folder).withColumn("w", T.words("text"))
    per_line = once_per_line(lines, F.size("w").alias("t"), _member_count("w", STOPWORDS).alias("s"))
    agg = per_line.groupBy("file").agg(
        F.sum("t").cast("bigint").alias("total_words"), F.sum("s").cast("bigint").alias("stop_words")
    )
    return agg.withColumn(
        "share", F.when(F.col("total_words") > 0, F.col("stop_words") / F.col("total_words"))
    )


STOPWORD_SHARE_BY_FILE_SQL = _sql(f"""
, wf AS (
  SELECT file, count(*) AS t, count(*) FILTER (WHERE word IN ({STOP_SQL_LIST})) AS s FROM words GROUP BY file
)
SELECT l.file, coalesce(wf.t, 0)::BIGINT AS total_words, coalesce(wf.s, 0)::BIGINT AS stop_words,
       CASE WHEN coalesce(wf.t, 0) > 0 THEN wf.s / wf.t END AS share
FROM (SELECT DISTINCT file FROM lines) l LEFT JOIN wf USING (file)
""")


def word_counts_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Word frequencies per language folder (null when a path has none)."""
    words = K.words(_with_lang(corpus_lines(spark, folder)), keep=["lang"])
    return C.word_counts(words, by=["lang"])


LANG_SQL = r"CASE WHEN regexp_matches(file, '/txt/[^/]+/') THEN regexp_extract(file, '/txt/([^/]+)/', 1) END"

WORD_COUNTS_BY_LANGUAGE_SQL = _sql(f"SELECT {LANG_SQL} AS lang, word, count(*)::BIGINT AS n FROM words GROUP BY 1, 2")


def vocabulary_size_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, distinct raw tokens, distinct words and word total per language folder.

    Tokens and words are exploded together, tagged, so one shuffle gives both
    distinct counts, to which repeated lines add nothing; the line totals come
    from one number per line.
    """
    lines = _with_lang(readable_lines(spark, folder)).withColumns({"toks": T.raw_tokens("text"), "w": T.words("text")})
    line_stats = (
        once_per_line(lines, "lang", F.size("w").alias("words"))
        .groupBy("lang")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("words").cast("bigint").alias("total_words"))
    )
    tagged = F.concat(
        F.transform("toks", lambda t: F.struct(F.lit("t").alias("kind"), t.alias("v"))),
        F.transform("w", lambda t: F.struct(F.lit("w").alias("kind"), t.alias("v"))),
    )
    distinct = (
        lines.select("lang", F.explode(tagged).alias("x"))
        .select("lang", "x.kind", "x.v")
        .distinct()
        .groupBy("lang")
        .agg(
            F.count_if(F.col("kind") == "t").cast("bigint").alias("unique_tokens"),
            F.count_if(F.col("kind") == "w").cast("bigint").alias("unique_words"),
        )
    )
    joined = line_stats.join(distinct, line_stats["lang"].eqNullSafe(distinct["lang"]), "left")
    return joined.select(
        line_stats["lang"],
        "lines",
        F.coalesce("unique_tokens", F.lit(0)).cast("bigint").alias("unique_tokens"),
        F.coalesce("unique_words", F.lit(0)).cast("bigint").alias("unique_words"),
        "total_words",
    )


VOCABULARY_SIZE_BY_LANGUAGE_SQL = _sql(rf"""
, ll AS (SELECT {LANG_SQL} AS lang, text FROM lines)
, ls AS (
  SELECT lang, count(*) AS lines,
         sum(len(regexp_extract_all(lower(regexp_replace(text, '[^A-Za-z0-9 \t\n\r\f]', '', 'g')), '[a-z0-9]+'))) AS total_words
  FROM ll GROUP BY lang
), tk AS (
  SELECT lang, count(DISTINCT token) AS unique_tokens
  FROM (SELECT lang, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS token FROM ll) GROUP BY lang
), wd AS (
  SELECT {LANG_SQL} AS lang, count(DISTINCT word) AS unique_words FROM words GROUP BY 1
)
SELECT ls.lang, ls.lines::BIGINT AS lines, coalesce(tk.unique_tokens, 0)::BIGINT AS unique_tokens,
       coalesce(wd.unique_words, 0)::BIGINT AS unique_words, coalesce(ls.total_words, 0)::BIGINT AS total_words
FROM ls LEFT JOIN tk ON tk.lang IS NOT DISTINCT FROM ls.lang LEFT JOIN wd ON wd.lang IS NOT DISTINCT FROM ls.lang
""")


def stopword_summary_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """The stop-word summary for each language folder that has lines."""
    lines = _with_lang(corpus_lines(spark, folder))
    counts = C.word_counts(K.words(lines, keep=["lang"]), by=["lang"])
    summary = C.stopword_summary(counts, by=["lang"])
    langs = _with_lang(readable_lines(spark, folder)).select("lang").distinct()
    joined = langs.join(summary, langs["lang"].eqNullSafe(summary["lang"]), "left")
    return joined.select(
        langs["lang"], *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in C.SUMMARY_COLUMNS]
    )


STOPWORD_SUMMARY_BY_LANGUAGE_SQL = _sql(f"""
, lc AS (SELECT {LANG_SQL} AS lang, word, count(*) AS n FROM words GROUP BY 1, 2)
, s AS (
  SELECT lang, count(*) AS unique_before,
         count(*) FILTER (WHERE word NOT IN ({STOP_SQL_LIST})) AS unique_after,
         sum(n) AS total_before,
         coalesce(sum(n) FILTER (WHERE word NOT IN ({STOP_SQL_LIST})), 0) AS total_after
  FROM lc GROUP BY lang
)
SELECT l.lang, coalesce(s.unique_before, 0)::BIGINT AS unique_before, coalesce(s.unique_after, 0)::BIGINT AS unique_after,
       coalesce(s.total_before, 0)::BIGINT AS total_before, coalesce(s.total_after, 0)::BIGINT AS total_after
FROM (SELECT DISTINCT {LANG_SQL} AS lang FROM lines) l LEFT JOIN s ON s.lang IS NOT DISTINCT FROM l.lang
""")


def single_file_word_count_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Per language folder: distinct words and those confined to one of its files."""
    words = K.words(_with_lang(readable_lines(spark, folder)), keep=["lang", "file"])
    stats = C.unit_word_stats(words, "file", by=["lang"])
    return stats.groupBy("lang").agg(
        F.count(F.lit(1)).alias("unique_words"),
        F.count_if(F.col("units") == 1).cast("bigint").alias("single_file_words"),
    )


SINGLE_FILE_WORD_COUNT_BY_LANGUAGE_SQL = _sql(f"""
, lw AS (SELECT {LANG_SQL} AS lang, word, count(DISTINCT file) AS files FROM words GROUP BY 1, 2)
SELECT lang, count(*)::BIGINT AS unique_words, count(*) FILTER (WHERE files = 1)::BIGINT AS single_file_words
FROM lw GROUP BY lang
""")


def vocabulary_overlap_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Shared vocabulary and Jaccard index for every pair of language folders."""
    words = K.words(_with_lang(readable_lines(spark, folder)), keep=["lang"])
    return C.vocabulary_overlap(words, "lang")


VOCABULARY_OVERLAP_BY_LANGUAGE_SQL = _sql(f"""
, lw AS (SELECT DISTINCT {LANG_SQL} AS lang, word FROM words)
, v AS (SELECT lang, count(*) AS v FROM lw WHERE lang IS NOT NULL GROUP BY lang)
, sh AS (
  SELECT a.lang AS lang_a, b.lang AS lang_b, count(*) AS shared
  FROM lw a JOIN lw b ON a.word = b.word AND a.lang < b.lang GROUP BY 1, 2
)
SELECT va.lang AS lang_a, vb.lang AS lang_b, coalesce(sh.shared, 0)::BIGINT AS shared,
       coalesce(sh.shared, 0) / (va.v + vb.v - coalesce(sh.shared, 0)) AS jaccard
FROM v va JOIN v vb ON va.lang < vb.lang
LEFT JOIN sh ON sh.lang_a = va.lang AND sh.lang_b = vb.lang
""")


def normalization_loss_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Per language folder: tokens, tokens emptied and words altered by the ASCII normalization."""
    lines = _with_lang(readable_lines(spark, folder)).withColumn("toks", T.raw_tokens("text"))
    emptied = F.filter("toks", lambda t: T.normalize_token(t) == "")
    foreign = F.filter("toks", lambda t: t.rlike(r"[^A-Za-z0-9\p{Punct}]") & (T.normalize_token(t) != ""))
    per_line = once_per_line(
        lines, "lang", F.size("toks").alias("t"), F.size(emptied).alias("e"), F.size(foreign).alias("a")
    )
    return (
        per_line.groupBy("lang")
        .agg(*[F.sum(c).cast("bigint").alias(name) for c, name in (("t", "tokens"), ("e", "emptied"), ("a", "altered"))])
        .withColumn("kept_share", F.when(F.col("tokens") > 0, (F.col("tokens") - F.col("emptied")) / F.col("tokens")))
    )


NORMALIZATION_LOSS_BY_LANGUAGE_SQL = _sql(rf"""
, tk AS (
  SELECT {LANG_SQL} AS lang, token, lower(regexp_replace(token, '[^A-Za-z0-9]', '', 'g')) AS word
  FROM (SELECT file, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS token FROM lines)
), pl AS (
  SELECT lang, count(*) AS tokens, count(*) FILTER (WHERE word = '') AS emptied,
         count(*) FILTER (WHERE word <> '' AND regexp_matches(token, '[^A-Za-z0-9[:punct:]]')) AS altered
  FROM tk GROUP BY lang
)
SELECT l.lang, coalesce(pl.tokens, 0)::BIGINT AS tokens, coalesce(pl.emptied, 0)::BIGINT AS emptied,
       coalesce(pl.altered, 0)::BIGINT AS altered,
       CASE WHEN coalesce(pl.tokens, 0) > 0 THEN (pl.tokens - pl.emptied) / pl.tokens END AS kept_share
FROM (SELECT DISTINCT {LANG_SQL} AS lang FROM lines) l LEFT JOIN pl ON pl.lang IS NOT DISTINCT FROM l.lang
""")


def pronoun_ratio_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly word totals and pronoun counts by the sitting year in the file name."""
    lines = readable_lines(spark, folder).withColumn("w", T.words("text"))
    per_line = once_per_line(
        lines,
        F.size("w").alias("t"),
        _member_count("w", PRONOUNS["me_count"]).alias("m"),
        _member_count("w", PRONOUNS["we_count"]).alias("u"),
    )
    year = F.regexp_extract(T.base_name("file"), T.SITTING_NAME, 1)
    agg = per_line.groupBy(F.when(year != "", year.cast("int")).alias("year")).agg(
        F.sum("t").cast("bigint").alias("words"),
        F.sum("m").cast("bigint").alias("me_count"),
        F.sum("u").cast("bigint").alias("we_count"),
    )
    both = F.col("me_count") + F.col("we_count")
    return agg.withColumn("we_share", F.when(both > 0, F.col("we_count") / both))


def sitting_sql(part: int) -> str:
    return (
        r"CASE WHEN regexp_matches(regexp_extract(file, '[^/]*$'), '^sitting-\d{4}-\d{2}-\d{2}-\d{2}\.txt(\.gz)?$') "
        r"AND try_strptime(regexp_extract(regexp_extract(file, '[^/]*$'), '^sitting-(\d{4}-\d{2}-\d{2})', 1), '%Y-%m-%d') IS NOT NULL "
        rf"THEN regexp_extract(regexp_extract(file, '[^/]*$'), '^sitting-(\d{{4}})-(\d{{2}})-(\d{{2}})-(\d{{2}})', {part}) END"
    )


PRONOUN_RATIO_BY_YEAR_SQL = _sql(rf"""
, ly AS (
  SELECT nullif(regexp_extract(file, '(?:^|/)sitting-(\d{{4}})-\d{{2}}-\d{{2}}-\d{{2}}\.txt(?:\.gz)?$', 1), '')::INTEGER AS year,
         regexp_extract_all(lower(regexp_replace(text, '[^A-Za-z0-9 \t\n\r\f]', '', 'g')), '[a-z0-9]+') AS w
  FROM lines
), y AS (
  SELECT year, sum(len(w)) AS words,
         sum(len(list_filter(w, lambda x: x IN ('i','me','mine','my')))) AS me_count,
         sum(len(list_filter(w, lambda x: x IN ('our','ours','us','we')))) AS we_count
  FROM ly GROUP BY year
)
SELECT year, words::BIGINT AS words, me_count::BIGINT AS me_count, we_count::BIGINT AS we_count,
       CASE WHEN me_count + we_count > 0 THEN we_count / (me_count + we_count) END AS we_share
FROM y
""")


def prose_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word frequencies over prose lines, leaving out markup and empty lines."""
    trimmed = F.regexp_replace(F.col("text"), r"^[ \t]+|[ \t]+$", "")
    markup = trimmed.startswith("<") & trimmed.endswith(">")
    prose = corpus_lines(spark, folder).filter(~markup & (F.col("text") != ""))
    return C.word_counts(K.words(prose))


PROSE_WORD_COUNTS_SQL = _sql(r"""
, prose AS (
  SELECT text FROM lines
  WHERE text <> '' AND NOT (regexp_replace(text, '^[ \t]+|[ \t]+$', '', 'g') LIKE '<%>')
), pw AS (
  SELECT unnest(regexp_extract_all(lower(regexp_replace(text, '[^A-Za-z0-9 \t\n\r\f]', '', 'g')), '[a-z0-9]+')) AS word
  FROM prose
)
SELECT word, count(*)::BIGINT AS n FROM pw GROUP BY word
""")


def zipf_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares fit of ``ln n = a - s ln r`` over words seen at least twice.

    Ranks come from a distributed sort: words with equal counts occupy a
    contiguous block of ranks, so each count value's rank range follows from
    the number of words with a larger count. The regression needs only the
    sums of ``ln r`` and ``(ln r)^2`` over each block, which are computed per
    count value with a short per-block sum (blocks are bounded by the number
    of words sharing one count; the sum is split into fixed-size chunks).
    """
    counts = _counts(spark, folder).filter(F.col("n") >= 2)
    by_value = counts.groupBy("n").agg(F.count(F.lit(1)).alias("m"))
    w = F.expr("sum(m) OVER (ORDER BY n DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)")
    blocks = by_value.select("n", "m", F.coalesce(w, F.lit(0)).alias("before"))
    # Split each block of equal counts into chunks of at most 4096 ranks.
    chunk = 4096
    chunks = blocks.select(
        "n", "m", "before", F.explode(F.sequence(F.lit(0), F.floor((F.col("m") - 1) / chunk))).alias("c")
    ).select(
        "n",
        (F.col("before") + F.col("c") * chunk + 1).alias("r0"),
        F.least(F.col("before") + F.col("m"), F.col("before") + (F.col("c") + 1) * chunk).alias("r1"),
    )
    # The window left all chunks in one partition.
    ranks = chunks.repartition("r0").select("n", F.explode(F.sequence("r0", "r1")).alias("r"))
    pts = ranks.select(F.log("r").alias("x"), F.log("n").alias("y"))
    stats = pts.agg(
        F.count(F.lit(1)).alias("k"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("y") * F.col("y")).alias("syy"),
        (F.max("y") > F.min("y")).alias("varied"),
    )
    k = F.col("k")
    sxx_c = F.col("sxx") - F.col("sx") * F.col("sx") / k
    sxy_c = F.col("sxy") - F.col("sx") * F.col("sy") / k
    syy_c = F.col("syy") - F.col("sy") * F.col("sy") / k
    slope = sxy_c / sxx_c
    ok = (k >= 2) & (sxx_c > 0)
    return stats.select(
        k.cast("bigint").alias("words_used"),
        F.when(ok, -slope).alias("s"),
        F.when(ok, (F.col("sy") - slope * F.col("sx")) / k).alias("a"),
        F.when(ok & F.col("varied"), sxy_c * sxy_c / (sxx_c * syy_c)).when(ok, F.lit(1.0)).alias("r2"),
    )


ZIPF_FIT_SQL = _sql("""
, ranked AS (SELECT ln(row_number() OVER (ORDER BY n DESC, word)) AS x, ln(n) AS y FROM counts WHERE n >= 2)
SELECT count(*)::BIGINT AS words_used,
       CASE WHEN count(*) >= 2 THEN -regr_slope(y, x) END AS s,
       CASE WHEN count(*) >= 2 THEN regr_intercept(y, x) END AS a,
       CASE WHEN count(*) >= 2 THEN regr_r2(y, x) END AS r2
FROM ranked
""")


def word_counts_by_sitting(spark: SparkSession, folder: str) -> DataFrame:
    """Word frequencies per sitting date taken from the file name (null when the name has none)."""
    words = K.words(corpus_lines(spark, folder).withColumn("session_date", T.sitting_date("file")), keep=["session_date"])
    return C.word_counts(words, by=["session_date"])


SITTING_DATE_SQL = (
    r"CASE WHEN regexp_matches(regexp_extract(file, '[^/]*$'), '^sitting-\d{4}-\d{2}-\d{2}-\d{2}\.txt(\.gz)?$') "
    r"THEN try_strptime(regexp_extract(regexp_extract(file, '[^/]*$'), '^sitting-(\d{4}-\d{2}-\d{2})', 1), '%Y-%m-%d')::DATE END"
)

WORD_COUNTS_BY_SITTING_SQL = _sql(f"""
SELECT {SITTING_DATE_SQL} AS session_date, word, count(*)::BIGINT AS n FROM words GROUP BY 1, 2
""")


def bigram_counts_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of every adjacent word pair within a line, per language folder."""
    pairs = W.bigrams(_with_lang(corpus_lines(spark, folder)), keep=["lang"])
    return pairs.groupBy("lang", "first", "second").agg(F.count(F.lit(1)).alias("n"))


BIGRAM_COUNTS_BY_LANGUAGE_SQL = _sql(rf"""
, arr AS (
  SELECT {LANG_SQL} AS lang,
         regexp_extract_all(lower(regexp_replace(text, '[^A-Za-z0-9 \t\n\r\f]', '', 'g')), '[a-z0-9]+') AS w
  FROM lines
), pairs AS (
  SELECT lang, w[i] AS first, w[i + 1] AS second
  FROM (SELECT lang, w, unnest(range(1, len(w))) AS i FROM arr WHERE len(w) >= 2)
)
SELECT lang, first, second, count(*)::BIGINT AS n FROM pairs GROUP BY 1, 2, 3
""")


def collocations_by_language(spark: SparkSession, folder: str, min_count: int = 5) -> DataFrame:
    """Pointwise mutual information of adjacent pairs, counted within each language folder.

    Files outside a language folder have a null ``lang``, which is a language of its own.
    """
    pairs = materialize(bigram_counts_by_language(spark, folder).withColumn("lang", F.coalesce("lang", F.lit(""))))
    firsts = pairs.groupBy("lang", "first").agg(F.sum("n").alias("n_a"))
    seconds = pairs.groupBy("lang", "second").agg(F.sum("n").alias("n_b"))
    totals = pairs.groupBy("lang").agg(F.sum("n").alias("p_total"))
    kept = pairs.filter(F.col("n") >= min_count)
    joined = kept.join(firsts, ["lang", "first"]).join(seconds, ["lang", "second"]).join(totals, "lang")
    lang = F.when(F.col("lang") != "", F.col("lang")).alias("lang")
    return joined.select(lang, "first", "second", F.col("n").alias("n_ab"), pmi("n", "p_total", "n_a", "n_b").alias("pmi"))


COLLOCATIONS_BY_LANGUAGE_SQL = f"""
WITH pc AS ({BIGRAM_COUNTS_BY_LANGUAGE_SQL})
, m AS (
  SELECT *, sum(n) OVER (PARTITION BY lang, first) AS n_a, sum(n) OVER (PARTITION BY lang, second) AS n_b,
         sum(n) OVER (PARTITION BY lang) AS p FROM pc
)
SELECT lang, first, second, n AS n_ab, ln(n * p / (n_a * n_b)) AS pmi FROM m WHERE n >= 5
"""
