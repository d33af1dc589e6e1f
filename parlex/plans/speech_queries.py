"""Word statistics over the speech feed.

The feed delivers speeches more than once: exact re-deliveries and corrected
re-sends share a ``speech_id``. Every statistic here is computed over the
current version of each speech (:func:`parlex.sources.tables.current_versions`)
unless it audits the deliveries themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parlex.functions import text as T
from parlex.functions.wordlists import PRONOUNS, STOPWORDS
from parlex.operators import counts as C
from parlex.operators import windows as W
from parlex.operators.similarity import similar_pairs
from parlex.session import checkpoint_root, materialize, work_path
from parlex.sources import versioned
from parlex.sources.tables import current_speeches as _current
from parlex.sources.tables import current_versions, read_table

SPEECH_SQL_PRELUDE = r"""
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY speech_id ORDER BY received_at DESC, text DESC NULLS LAST) AS rn
    FROM speeches
  ) WHERE rn = 1
), cw AS (
  SELECT *, regexp_extract_all(lower(regexp_replace(coalesce(text, ''), '[^A-Za-z0-9 \t\n\r\f]', '', 'g')), '[a-z0-9]+') AS w
  FROM cur
), sw AS (
  SELECT speech_id, speaker_id, session_date, unnest(w) AS word FROM cw
)
"""

STOP_SQL_LIST = ", ".join(f"'{w}'" for w in STOPWORDS)


def _sql(body: str) -> str:
    return SPEECH_SQL_PRELUDE + body


def _speech_words(spark: SparkSession, folder: str, keep=("speech_id", "speaker_id", "session_date")) -> DataFrame:
    return _current(spark, folder).select(*keep, F.explode(T.words("text")).alias("word"))


def _group_of(speakers: DataFrame) -> DataFrame:
    return speakers.select("speaker_id", F.trim(F.col("political_group")).alias("political_group"))


# ---------------------------------------------------------------------------
# Current versions


def upsert_speeches(spark: SparkSession, batch: DataFrame, table_root: str) -> int:
    """Merge a batch of deliveries into the current-speech table at ``table_root``.

    The new state is the current version per ``speech_id`` over the old state
    and the batch. Because picking the current version is associative,
    commutative and idempotent, merging batches in any order, or merging a
    batch twice, gives the same table. Returns the version written.
    """
    old = versioned.read_latest(spark, table_root)
    merged = batch if old is None else old.unionByName(batch)
    return versioned.write_next(current_versions(merged), spark, table_root)


def current_speeches(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of each speech, merged into a fresh table and read back."""
    root = work_path(spark, "current-speeches")
    upsert_speeches(spark, read_table(spark, folder, "speeches"), root)
    return versioned.read_latest(spark, root)


CURRENT_SPEECHES_SQL = _sql("SELECT * FROM cur")


# ---------------------------------------------------------------------------
# Frequencies


def speech_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word frequencies over the current version of every speech."""
    return C.word_counts(_speech_words(spark, folder, keep=()))


SPEECH_WORD_COUNTS_SQL = _sql("SELECT word, count(*)::BIGINT AS n FROM sw GROUP BY word")


def word_counts_by_speaker(spark: SparkSession, folder: str) -> DataFrame:
    """Word frequencies of every speaker."""
    return C.word_counts(_speech_words(spark, folder, keep=("speaker_id",)), by=["speaker_id"])


WORD_COUNTS_BY_SPEAKER_SQL = _sql("SELECT speaker_id, word, count(*)::BIGINT AS n FROM sw GROUP BY 1, 2")


def _per_speaker_group_counts(spark: SparkSession, folder: str, words_filter=None) -> DataFrame:
    """``political_group, word, n``: counts per speaker first, then joined to the registry.

    Aggregating by speaker before the join means the join sees one row per
    (speaker, word) rather than one per occurrence; the registry side is a
    small dimension that the planner may broadcast.
    """
    words = _speech_words(spark, folder, keep=("speaker_id",))
    if words_filter is not None:
        words = words.filter(words_filter)
    per_speaker = C.word_counts(words, by=["speaker_id"])
    groups = _group_of(read_table(spark, folder, "speakers"))
    joined = per_speaker.join(groups, "speaker_id", "left")
    return joined.groupBy("political_group", "word").agg(F.sum("n").cast("bigint").alias("n"))


def word_counts_by_political_group(spark: SparkSession, folder: str) -> DataFrame:
    """Word frequencies per political group of the speaker (null for unknown or none)."""
    return _per_speaker_group_counts(spark, folder)


WORD_COUNTS_BY_POLITICAL_GROUP_SQL = _sql("""
SELECT trim(sp.political_group) AS political_group, sw.word, count(*)::BIGINT AS n
FROM sw LEFT JOIN speakers sp USING (speaker_id) GROUP BY 1, 2
""")


def top_words_by_political_group(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent non-stop words of each political group."""
    counts = _per_speaker_group_counts(spark, folder, C.keep_expr())
    return C.top_k_per_group(counts, ["political_group"], k)


TOP_WORDS_BY_POLITICAL_GROUP_SQL = _sql(f"""
, g AS (
  SELECT trim(sp.political_group) AS political_group, sw.word, count(*) AS n
  FROM sw LEFT JOIN speakers sp USING (speaker_id) WHERE sw.word NOT IN ({STOP_SQL_LIST}) GROUP BY 1, 2
)
SELECT political_group, rank::INTEGER AS rank, word, n::BIGINT AS n FROM (
  SELECT *, row_number() OVER (PARTITION BY political_group ORDER BY n DESC, word) AS rank FROM g
) WHERE rank <= 5
""")


def pronoun_totals_by_speaker(spark: SparkSession, folder: str) -> DataFrame:
    """Per speaker: current speeches and first-person singular and plural pronoun counts."""
    me, we = list(PRONOUNS["me_count"]), list(PRONOUNS["we_count"])
    per_speech = _current(spark, folder).select("speaker_id", T.words("text").alias("w")).select(
        "speaker_id",
        F.size(F.filter("w", lambda x: x.isin(me))).alias("m"),
        F.size(F.filter("w", lambda x: x.isin(we))).alias("u"),
    )
    return per_speech.groupBy("speaker_id").agg(
        F.count(F.lit(1)).alias("speeches"),
        F.sum("m").cast("bigint").alias("me_count"),
        F.sum("u").cast("bigint").alias("we_count"),
    )


PRONOUN_TOTALS_BY_SPEAKER_SQL = _sql("""
SELECT speaker_id, count(*)::BIGINT AS speeches,
       sum(len(list_filter(w, lambda x: x IN ('i','me','mine','my'))))::BIGINT AS me_count,
       sum(len(list_filter(w, lambda x: x IN ('our','ours','us','we'))))::BIGINT AS we_count
FROM cw GROUP BY speaker_id
""")


def single_speaker_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct words used by exactly one speaker."""
    stats = C.unit_word_stats(_speech_words(spark, folder, keep=("speaker_id",)), "speaker_id")
    return stats.agg(F.count_if(F.col("units") == 1).cast("bigint").alias("single_speaker_words"))


SINGLE_SPEAKER_WORD_COUNT_SQL = _sql("""
SELECT count(*)::BIGINT AS single_speaker_words
FROM (SELECT word FROM sw GROUP BY word HAVING count(DISTINCT speaker_id) = 1)
""")


def type_token_ratio_by_speaker(spark: SparkSession, folder: str) -> DataFrame:
    """Per speaker: word occurrences, distinct words and their ratio."""
    cur = _current(spark, folder)
    speakers = cur.select("speaker_id").distinct()
    per_word = C.word_counts(_speech_words(spark, folder, keep=("speaker_id",)), by=["speaker_id"])
    per_speaker = per_word.groupBy("speaker_id").agg(
        F.sum("n").alias("words"), F.count(F.lit(1)).alias("distinct_words")
    )
    joined = speakers.join(per_speaker, "speaker_id", "left")
    words = F.coalesce("words", F.lit(0)).cast("bigint")
    distinct = F.coalesce("distinct_words", F.lit(0)).cast("bigint")
    return joined.select(
        "speaker_id",
        words.alias("words"),
        distinct.alias("distinct_words"),
        F.when(words > 0, distinct / words).alias("ratio"),
    )


TYPE_TOKEN_RATIO_BY_SPEAKER_SQL = _sql("""
, s AS (SELECT speaker_id, count(*) AS words, count(DISTINCT word) AS distinct_words FROM sw GROUP BY 1)
SELECT c.speaker_id, coalesce(s.words, 0)::BIGINT AS words, coalesce(s.distinct_words, 0)::BIGINT AS distinct_words,
       CASE WHEN coalesce(s.words, 0) > 0 THEN s.distinct_words / s.words END AS ratio
FROM (SELECT DISTINCT speaker_id FROM cur) c LEFT JOIN s USING (speaker_id)
""")


def clean_lang(col: str = "lang"):
    """Language code with surrounding white space removed and lower-cased; null stays null."""
    return F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def speech_length_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Per speech language: speeches and statistics of their word counts."""
    per_speech = _current(spark, folder).select(clean_lang().alias("lang"), F.size(T.words("text")).alias("k"))
    return per_speech.groupBy("lang").agg(
        F.count(F.lit(1)).alias("speeches"),
        F.sum("k").cast("bigint").alias("total_words"),
        F.min("k").cast("bigint").alias("min_words"),
        F.max("k").cast("bigint").alias("max_words"),
        (F.sum("k") / F.count(F.lit(1))).alias("avg_words"),
    )


SPEECH_LENGTH_BY_LANGUAGE_SQL = _sql("""
SELECT lower(trim(lang)) AS lang, count(*)::BIGINT AS speeches, sum(len(w))::BIGINT AS total_words,
       min(len(w))::BIGINT AS min_words, max(len(w))::BIGINT AS max_words, sum(len(w)) / count(*) AS avg_words
FROM cw GROUP BY 1
""")


def vocabulary_growth_by_session(spark: SparkSession, folder: str) -> DataFrame:
    """New and cumulative distinct words by sitting date.

    The running sum runs over one row per sitting date, a calendar-bounded
    table, after all per-word work is done in parallel.
    """
    first = (
        _speech_words(spark, folder, keep=("session_date",))
        .groupBy("word")
        .agg(F.min("session_date").alias("session_date"))
    )
    new_per_date = first.groupBy("session_date").agg(F.count(F.lit(1)).alias("new_words"))
    dates = _current(spark, folder).select("session_date").distinct()
    joined = dates.join(new_per_date, "session_date", "left").select(
        "session_date", F.coalesce("new_words", F.lit(0)).cast("bigint").alias("new_words")
    )
    w = Window.orderBy("session_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.withColumn("cumulative_words", F.sum("new_words").over(w).cast("bigint"))


VOCABULARY_GROWTH_BY_SESSION_SQL = _sql("""
, fd AS (SELECT word, min(session_date) AS d FROM sw GROUP BY word)
, nd AS (SELECT d, count(*) AS new_words FROM fd GROUP BY d)
, dd AS (SELECT DISTINCT session_date FROM cur)
SELECT dd.session_date, coalesce(nd.new_words, 0)::BIGINT AS new_words,
       (sum(coalesce(nd.new_words, 0)) OVER (ORDER BY dd.session_date))::BIGINT AS cumulative_words
FROM dd LEFT JOIN nd ON nd.d = dd.session_date
""")


def keyword_trend_by_month(spark: SparkSession, folder: str, keyword: str = "war") -> DataFrame:
    """Monthly words, keyword hits and hits per million words."""
    W.check_keyword(keyword)
    per_speech = _current(spark, folder).select(
        F.trunc("session_date", "month").alias("month"), T.words("text").alias("w")
    ).select("month", F.size("w").alias("t"), F.size(F.filter("w", lambda x: x == keyword)).alias("h"))
    agg = per_speech.groupBy("month").agg(
        F.sum("t").cast("bigint").alias("words"), F.sum("h").cast("bigint").alias("hits")
    )
    return agg.withColumn("per_million", F.when(F.col("words") > 0, F.col("hits") * 1e6 / F.col("words")))


KEYWORD_TREND_BY_MONTH_SQL = _sql("""
, m AS (
  SELECT date_trunc('month', session_date)::DATE AS month, sum(len(w)) AS words,
         sum(len(list_filter(w, lambda x: x = 'war'))) AS hits
  FROM cw GROUP BY 1
)
SELECT month, words::BIGINT AS words, hits::BIGINT AS hits,
       CASE WHEN words > 0 THEN hits * 1e6 / words END AS per_million FROM m
""")


def top_following_words_in_speeches(
    spark: SparkSession, folder: str, keyword: str = "war", window: int = 5, k: int = 5
) -> DataFrame:
    """The ``k`` words most often following a keyword in speeches; line ends stop a window."""
    emitted = W.following_words(_current(spark, folder).filter(F.col("text").isNotNull()), keyword, window)
    return C.top_k(C.word_counts(emitted), k)


TOP_FOLLOWING_WORDS_IN_SPEECHES_SQL = _sql(r"""
, spans AS (
  SELECT unnest(regexp_extract_all(lower(regexp_replace(text, '[^A-Za-z0-9 \n\r]', '', 'g')),
                                   '\bwar((?: +[a-z0-9]+){1,5})', 1)) AS span FROM cur WHERE text IS NOT NULL
), f AS (SELECT unnest(regexp_extract_all(span, '[a-z0-9]+')) AS word FROM spans)
SELECT word, count(*)::BIGINT AS n FROM f GROUP BY word ORDER BY n DESC, word LIMIT 5
""")


# ---------------------------------------------------------------------------
# Registry and delivery audits


def speaker_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per registered speaker: cleaned name, group, speeches, words, first and last sitting."""
    per_speaker = (
        _current(spark, folder)
        .select("speaker_id", "session_date", F.size(T.words("text")).alias("k"))
        .groupBy("speaker_id")
        .agg(
            F.count(F.lit(1)).alias("speeches"),
            F.sum("k").alias("words"),
            F.min("session_date").alias("first_session"),
            F.max("session_date").alias("last_session"),
        )
    )
    speakers = read_table(spark, folder, "speakers").select(
        "speaker_id",
        F.regexp_replace(F.regexp_replace("full_name", r"^\s+|\s+$", ""), r"\s+", " ").alias("name"),
        "political_group",
    )
    joined = speakers.join(per_speaker, "speaker_id", "left")
    return joined.select(
        "speaker_id",
        "name",
        "political_group",
        F.coalesce("speeches", F.lit(0)).cast("bigint").alias("speeches"),
        F.coalesce("words", F.lit(0)).cast("bigint").alias("words"),
        "first_session",
        "last_session",
    )


SPEAKER_ACTIVITY_SQL = _sql(r"""
, a AS (
  SELECT speaker_id, count(*) AS speeches, sum(len(w)) AS words, min(session_date) AS f, max(session_date) AS l
  FROM cw GROUP BY 1
)
SELECT sp.speaker_id, regexp_replace(trim(sp.full_name), '\s+', ' ', 'g') AS name, sp.political_group,
       coalesce(a.speeches, 0)::BIGINT AS speeches, coalesce(a.words, 0)::BIGINT AS words,
       a.f AS first_session, a.l AS last_session
FROM speakers sp LEFT JOIN a USING (speaker_id)
""")


def late_speech_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per sitting date of a speech's first delivery: speeches, late ones and corrected ones."""
    deliveries = read_table(spark, folder, "speeches")
    per_speech = deliveries.groupBy("speech_id").agg(
        F.min(F.struct("received_at", "spoken_at", "session_date")).alias("first"),
        F.count_distinct("received_at").alias("versions"),
    )
    late = F.col("first.received_at") > F.col("first.spoken_at") + F.expr("INTERVAL 1 HOUR")
    return per_speech.groupBy(F.col("first.session_date").alias("session_date")).agg(
        F.count(F.lit(1)).alias("speeches"),
        F.count_if(late).cast("bigint").alias("late"),
        F.count_if(F.col("versions") >= 2).cast("bigint").alias("corrected"),
    )


LATE_SPEECH_ARRIVALS_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM speeches),
f AS (
  SELECT speech_id, arg_min(session_date, received_at) AS session_date, min(received_at) AS r,
         arg_min(spoken_at, received_at) AS s, count(*) AS versions
  FROM d GROUP BY speech_id
)
SELECT session_date, count(*)::BIGINT AS speeches,
       count(*) FILTER (WHERE r > s + INTERVAL 1 HOUR)::BIGINT AS late,
       count(*) FILTER (WHERE versions >= 2)::BIGINT AS corrected
FROM f GROUP BY session_date
"""


VALIDATION_REASONS = ("null_text", "empty_text", "unknown_speaker", "bad_lang", "received_before_spoken")


def validated_speeches(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct delivery with all columns and ``reason``, the first failing check or null."""
    rows = read_table(spark, folder, "speeches").distinct()
    known = read_table(spark, folder, "speakers").select("speaker_id", F.lit(True).alias("_known")).distinct()
    lang = clean_lang()
    reason = (
        F.when(F.col("text").isNull(), "null_text")
        .when(F.regexp_like(F.col("text"), F.lit(r"^\s*$")), "empty_text")
        .when(F.col("_known").isNull(), "unknown_speaker")
        .when(lang.isNotNull() & ~F.regexp_like(lang, F.lit("^[a-z]{2}$")), "bad_lang")
        .when(F.col("received_at") < F.col("spoken_at"), "received_before_spoken")
    )
    return rows.join(known, "speaker_id", "left").withColumn("reason", reason).drop("_known")


def validate_speeches(spark: SparkSession, folder: str) -> DataFrame:
    """Route every distinct delivery to the clean or the quarantine table; report each one's reason."""
    base = work_path(spark, "speech-quarantine")
    return route_speeches(spark, folder, f"{base}/quarantine", f"{base}/clean")


def route_speeches(spark: SparkSession, folder: str, quarantine_path: str, clean_path: str) -> DataFrame:
    """Write failing deliveries with their reason to a quarantine table, the rest to the clean table.

    The validated rows are checkpointed once so both writes read the same
    result without recomputing the checks.
    """
    checkpoint_root(spark)
    checked = materialize(validated_speeches(spark, folder))
    checked.filter(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(quarantine_path)
    checked.filter(F.col("reason").isNull()).drop("reason").write.mode("errorifexists").parquet(clean_path)
    return checked.select("speech_id", "received_at", "reason")


VALIDATE_SPEECHES_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM speeches)
SELECT d.speech_id, d.received_at,
  CASE WHEN d.text IS NULL THEN 'null_text'
       WHEN regexp_matches(d.text, '^\s*$') THEN 'empty_text'
       WHEN sp.speaker_id IS NULL THEN 'unknown_speaker'
       WHEN d.lang IS NOT NULL AND NOT regexp_matches(lower(trim(d.lang)), '^[a-z]{2}$') THEN 'bad_lang'
       WHEN d.received_at < d.spoken_at THEN 'received_before_spoken'
  END AS reason
FROM d LEFT JOIN speakers sp USING (speaker_id)
"""


def group_vocabulary_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Shared vocabulary and Jaccard index for every pair of political groups over current speeches.

    Speakers without a registry row or a group are left out.
    """
    words = _speech_words(spark, folder, keep=("speaker_id",))
    per_speaker = words.select("speaker_id", "word").distinct()
    groups = _group_of(read_table(spark, folder, "speakers"))
    pairs = per_speaker.join(groups, "speaker_id")
    return C.vocabulary_overlap(pairs, "political_group").withColumnsRenamed(
        {"political_group_a": "group_a", "political_group_b": "group_b"}
    )


GROUP_VOCABULARY_OVERLAP_SQL = _sql("""
, gw AS (
  SELECT DISTINCT trim(sp.political_group) AS g, sw.word FROM sw JOIN speakers sp USING (speaker_id)
  WHERE sp.political_group IS NOT NULL
), v AS (SELECT g, count(*) AS v FROM gw GROUP BY g)
, sh AS (SELECT a.g AS ga, b.g AS gb, count(*) AS shared FROM gw a JOIN gw b ON a.word = b.word AND a.g < b.g GROUP BY 1, 2)
SELECT va.g AS group_a, vb.g AS group_b, coalesce(sh.shared, 0)::BIGINT AS shared,
       coalesce(sh.shared, 0) / (va.v + vb.v - coalesce(sh.shared, 0)) AS jaccard
FROM v va JOIN v vb ON va.g < vb.g LEFT JOIN sh ON sh.ga = va.g AND sh.gb = vb.g
""")


# ---------------------------------------------------------------------------
# Comparisons: versions of a speech, political groups, speakers


def speech_revision_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each correction of a speech added and removed against the version before it.

    Only speeches with several versions are read for their words. Each version's word counts
    stand for its own state and for the one that the next version starts from, so both
    meet in one aggregate, and the order of words does not matter.
    """
    deliveries = read_table(spark, folder, "speeches").select("speech_id", "received_at", "text")
    of_speech = Window.partitionBy("speech_id")
    versions = (
        deliveries.select("speech_id", "received_at")
        .distinct()
        .withColumn("version", F.row_number().over(of_speech.orderBy("received_at")))
        .withColumn("versions", F.count(F.lit(1)).over(of_speech))
        .filter("versions > 1")
    )
    texts = deliveries.join(versions, ["speech_id", "received_at"]).select("speech_id", "version", "text").distinct()
    counts = texts.select("speech_id", "version", F.explode(T.words("text")).alias("word"))
    counts = counts.groupBy("speech_id", "version", "word").agg(F.count(F.lit(1)).alias("n"))
    zero = F.lit(0).cast("bigint")
    sides = F.array(
        F.struct(F.col("version").alias("version"), zero.alias("before"), F.col("n").alias("after")),
        F.struct((F.col("version") + 1).alias("version"), F.col("n").alias("before"), zero.alias("after")),
    )
    per_word = (
        counts.select("speech_id", "word", F.explode(sides).alias("s"))
        .groupBy("speech_id", "s.version", "word")
        .agg(F.sum("s.before").alias("before"), F.sum("s.after").alias("after"))
    )
    changes = per_word.groupBy("speech_id", "version").agg(
        F.sum("before").alias("words_before"),
        F.sum("after").alias("words_after"),
        F.sum(F.greatest(F.col("after") - F.col("before"), zero)).alias("added"),
        F.sum(F.greatest(F.col("before") - F.col("after"), zero)).alias("removed"),
    )
    numbers = [F.coalesce(c, zero).alias(c) for c in ("words_before", "words_after", "added", "removed")]
    later = versions.filter("version > 1").join(changes, ["speech_id", "version"], "left")
    return later.select("speech_id", "version", "received_at", *numbers)


SPEECH_REVISION_CHANGES_SQL = r"""
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY speech_id ORDER BY received_at) AS version
  FROM (SELECT DISTINCT speech_id, received_at, text FROM speeches)
), w AS (
  SELECT speech_id, version,
         unnest(regexp_extract_all(lower(regexp_replace(coalesce(text, ''), '[^A-Za-z0-9 \t\n\r\f]', '', 'g')), '[a-z0-9]+')) AS word
  FROM v
), c AS (SELECT speech_id, version, word, count(*) AS n FROM w GROUP BY ALL
), d AS (
  SELECT speech_id, version, coalesce(a.n, 0) AS after, coalesce(b.n, 0) AS before
  FROM c a FULL JOIN (SELECT speech_id, version + 1 AS version, word, n FROM c) b USING (speech_id, version, word)
), s AS (
  SELECT speech_id, version, sum(before) AS words_before, sum(after) AS words_after,
         sum(greatest(after - before, 0)) AS added, sum(greatest(before - after, 0)) AS removed
  FROM d GROUP BY ALL
)
SELECT speech_id, version::INTEGER AS version, received_at, coalesce(words_before, 0)::BIGINT AS words_before,
       coalesce(words_after, 0)::BIGINT AS words_after, coalesce(added, 0)::BIGINT AS added, coalesce(removed, 0)::BIGINT AS removed
FROM v LEFT JOIN s USING (speech_id, version) WHERE version > 1
"""


def distinctive_words_by_political_group(spark: SparkSession, folder: str, least: float = 10.83) -> DataFrame:
    """Words that a political group uses significantly more than all others together, by log-likelihood.

    ``least`` is the smallest ``g2`` that counts; 10.83 is passed by chance once in a thousand
    words. Speakers without a group, or missing from the registry, form a group of their own.
    """
    counts = materialize(word_counts_by_political_group(spark, folder))
    groups = counts.groupBy(F.col("political_group").alias("g")).agg(F.sum("n").alias("c"))
    words = counts.groupBy("word").agg(F.sum("n").alias("everywhere"))
    # One row, so its size does not depend on the data.
    total = counts.agg(F.sum("n").alias("total"))
    joined = counts.join(words, "word").join(groups, F.col("political_group").eqNullSafe(F.col("g"))).crossJoin(F.broadcast(total))
    a, c = F.col("n"), F.col("c")
    b, d = F.col("everywhere") - a, F.col("total") - c
    share = F.col("everywhere") / F.col("total")
    others = F.when(b > 0, b * F.log(b / (d * share))).otherwise(0.0)
    found = joined.filter((d > 0) & (a / c > b / d)).select(
        "political_group", "word", "n", b.alias("n_others"), (2 * (a * F.log(a / (c * share)) + others)).alias("g2")
    )
    return found.filter(F.col("g2") >= least)


DISTINCTIVE_WORDS_BY_POLITICAL_GROUP_SQL = _sql("""
, n AS (
  SELECT trim(sp.political_group) AS political_group, sw.word, count(*) AS a
  FROM sw LEFT JOIN speakers sp USING (speaker_id) GROUP BY 1, 2
), m AS (
  SELECT *, sum(a) OVER (PARTITION BY word) - a AS b, sum(a) OVER (PARTITION BY political_group) AS c,
         sum(a) OVER () - sum(a) OVER (PARTITION BY political_group) AS d FROM n
), g AS (
  SELECT *, 2 * (a * ln(a / (c * (a + b) / (c + d))) + CASE WHEN b = 0 THEN 0 ELSE b * ln(b / (d * (a + b) / (c + d))) END) AS g2
  FROM m WHERE d > 0 AND a / c > b / d
)
SELECT political_group, word, a::BIGINT AS n, b::BIGINT AS n_others, g2 FROM g WHERE g2 >= 10.83
""")


def speaker_similarity(spark: SparkSession, folder: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of speaker keys whose speeches use nearly the same words, so that they may be one person."""
    columns = ["speech_id", "speaker_id", "received_at", "text"]
    speeches = read_table(spark, folder, "speeches").select(columns)
    speeches = current_versions(speeches.union(read_table(spark, folder, "archived_speeches").select(columns)))
    # Words are compared by 64-bit hashes, which are shorter.
    words = speeches.select("speaker_id", F.explode(F.array_distinct(T.words("text"))).alias("word"))
    pairs = similar_pairs(words.select(F.col("speaker_id").alias("file"), F.xxhash64("word").alias("item")), threshold)
    return pairs.select(F.col("a").alias("speaker_a"), F.col("b").alias("speaker_b"), "shared", "similarity")


SPEAKER_SIMILARITY_SQL = r"""
WITH cur AS (
  SELECT speaker_id, text FROM (
    SELECT *, row_number() OVER (PARTITION BY speech_id ORDER BY received_at DESC, text DESC NULLS LAST) AS rn
    FROM (SELECT speech_id, speaker_id, received_at, text FROM speeches
          UNION ALL SELECT speech_id, speaker_id, received_at, text FROM archived_speeches)
  ) WHERE rn = 1
), v AS (
  SELECT DISTINCT speaker_id,
         unnest(regexp_extract_all(lower(regexp_replace(text, '[^A-Za-z0-9 \t\n\r\f]', '', 'g')), '[a-z0-9]+')) AS word
  FROM cur WHERE text IS NOT NULL
), s AS (SELECT speaker_id, count(*) AS n FROM v GROUP BY 1
), p AS (
  SELECT a.speaker_id AS speaker_a, b.speaker_id AS speaker_b, count(*) AS shared
  FROM v a JOIN v b ON a.word = b.word AND a.speaker_id < b.speaker_id GROUP BY 1, 2
)
SELECT speaker_a, speaker_b, shared::BIGINT AS shared, shared / (x.n + y.n - shared) AS similarity
FROM p JOIN s x ON x.speaker_id = speaker_a JOIN s y ON y.speaker_id = speaker_b WHERE shared / (x.n + y.n - shared) >= 0.8
"""
