"""The marked-up transcripts as tables: who said what, and a release that others can use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlex.functions import text as T
from parlex.operators import turns
from parlex.plans.corpus_queries import CORPUS_SQL_PRELUDE
from parlex.session import work_path
from parlex.sources import release
from parlex.sources.tables import read_table, readable_lines


def speaking_turns(spark: SparkSession, folder: str) -> DataFrame:
    """Every speaking turn of the transcripts, with the one registered speaker who has that name."""
    speakers = read_table(spark, folder, "speakers").select(T.clean_name("full_name").alias("name"), "speaker_id").distinct()
    known = speakers.groupBy("name").agg(F.min("speaker_id").alias("speaker_id"), F.count(F.lit(1)).alias("n")).filter("n = 1")
    found = turns.speaking_turns(readable_lines(spark, folder)).join(known, "name", "left")
    return found.select("file", "offset", "chapter_no", "name", "lang", "speaker_id", "words")


SPEAKING_TURNS_SQL = CORPUS_SQL_PRELUDE + r"""
, bare AS (SELECT *, regexp_replace(text, '^\x{FEFF}?[ \t]*|[ \t]+$', '', 'g') AS t FROM lines)
, tagged AS (
  SELECT file, "offset", t, t LIKE '<%>' AS tag, regexp_matches(t, '^<SPEAKER[ \t>].*>$') AS speaker,
         regexp_matches(t, '^<CHAPTER[ \t>].*>$') AS chapter,
         CASE WHEN t LIKE '<%>' THEN 0 ELSE
           len(regexp_extract_all(lower(regexp_replace(text, '[^A-Za-z0-9 \t\n\r\f]', '', 'g')), '[a-z0-9]+')) END AS n
  FROM bare
), counted AS (
  SELECT *, count(*) FILTER (speaker OR chapter) OVER above AS turn,
         last_value(CASE WHEN chapter THEN try_cast(nullif(regexp_extract(t, ' ID=([0-9]+)', 1), '') AS BIGINT) END IGNORE NULLS)
           OVER above AS chapter_no
  FROM tagged WINDOW above AS (PARTITION BY file ORDER BY "offset" ROWS UNBOUNDED PRECEDING)
), names AS (
  SELECT trim(regexp_replace(full_name, '\s+', ' ', 'g')) AS name, min(speaker_id) AS speaker_id
  FROM speakers GROUP BY 1 HAVING count(DISTINCT speaker_id) = 1
), turns AS (
  SELECT file, min("offset") FILTER (speaker) AS "offset", min(chapter_no) AS chapter_no, min(t) FILTER (speaker) AS t, sum(n) AS words
  FROM counted GROUP BY file, turn HAVING bool_or(speaker)
), parsed AS (
  SELECT *, CASE WHEN t LIKE '% NAME="%' THEN trim(regexp_replace(regexp_extract(t, ' NAME="([^"]*)"', 1), '\s+', ' ', 'g')) END AS name,
         CASE WHEN t LIKE '% LANGUAGE="%' THEN lower(regexp_extract(t, ' LANGUAGE="([^"]*)"', 1)) END AS lang
  FROM turns
)
SELECT file, "offset", chapter_no, name, lang, speaker_id, words::BIGINT AS words FROM parsed LEFT JOIN names USING (name)
"""


def publish_corpus_release(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the lines of the corpus by language and year, and return the manifest of that release."""
    manifest = release.publish(read_table(spark, folder, "corpus_lines"), work_path(spark, "corpus-release"))
    return manifest.select("lang", "year", "files", "published", "quarantined", "words")


PUBLISH_CORPUS_RELEASE_SQL = CORPUS_SQL_PRELUDE + r"""
, checked AS (
  SELECT file, nullif(regexp_extract(file, '/txt/([^/]+)/', 1), '') AS lang,
         try_cast(regexp_extract(file, '/sitting-(\d{4})-\d{2}-\d{2}-\d{2}\.txt(\.gz)?$', 1) AS INTEGER) AS year,
         contains(text, chr(65533)) OR contains(text, chr(0)) AS bad,
         len(regexp_extract_all(lower(regexp_replace(text, '[^A-Za-z0-9 \t\n\r\f]', '', 'g')), '[a-z0-9]+')) AS n
  FROM lines
)
SELECT lang, year, count(DISTINCT file) AS files, count(*) FILTER (NOT bad) AS published, count(*) FILTER (bad) AS quarantined,
       coalesce(sum(n) FILTER (NOT bad), 0)::BIGINT AS words
FROM checked GROUP BY lang, year
"""
