"""The seven corpus jobs, from a folder of text files to a folder of text lines.

Each job reads its input folder as lines (recursively only where stated),
computes one result with the operators of :mod:`parlex.operators`, and writes
``label<TAB>count`` or ``word<TAB>n`` lines to a new output folder, failing if
that folder exists. They are the command-line entry points of the library::

    python -m parlex.plans.jobs vocabulary_size INPUT OUTPUT
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlex.functions.wordlists import PRONOUNS, STOPWORDS
from parlex.operators import counts as C
from parlex.operators import tokens as K
from parlex.operators import windows as W
from parlex.sources.corpus import read_corpus
from parlex.sources.sinks import write_counts, write_ranked, write_summary


def raw_vocabulary_size_of(lines: DataFrame) -> DataFrame:
    return K.tokens(lines).select("token").distinct().agg(F.count(F.lit(1)).alias("unique_tokens"))


def vocabulary_size_of(lines: DataFrame) -> DataFrame:
    return C.word_counts(K.words(lines)).agg(F.count(F.lit(1)).alias("unique_words"))


def rare_word_count_of(lines: DataFrame, below: int = 4) -> DataFrame:
    return C.rare_word_count(C.word_counts(K.words(lines)), below)


def single_file_word_count_of(lines: DataFrame, unit_col: str = "file") -> DataFrame:
    stats = C.unit_word_stats(K.words(lines, keep=[unit_col]).filter(F.col(unit_col).isNotNull()), unit_col)
    return stats.agg(F.count_if(F.col("units") == 1).cast("bigint").alias("single_file_words"))


def stopword_summary_of(lines: DataFrame, stopwords=STOPWORDS) -> DataFrame:
    return C.stopword_summary(C.word_counts(K.words(lines)), stopwords)


def top_following_words_of(lines: DataFrame, keyword: str = "war", window: int = 5, k: int = 5) -> DataFrame:
    return C.top_k(C.word_counts(W.following_words(lines, keyword, window)), k)


# Labels of the summary lines, one per job.
LABELS = {
    "unique_tokens": "unique_tokens",
    "unique_words": "unique_words",
    "rare_words": "rare_words",
    "single_file_words": "single_file_words",
    "unique_before": "unique_before",
    "unique_after": "unique_after",
    "total_before": "total_before",
    "total_after": "total_after",
}


def run_raw_vocabulary_size(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Distinct raw tokens over every file below the input folder, subfolders included."""
    write_summary(raw_vocabulary_size_of(read_corpus(spark, input_path, recursive=True)), output_path, LABELS)


def run_vocabulary_size(spark: SparkSession, input_path: str, output_path: str) -> None:
    write_summary(vocabulary_size_of(read_corpus(spark, input_path)), output_path, LABELS)


def run_rare_word_count(spark: SparkSession, input_path: str, output_path: str, below: int = 4) -> None:
    write_summary(rare_word_count_of(read_corpus(spark, input_path), below), output_path, LABELS)


def run_word_counts(spark: SparkSession, input_path: str, output_path: str) -> dict[str, int]:
    """Write the sorted frequency table; return the pronoun totals observed while writing."""
    counts = C.word_counts(K.words(read_corpus(spark, input_path)))
    return write_counts(counts, output_path, PRONOUNS)


def run_single_file_word_count(spark: SparkSession, input_path: str, output_path: str) -> None:
    write_summary(single_file_word_count_of(read_corpus(spark, input_path)), output_path, LABELS)


def run_stopword_summary(spark: SparkSession, input_path: str, output_path: str) -> None:
    write_summary(stopword_summary_of(read_corpus(spark, input_path)), output_path, LABELS)


def run_top_following_words(
    spark: SparkSession, input_path: str, output_path: str, keyword: str = "war", window: int = 5, k: int = 5
) -> None:
    write_ranked(top_following_words_of(read_corpus(spark, input_path), keyword, window, k), output_path)


JOBS = {
    "raw_vocabulary_size": run_raw_vocabulary_size,
    "vocabulary_size": run_vocabulary_size,
    "rare_word_count": run_rare_word_count,
    "word_counts": run_word_counts,
    "single_file_word_count": run_single_file_word_count,
    "stopword_summary": run_stopword_summary,
    "top_following_words": run_top_following_words,
}


def main(argv: list[str] | None = None) -> int:
    argv = list(sys.argv[1:] if argv is None else argv)
    if len(argv) != 3 or argv[0] not in JOBS:
        print(f"usage: python -m parlex.plans.jobs {{{','.join(JOBS)}}} INPUT OUTPUT", file=sys.stderr)
        return 2
    from parlex.session import build_session

    spark = build_session(master=None)
    result = JOBS[argv[0]](spark, argv[1], argv[2])
    if isinstance(result, dict):
        for k, v in result.items():
            print(f"{k}\t{v}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
