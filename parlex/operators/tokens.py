"""Row-generating operators: lines to tokens, words and normalized lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlex.functions import text as T


def tokens(df: DataFrame, text_col: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """One row per raw token: ``keep`` columns, ``position`` (1-based) and ``token``."""
    return df.select(
        *keep, F.posexplode(T.raw_tokens(text_col)).alias("_pos", "token")
    ).select(*keep, (F.col("_pos") + 1).cast("int").alias("position"), "token")


def words(df: DataFrame, text_col: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """One row per word occurrence: ``keep`` columns and ``word``."""
    return df.select(*keep, F.explode(T.words(text_col)).alias("word"))


def word_positions(df: DataFrame, text_col: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """One row per word with ``position``, the token's place among all tokens.

    Tokens that normalize to nothing keep their places, so positions can skip.
    """
    return (
        tokens(df, text_col, keep)
        .select(*keep, "position", T.normalize_token("token").alias("word"))
        .filter(F.col("word") != "")
    )


def normalized_lines(df: DataFrame, text_col: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """Each line normalized whole, as the keyword-window job sees it."""
    return df.select(*keep, T.normalize_line(text_col).alias("norm_text"))
