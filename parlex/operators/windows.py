"""Operators on word order within a line: keyword windows, context, pairs, shingles."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlex.functions import text as T


def check_keyword(keyword: str) -> str:
    """A keyword must already be one normalized word, which also makes it regex-safe."""
    if not re.fullmatch(r"[a-z0-9]+", keyword or ""):
        raise ValueError(f"keyword must be one normalized word ([a-z0-9]+), got {keyword!r}")
    return keyword


def _window_pattern(keyword: str, window: int) -> str:
    if window < 1:
        raise ValueError("window must be at least 1")
    return r"\b" + check_keyword(keyword) + r"((?: +[a-z0-9]+){1," + str(window) + "})"


def following_word_array(norm_text: Column, keyword: str = "war", window: int = 5) -> Column:
    """All words emitted by the keyword windows of one normalized line, in order.

    Regex matches never overlap, so a keyword inside a window is consumed as an
    ordinary word and opens nothing; `` +`` matches spaces only, so LF and CR
    end a window.
    """
    spans = F.regexp_extract_all(norm_text, F.lit(_window_pattern(keyword, window)), 1)
    return F.regexp_extract_all(F.array_join(spans, " "), F.lit(T.WORD_PATTERN), 0)


def following_words(df: DataFrame, keyword: str = "war", window: int = 5, text_col: str = "text") -> DataFrame:
    """One row per emitted word: ``word``."""
    norm = T.normalize_line(text_col)
    return df.select(F.explode(following_word_array(norm, keyword, window)).alias("word"))


def following_words_positioned(
    df: DataFrame, keyword: str = "war", window: int = 5, text_col: str = "text", keep: Sequence[str] = ("file", "offset")
) -> DataFrame:
    """Emitted words with their place: ``window_start`` and ``k`` (1..window).

    One regex cuts the normalized line into pieces left to right: a keyword
    with its window, or a single word. The pieces partition the line's words,
    so a window's opening keyword sits at its piece index plus the extra words
    of the windows before it; that running sum is taken over the windows only.
    """
    pattern = r"\b" + check_keyword(keyword) + r"(?: +[a-z0-9]+){1," + str(window) + "}|" + T.WORD_PATTERN
    if window < 1:
        raise ValueError("window must be at least 1")
    df = df.select(*keep, F.regexp_extract_all(T.normalize_line(text_col), F.lit(pattern), 0).alias("_p"))
    pieces = F.col("_p")
    indexed = F.transform(
        pieces, lambda p, i: F.struct(p.alias("piece"), i.alias("idx"), F.size(F.split(p, " +")).alias("size"))
    )
    windows = F.filter(indexed, lambda z: z["size"] > 1)
    placed = F.aggregate(
        windows,
        F.struct(F.lit(0).alias("extra"), F.array().cast("array<struct<start:int,piece:string>>").alias("acc")),
        lambda s, z: F.struct(
            (s["extra"] + z["size"] - 1).alias("extra"),
            F.concat(
                s["acc"],
                F.array(F.struct((z["idx"] + 1 + s["extra"]).cast("int").alias("start"), z["piece"].alias("piece"))),
            ).alias("acc"),
        ),
        lambda s: s["acc"],
    )
    return (
        df.select(*keep, F.explode(placed).alias("o"))
        .select(
            *keep,
            F.col("o.start").alias("window_start"),
            F.posexplode(F.slice(F.split(F.col("o.piece"), " +"), 2, window)).alias("_k", "word"),
        )
        .select(*keep, "window_start", (F.col("_k") + 1).cast("int").alias("k"), "word")
    )


def keyword_in_context(
    df: DataFrame, keyword: str = "war", width: int = 5, text_col: str = "text", keep: Sequence[str] = ("file", "offset")
) -> DataFrame:
    """Every occurrence of ``keyword`` among a line's words with ``width`` words each side."""
    check_keyword(keyword)
    df = df.select(*keep, T.words(text_col).alias("_w"))
    w = F.col("_w")
    hits = F.filter(F.sequence(F.lit(1), F.greatest(F.size(w), F.lit(1))), lambda i: F.element_at(w, i) == keyword)
    ctx = F.transform(
        hits,
        lambda i: F.struct(
            i.cast("int").alias("position"),
            F.array_join(F.slice(w, F.greatest(i - width, F.lit(1)), F.least(i - 1, F.lit(width))), " ").alias("left"),
            F.array_join(F.slice(w, i + 1, F.lit(width)), " ").alias("right"),
        ),
    )
    nonempty = F.when(F.size(w) > 0, ctx).otherwise(F.array().cast(ctx_type()))
    return df.select(*keep, F.explode(nonempty).alias("c")).select(*keep, "c.position", "c.left", "c.right")


def ctx_type() -> str:
    return "array<struct<position:int,left:string,right:string>>"


def adjacent_pairs(words_arr: Column) -> Column:
    """Array of ``(first, second)`` structs for adjacent words of one line."""
    return F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words_arr) - 1, F.lit(1))),
        lambda i: F.struct(F.element_at(words_arr, i).alias("first"), F.element_at(words_arr, i + 1).alias("second")),
    )


def bigrams(df: DataFrame, text_col: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """One row per adjacent word pair within a line: ``first, second``."""
    df = df.select(*keep, T.words(text_col).alias("_w"))
    w = F.col("_w")
    pairs = F.when(F.size(w) >= 2, adjacent_pairs(w)).otherwise(
        F.array().cast("array<struct<first:string,second:string>>")
    )
    return df.select(*keep, F.explode(pairs).alias("p")).select(*keep, "p.first", "p.second")


def shingles(df: DataFrame, size: int = 5, text_col: str = "text", keep: Sequence[str] = ("file",)) -> DataFrame:
    """One row per run of ``size`` consecutive words within a line: ``shingle``."""
    df = df.select(*keep, T.words(text_col).alias("_w"))
    w = F.col("_w")
    runs = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(w) - (size - 1), F.lit(1))),
        lambda i: F.array_join(F.slice(w, i, size), " "),
    )
    runs = F.when(F.size(w) >= size, runs).otherwise(F.array().cast("array<string>"))
    return df.select(*keep, F.explode(runs).alias("shingle"))
