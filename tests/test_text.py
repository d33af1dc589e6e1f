"""Tokenization, normalization and keyword windows on hand-made and generated lines."""

from __future__ import annotations

import re
from string import ascii_letters, digits

from hypothesis import given, settings
from hypothesis import strategies as st

from parlex.functions import text as T
from parlex.operators import windows as W
from tests.models import model_following, model_tokens, model_words

# Made-up lines covering case, punctuation, Unicode and the five delimiters.
TOKEN_CASES = [
    ("The the THE the.", ["The", "the", "THE", "the."], ["the", "the", "the", "the"]),
    ("don't post-war a_b", ["don't", "post-war", "a_b"], ["dont", "postwar", "ab"]),
    ("3.14 1,000 --", ["3.14", "1,000", "--"], ["314", "1000"]),
    ("café Über ß", ["café", "Über", "ß"], ["caf", "ber"]),
    ("<CHAPTER ID=1>", ["<CHAPTER", "ID=1>"], ["chapter", "id1"]),
    ("  a\tb\fc\r\nd ", ["a", "b", "c", "d"], ["a", "b", "c", "d"]),
    ("a\u000bb c\u00a0d", ["a\u000bb", "c\u00a0d"], ["ab", "cd"]),
    ("\u212am", ["\u212am"], ["m"]),
    ("", [], []),
]

WINDOW_CASES = [
    ("war a b c d e f", ["a", "b", "c", "d", "e"]),
    ("war a war b c d e f", ["a", "war", "b", "c", "d"]),
    ("war a b c d war x", ["a", "b", "c", "d", "war"]),
    ("war a b c d e war x", ["a", "b", "c", "d", "e", "x"]),
    ("war war", ["war"]),
    ("after the war", []),
    ("war a\nb c", ["a"]),
    ("war a\rb c", ["a"]),
    ("War, -- and PEACE!", ["and", "peace"]),
    ("wars a war's b post-war c", []),
    ("war\ta b", []),
    ("war a\tb c", ["ab", "c"]),
]


def _one_col(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, text string")


def test_tokens_and_words(spark):
    df = _one_col(spark, [c[0] for c in TOKEN_CASES])
    got = {r.id: (r.t, r.w) for r in df.select("id", T.raw_tokens("text").alias("t"), T.words("text").alias("w")).collect()}
    for i, (_, toks, words) in enumerate(TOKEN_CASES):
        assert got[i] == (toks, words)


def test_null_text_gives_no_words(spark):
    df = spark.createDataFrame([(None,)], "text string")
    assert df.select(T.words("text").alias("w")).first().w == []


def test_keyword_windows(spark):
    df = _one_col(spark, [c[0] for c in WINDOW_CASES])
    got = {
        r.id: r.w
        for r in df.select("id", W.following_word_array(T.normalize_line("text"), "war", 5).alias("w")).collect()
    }
    for i, (_, expected) in enumerate(WINDOW_CASES):
        assert got[i] == expected, WINDOW_CASES[i]


def test_keyword_must_be_a_word():
    import pytest

    with pytest.raises(ValueError):
        W.check_keyword("War")
    with pytest.raises(ValueError):
        W.check_keyword("a.b")


ALPHABET = st.sampled_from(list("wara bc") + [" ", " ", "\t", "\n", "\r", "\f", "\u000b", "-", "'", "é", "W", "R", "1"])
LINES = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=25)


@settings(max_examples=25, deadline=None)
@given(LINES)
def test_words_match_loop_model(spark, lines):
    df = _one_col(spark, lines)
    got = {r.id: (r.t, r.w) for r in df.select("id", T.raw_tokens("text").alias("t"), T.words("text").alias("w")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == (model_tokens(line), model_words(line))


@settings(max_examples=25, deadline=None)
@given(LINES, st.integers(min_value=1, max_value=4))
def test_windows_match_loop_model(spark, lines, window):
    lines = [ln.replace("\n", " ").replace("\r", " ") for ln in lines]
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], "file string, offset long, text string")
    rows = W.following_words_positioned(df, "war", window).collect()
    got = sorted((r.offset, r.window_start, r.k, r.word) for r in rows)
    want = sorted((i, s, k, w) for i, line in enumerate(lines) for s, k, w in model_following(line, "war", window))
    assert got == want
    counts = W.following_words(df, "war", window).collect()
    assert sorted(r.word for r in counts) == sorted(w for _, _, _, w in want)


@settings(max_examples=15, deadline=None)
@given(LINES)
def test_multiline_windows_stop_at_line_ends(spark, lines):
    text = "\n".join(lines)
    df = spark.createDataFrame([(text,)], "text string")
    got = [r.word for r in W.following_words(df, "war", 5).collect()]
    assert sorted(got) == sorted(w for _, _, w in model_following(text, "war", 5))


def test_paths(spark):
    paths = [
        "file:/d/txt/en/sitting-2007-03-14-05.txt",
        "file:/d/txt/de/extra/sitting-2007-02-30-01.txt.gz",
        "file:/d/txt/fr/_x.tmp",
        "file:/d/other/.y.swp",
        "plain",
    ]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    rows = df.select(
        T.lang_of("p").alias("lang"), T.is_hidden("p").alias("h"), T.sitting_date("p").alias("d"), T.sitting_item("p").alias("i")
    ).collect()
    assert [r.lang for r in rows] == ["en", "de", "fr", None, None]
    assert [r.h for r in rows] == [False, False, True, True, False]
    assert str(rows[0].d) == "2007-03-14" and rows[0].i == 5
    assert rows[1].d is None and rows[1].i is None


def test_cleaning_patterns_list_the_characters_they_keep():
    patterns = {T.NOT_WORD_OR_DELIMITER: " \t\n\r\f", T.NOT_WORD_CHAR: "", T.NOT_LINE_CHAR: " \n\r"}
    for pattern, delimiters in patterns.items():
        assert "-" not in pattern
        assert {c for c in map(chr, range(0x3000)) if not re.match(pattern, c)} == set(ascii_letters + digits + delimiters)
