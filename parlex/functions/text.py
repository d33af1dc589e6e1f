"""Column expressions for tokenizing and normalizing text.

Every function here returns a Spark ``Column`` built only from built-in
functions, so the work stays inside the JVM and whole-stage code generation.

Definitions used throughout the library:

* token: a maximal run of characters other than space, tab, LF, CR and form
  feed. Vertical tab, no-break space and the BOM are token characters.
* word: a token with every character that is not an ASCII letter or digit
  deleted, then lower-cased; tokens that become empty are dropped.
* normalized line: the whole line with every character except ASCII letters,
  digits, space, LF and CR deleted, then lower-cased. Tabs and form feeds
  vanish and join their neighbours. This is the form the keyword-window job
  reads.
"""

from __future__ import annotations

from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions (Spark evaluates them in the JVM).
TOKEN_PATTERN = r"[^ \t\n\r\f]+"
# A character class that lists its members is tested with one lookup; with ranges, cleaning a text takes five times as long.
NOT_WORD_OR_DELIMITER = rf"[^{ascii_letters}{digits} \t\n\r\f]"
NOT_WORD_CHAR = rf"[^{ascii_letters}{digits}]"
NOT_LINE_CHAR = rf"[^{ascii_letters}{digits} \n\r]"
WORD_PATTERN = r"[a-z0-9]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def raw_tokens(text: Column | str) -> Column:
    """Array of the raw tokens of ``text``, case and punctuation kept."""
    return F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0)


def normalize_token(token: Column | str) -> Column:
    """A token's word: non-alphanumeric ASCII deleted first, then lower-cased.

    Deleting before lower-casing matters: the Kelvin sign lower-cases to ``k``
    but is deleted here.
    """
    return F.lower(F.regexp_replace(_col(token), NOT_WORD_CHAR, ""))


def words(text: Column | str) -> Column:
    """Array of the words of ``text`` in order; empty when ``text`` is null.

    Deleting non-word characters while keeping the five delimiters leaves each
    token as one contiguous run of ``[A-Za-z0-9]``, so one regex pass extracts
    exactly the non-empty normalized tokens.
    """
    cleaned = F.lower(F.regexp_replace(_col(text), NOT_WORD_OR_DELIMITER, ""))
    return F.coalesce(
        F.regexp_extract_all(cleaned, F.lit(WORD_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def normalize_line(text: Column | str) -> Column:
    """The whole line normalized for the keyword window (LF and CR kept)."""
    return F.lower(F.regexp_replace(_col(text), NOT_LINE_CHAR, ""))


def normalize_term(term: Column | str) -> Column:
    """A user-typed term normalized as one word (``' Peace '`` -> ``peace``)."""
    return normalize_token(term)


def base_name(path: Column | str) -> Column:
    """Text after the last ``/`` of a path."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def is_hidden(path: Column | str) -> Column:
    """True when the base name starts with ``_`` or ``.``; readers skip such files."""
    return F.regexp_like(_col(path), F.lit(r"(^|/)[_.][^/]*$"))


def lang_of(path: Column | str) -> Column:
    """The folder name right after ``/txt/`` in a path, or null."""
    found = F.regexp_extract(_col(path), r"/txt/([^/]+)/", 1)
    return F.when(found != "", found)


SITTING_NAME = r"^sitting-(\d{4})-(\d{2})-(\d{2})-(\d{2})\.txt(\.gz)?$"


def sitting_date(path: Column | str) -> Column:
    """Sitting date from a base name ``sitting-YYYY-MM-DD-NN.txt[.gz]``, else null.

    Invalid calendar dates (such as February 30) give null.
    """
    name = base_name(path)
    ymd = F.regexp_extract(name, SITTING_NAME, 1)
    ok = ymd != ""
    text = F.concat_ws(
        "-",
        F.regexp_extract(name, SITTING_NAME, 1),
        F.regexp_extract(name, SITTING_NAME, 2),
        F.regexp_extract(name, SITTING_NAME, 3),
    )
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def sitting_item(path: Column | str) -> Column:
    """Agenda item ``NN`` of a sitting file name with a valid date, else null."""
    name = base_name(path)
    return F.when(
        sitting_date(path).isNotNull(),
        F.regexp_extract(name, SITTING_NAME, 4).cast("int"),
    )


def markup_tag(text: Column | str) -> Column:
    """The tag that a line consists of, less a leading BOM and outer spaces and tabs; null for other lines."""
    bare = F.regexp_replace(_col(text), "^\ufeff?[ \t]*|[ \t]+$", "")
    return F.when(bare.startswith("<") & bare.endswith(">"), bare)


def clean_name(name: Column | str) -> Column:
    """A name without outer white space and with one space between its parts; case is kept."""
    return F.trim(F.regexp_replace(_col(name), r"\s+", " "))
