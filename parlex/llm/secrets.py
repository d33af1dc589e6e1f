"""Secrets in texts: known forms, and long tokens that pass tests of randomness.

Passwords and tokens that follow a telling name, access keys and long hexadecimal
strings are found by their form. Other long tokens are judged by a battery of
tests of the characters they use, given the encoding they seem to be in: a
chi-squared test that all characters are equally frequent, a runs test between the
lower and the upper half of the alphabet, and a test of the correlation between
neighbours. Words and identifiers fail at least one of them.

How small a p-value may be before a token is dismissed follows from the corpus:
p-values of random tokens are spread evenly, those of ordinary ones lie near zero.
For each class of length the number of random tokens is estimated from the upper
half of the p-values, and the lowest bound is taken at which ordinary tokens make
up at most the given share of what is reported.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlex.llm.common import saved

#: Kind, pattern, the group whose length counts, and the least length of a secret of this kind.
FORMS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)
#: Runs shorter than this cannot be a secret; searching only for long ones is faster and finds the same.
LONG_RUNS = {"access": r"AKIA[A-Z0-9]{16,}", "hex": r"(?<![0-9a-f])[0-9a-f]{24,}"}
LONG_TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"

#: Encodings in the order in which they are tried: what a token looks like, and the alphabet.
ENCODINGS = (
    (r"^[0-9]+$", "0123456789"),
    (r"^[0-9a-f]+$", "0123456789abcdef"),
    (r"^[0-9A-F]+$", "0123456789ABCDEF"),
    (r"^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    (r"^[A-Za-z]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    (r"^[A-Za-z0-9]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"),
    (r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_"),
)
#: A token of letters in one case is a word, whatever its letters.
WORD_LIKE = r"^[A-Za-z]?[a-z]+$|^[A-Z]+$"
FALSE_SHARE = 0.01
STEPS = 200


def matches(text: Column, rank: int, kind: str, pattern: str, group: int = 0, least: int = 0) -> Column:
    """The matches of a pattern as ``(start, rank, kind, end, found)``, positions in characters.

    A text is the parts between matches and the matches in turn, so their lengths give the positions.
    """
    found, parts = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    sized = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    pieces = F.arrays_zip(parts.alias("before"), found.alias("found"), sized.alias("sized"))
    span = "struct<start:int,rank:int,kind:string,end:int,found:string>"
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["before"])
        end = start + F.length(piece["found"])
        here = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"), piece["found"].alias("found")
        ).cast(span)
        good = F.length(piece["sized"]) >= least
        return F.struct(
            F.coalesce(end, start).alias("at"), F.when(good, F.array_append(state["spans"], here)).otherwise(state["spans"]).alias("spans")
        )

    spans = F.aggregate(pieces, empty, step, lambda state: state["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(f"array<{span}>"))


def upper_tail(z: Column) -> Column:
    """The share of a normal distribution above ``z``, to about four decimals."""
    return 1 / (1 + F.exp(F.least(F.lit(700.0), 0.07056 * z * z * z + 1.5976 * z)))


def battery(token: Column, alphabet: str) -> Column:
    """The p-value of a token's randomness over an alphabet: the least of three tests, corrected for their number."""
    size, n = len(alphabet), F.length(token)
    letters = F.array(*map(F.lit, alphabet))
    squares = F.aggregate(letters, F.lit(0.0), lambda total, c: total + F.pow(n - F.length(F.replace(token, c, F.lit(""))), F.lit(2)))
    chi2, free = squares * size / n - n, size - 1
    uniform = upper_tail((F.pow(F.greatest(chi2, F.lit(0.0)) / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / (2 / (9 * free)) ** 0.5)
    values = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(alphabet), c) - (size + 1) / 2)
    pairs = F.zip_with(F.slice(values, 1, n - 1), F.slice(values, 2, n - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    turns = F.aggregate(pairs, F.lit(0.0), lambda total, p: total + F.when((p.a > 0) != (p.b > 0), 1.0).otherwise(0.0))
    runs = 2 * upper_tail(F.abs(turns - (n - 1) / 2) / F.sqrt((n - 1) / 4))
    products = F.aggregate(pairs, F.lit(0.0), lambda total, p: total + p.a * p.b)
    serial = 2 * upper_tail(F.abs(products / ((size * size - 1) / 12)) / F.sqrt(n - 1))
    return 1 - F.pow(1 - F.least(F.lit(1.0), uniform, runs, serial), F.lit(3))


def randomness(token: Column) -> Column:
    """The battery's p-value for the first encoding that a token fits; 0 for words."""
    value = F.when(token.rlike(WORD_LIKE), F.lit(0.0))
    for form, alphabet in ENCODINGS:
        value = value.when(token.rlike(form), battery(token, alphabet))
    return value


def length_class(token: Column) -> Column:
    """Tokens of similar length: 20 to 23 characters, 24 to 31, 32 to 47, 48 to 95, and longer ones."""
    n = F.length(token)
    return F.when(n < 24, 0).when(n < 32, 1).when(n < 48, 2).when(n < 96, 3).otherwise(4)


def bounds(tokens: DataFrame, false_share: float) -> DataFrame:
    """``(length_class, bound)``: the lowest p-value to report in each class of ``tokens(length_class, p)``.

    The number of random tokens is taken one standard error high, so that chance does not
    dismiss them all. The p-values are counted in steps first, so the lists have a fixed size.
    """
    steps = tokens.groupBy("length_class", F.floor(F.col("p") * STEPS).alias("step")).agg(F.count("*").alias("n"))
    by_class = steps.groupBy("length_class").agg(F.collect_list(F.struct("step", "n")).alias("steps"))

    def above(step: Column) -> Column:
        return F.aggregate("steps", F.lit(0.0), lambda total, s: total + F.when(s.step >= step, s.n).otherwise(0))

    upper = above(F.lit(STEPS // 2))
    random = 2 * (upper + F.sqrt(upper))
    fits = F.filter(
        F.sequence(F.lit(1), F.lit(STEPS // 2)),
        lambda step: 1 - random * (1 - step / STEPS) / F.greatest(above(step), F.lit(1.0)) <= false_share,
    )
    return by_class.select("length_class", (F.array_min(fits) / STEPS).alias("bound")).filter("bound is not null")


def located(docs: DataFrame, keep: str, false_share: float = FALSE_SHARE) -> DataFrame:
    """``(keep, base, added)`` for every row of ``docs``, where ``keep`` is one of its columns beside ``text``.

    Both are lists of spans in order of their start. A span is ``(start, rank, kind, end)``,
    in characters, the end exclusive. ``base`` has the known forms, each kind searched from left
    to right without overlaps. ``added`` has tokens of 20 characters and more that look random,
    of the kind ``random``, where no known form lies. Null and empty texts have none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    forms = [
        matches(text, rank, kind, LONG_RUNS.get(kind, pattern), group, least)
        for rank, (kind, pattern, group, least) in enumerate(FORMS)
    ]
    found = docs.select(keep, F.array_sort(F.concat(*forms)).alias("base"), matches(text, len(FORMS), "random", LONG_TOKEN).alias("long"))

    def free(token: Column) -> Column:
        return ~F.exists("base", lambda known: (known.start < token.end) & (token.start < known.end))

    def judged(token: Column) -> Column:
        return F.struct(token.alias("span"), randomness(token.found).alias("p"), length_class(token.found).alias("length_class"))

    found = saved(found.select(keep, "base", F.transform(F.filter("long", free), judged).alias("long")), "spans")
    # One bound for each class of length: five rows at most reach the driver.
    tokens = found.select(F.explode("long").alias("t")).select("t.span.found", "t.length_class", "t.p").distinct()
    limits = bounds(tokens, false_share).collect()
    random = F.filter("long", lambda t: reduce(or_, ((t.length_class == k) & (t.p >= bound) for k, bound in limits), F.lit(False)))
    return found.select(keep, without_texts(F.col("base")).alias("base"), without_texts(F.transform(random, lambda t: t.span)).alias("added"))


def secrets(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """``(doc_id, base, added)`` for every row of ``docs``: its spans of known forms and of random tokens."""
    return located(docs, "doc_id", false_share)


def without_texts(spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(s.start.alias("start"), s["rank"].alias("rank"), s.kind.alias("kind"), s.end.alias("end")))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def redacted(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with ``mark`` in place of each secret, and ``n_chars``, where there is one, to match.

    Each row is redacted at the spans of its own text, whether or not it has a doc_id or
    shares it with other rows. Texts without secrets stay as they are, null included.
    """
    # Rows travel whole beside their spans, so none has to be looked up again and no text is shuffled.
    found = located(docs.select("text", F.struct("*").alias("row")), "row")
    found = found.select("row", F.array_sort(F.concat("base", "added")).alias("spans"))
    text = F.col("row")["text"]
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, F.greatest(F.lit(0), span.start - state["at"]))
        covered = span.start < state["at"]
        return F.struct(
            F.greatest(state["at"], span.end).alias("at"),
            F.when(covered, state["out"]).otherwise(F.concat(state["out"], between, F.lit(mark))).alias("out"),
        )

    rest = F.aggregate("spans", start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    rows = found.select("row", F.when(F.size("spans") > 0, rest).alias("changed"))
    columns = {c: F.col("row")[c] for c in docs.columns}
    columns["text"] = F.coalesce("changed", text)
    if "n_chars" in columns:
        size = F.length("changed").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("changed").isNull(), columns["n_chars"]).otherwise(size)
    return rows.select(*(value.alias(c) for c, value in columns.items()))
