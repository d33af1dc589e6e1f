"""Language models, misspellings and bursts against plain Python, on small inputs made up for the tests."""

from __future__ import annotations

import math
import random
from itertools import groupby, product

import numpy as np
import pytest

from parlex.operators import bursts, spelling


def edits(word):
    letters = "abcdef"
    for i in range(len(word) + 1):
        yield from (word[:i] + c + word[i:] for c in letters)
        if i < len(word):
            yield word[:i] + word[i + 1 :]
            yield from (word[:i] + c + word[i + 1 :] for c in letters)
        if i + 1 < len(word):
            yield word[:i] + word[i + 1] + word[i] + word[i + 2 :]


def test_corrections_equal_a_search_of_all_edits(spark):
    draw = random.Random(4)
    words = {"".join(draw.choices("abcdef", k=draw.randint(3, 5))) for _ in range(400)}
    counts = {w: draw.choice([1, 2, 3, 4, 9, 10, 20, 30]) for w in words}
    expected = {}
    for w, n in counts.items():
        near = [c for c in set(edits(w)) - {w} if counts.get(c, 0) >= 10 * n]
        if n < 4 and near:
            best = min(near, key=lambda c: (-counts[c], c))
            expected[w] = (n, best, counts[best])
    table = spark.createDataFrame([("x", w, n) for w, n in counts.items()] + [("y", "abcd", 1)], "lang string, word string, n long")
    found = spelling.corrections(table, "lang").collect()
    assert {r.word: (r.n, r.correction, r.correction_n) for r in found} == expected and len(expected) > 50


def phrases_by_hand(lines, min_files):
    held = {}
    for file, words in lines:
        for i, j in ((i, j) for i in range(len(words)) for j in range(i + 2, len(words) + 1)):
            held.setdefault(tuple(words[i:j]), []).append(file)
    held = {p: files for p, files in held.items() if len(set(files)) >= min_files}
    parts = {q for p in held for q in (p[1:], p[:-1])}
    return {(" ".join(p), len(p), len(set(files)), len(files)) for p, files in held.items() if p not in parts}


def cost(course, uses, words):
    p = sum(uses) / sum(words)
    total = 0.0
    for i, state in enumerate(course):
        share = p * (1 + state)
        total += -uses[i] * math.log(share) - (words[i] - uses[i]) * math.log(1 - share)
        total += math.log(len(uses)) if state and (i == 0 or not course[i - 1]) else 0
    return total


def test_bursts_equal_a_search_of_all_courses(spark):
    draw = random.Random(5)
    words = [draw.randint(50, 90) for _ in range(7)]
    rows = [[draw.choice([0, 0, 1, 2, 9, 15]) for _ in words] for _ in range(60)] + [[0, 0, 8, 8, 8, 0, 0], [1] * 7]
    found = bursts.cheapest_course(np.array(rows), np.array([words] * len(rows)))
    for uses, course in zip(rows, found):
        if any(uses):
            best = min(product((0, 1), repeat=7), key=lambda c: (round(cost(c, uses, words), 9), sum(c)))
            assert tuple(course) == best
    counts = [("x", f"w{i}", m, n) for i, uses in enumerate(rows) for m, n in enumerate(uses) if n]
    totals = [sum(uses[m] for uses in rows) for m in range(7)]
    expected = set()
    for i, course in enumerate(bursts.cheapest_course(np.array(rows), np.array([totals] * len(rows)))):
        for on, run in groupby(range(7), key=lambda m: course[m]):
            if on:
                months = list(run)
                expected.add(("x", f"w{i}", months[0], months[-1], sum(rows[i][m] for m in months)))
    table = spark.createDataFrame([*counts, ("y", "alone", 3, 5)], "lang string, word string, month int, n long")
    assert {tuple(r) for r in bursts.bursts(table, "lang", "month").collect()} == expected and expected
