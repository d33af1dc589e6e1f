"""Search, word company, speaking turns and releases against plain Python, on small lines made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from parlex.operators import  turns
from parlex.operators.tokens import words
from parlex.plans import speech_queries
from parlex.sources import release

LINES = "file string, offset bigint, text string"


def plain_turns(lines):
    """One pass over each file's lines in order."""
    found = []
    files = defaultdict(dict)
    for file, offset, text in lines:
        files[file][offset] = text
    for file, rows in files.items():
        chapter = turn = None
        for offset, text in sorted(rows.items()):
            tag = re.sub("^﻿?[ \t]*|[ \t]+$", "", text)
            is_tag = tag.startswith("<") and tag.endswith(">")
            if is_tag and tag.startswith(("<SPEAKER ", "<CHAPTER ")):
                turn = None
                if number := re.search(r"^<CHAPTER .*?ID=([0-9]+)", tag):
                    chapter = int(number[1])
                if tag.startswith("<SPEAKER"):
                    name, lang = re.search(' NAME="([^"]*)"', tag), re.search(' LANGUAGE="([^"]*)"', tag)
                    turn = [file, offset, chapter, name and " ".join(name[1].split()), lang and lang[1].lower(), 0]
                    found.append(turn)
            elif turn and not is_tag:
                turn[5] += sum(bool(re.sub("[^A-Za-z0-9]", "", w)) for w in re.split("[ \t\n\r\f]", text))
    return sorted(map(tuple, found), key=repr)


@pytest.mark.parametrize("block", [1, 90, 1 << 20])
def test_turns_equal_one_pass_over_each_file(spark, block):
    draw = random.Random(3)
    kinds = [
        "some words -- here", "", "<P>", "more <b> text", ' <SPEAKER ID=1 LANGUAGE="DE" NAME=" Ana  Bo "> \t', "<SPEAKER ID=2>",
        '<SPEAKER ID=3 NAME="Éa">', "<CHAPTER ID=4>", "﻿<CHAPTER ID=12>", "<CHAPTER >", "<SPEAKER ID=5", "<SPEAKERS ID=5>",
    ]
    lines = []
    for file in ("a", "b", "c", "d"):
        offset = 0
        for _ in range(80):
            text = draw.choice(kinds[:4] if file == "d" else kinds + kinds[:4] * 3)
            lines.append((file, offset, text))
            offset += len(text.encode()) + 1
    found = turns.speaking_turns(spark.createDataFrame(lines + lines[::7], LINES).repartition(5), block)
    assert sorted(map(tuple, found.collect()), key=repr) == plain_turns(lines)


def data_folders(root):
    return set(os.listdir(f"{root}/data")) if os.path.isdir(f"{root}/data") else set()


def rows(df):
    return sorted(map(tuple, df.select("file", "offset", "text", "lang", "year").collect()), key=repr)


def test_publishing_again_changes_nothing_and_a_correction_only_its_part(spark, tmp_path):
    def file(lang, year):
        return f"file:/c/txt/{lang}/sitting-{year}-01-02-03.txt"

    lines = [(file(lang, year), i, f"line {i}") for lang in ("en", "de") for year in (2005, 2006) for i in range(5)]
    lines += [("file:/c/other.txt", 0, "kept � apart"), ("file:/c/other.txt", 9, ""), ("file:/c/txt/en/_draft.txt", 0, "hidden")]
    root = f"file:{tmp_path}/release"
    manifest = release.publish(spark.createDataFrame(lines + lines[:4], LINES), root)
    assert {(r.lang, r.year): (r.files, r.published, r.quarantined, r.words) for r in manifest.collect()} == {
        **{(lang, year): (1, 5, 0, 10) for lang in ("en", "de") for year in (2005, 2006)},
        (None, None): (1, 1, 1, 0),
    }
    good, bad = release.read_release(spark, root), release.read_release(spark, root, "quarantined")
    assert [r[:3] for r in rows(good)] == sorted((x for x in lines[:-3] + lines[-2:-1]), key=repr)
    assert rows(bad) == [(*lines[-3], None, None)]

    first = data_folders(tmp_path / "release")
    release.publish(spark.createDataFrame(lines[::-1], LINES), root)
    assert data_folders(tmp_path / "release") == first and rows(release.read_release(spark, root)) == rows(good)

    changed = [(f, o, "new words here" if (f, o) == (file("de", 2006), 3) else t) for f, o, t in lines if "2005" not in f or "/en/" in f]
    release.publish(spark.createDataFrame(changed, LINES), root)
    (second,) = data_folders(tmp_path / "release") - first
    written = spark.read.parquet(f"{root}/data/{second}").select("file").distinct().collect()
    assert [r.file for r in written] == [file("de", 2006)]
    expected = sorted((x for x in changed[:-3] + changed[-2:-1]), key=repr)
    assert [r[:3] for r in rows(release.read_release(spark, root))] == expected


def test_words_of_versions_add_up(spark, odd):
    changes = speech_queries.speech_revision_changes(spark, odd)
    assert changes.count() > 0
    assert changes.filter(F.col("words_after") != F.col("words_before") + F.col("added") - F.col("removed")).count() == 0
