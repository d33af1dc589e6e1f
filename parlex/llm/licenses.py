"""Licence texts and notices in documents, found by the digest of their canonical form."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that licence guidelines treat as equal: as found, and as kept.
EQUIVALENT_SPELLINGS = {
    "licence": "license",
    "sublicence": "sublicense",
    "noncommercial": "non commercial",
    "copyright owner": "copyright holder",
    "https": "http",
    "v2 0": "version 2 0",
    "analogue": "analog",
    "favour": "favor",
    "organisation": "organization",
    "per cent": "percent",
    "whilst": "while",
    "wilful": "willful",
    "gnu org philosophy why not lgpl": "gnu org licenses why not lgpl",
}

#: What equal licences may differ in at the start of a line, in lower case: lines that name a
#: copyright holder or have the place for one, and the numbers and letters of lists.
HOLDERS_AND_NUMBERS = (
    r"(?m)^[^\w\n]*(?:copyright|\(c\)|©)[^\n]*\d{4}[^\n]*$"
    r"|^[^\w\n]*(?:program>[ \t]+)?copyright[ \t]*(?:\(c\)|[©<\[{])[^\n]*$"
    r"|(?:\A|(?<=\n\n))[^\w\n]*copyright [^\n]*$"
    r"|^[^\w\n]*all rights reserved[^\w\n]*$"
    r"|^[^\w\n]*(?:51 franklin st|59 temple place|675 mass ave)[^\n]*$"
    r"|^[^\w\n]*(?:\d{1,2}|[a-z])[.)][ \t]"
)

#: Phrases between which a licence names its holders, in canonical form.
HOLDER_NAMES = r"\b(neither the names? of|is provided by|in no event shall|as is and) .{1,200}? (nor the names of|as is and|be liable|disclaims all)\b"

#: Names under which a licence without a fixed title is headed.
NAMES = {
    "MIT": ["MIT", "Expat", "MIT Expat"],
    "ISC": ["ISC"],
    "0BSD": ["0BSD", "Zero-Clause BSD", "BSD Zero Clause", "BSD 0-Clause"],
    "BSD-2-Clause": ["BSD", "BSD 2-Clause", "2-Clause BSD", "Simplified BSD", "FreeBSD", 'BSD 2-Clause "Simplified"'],
    "BSD-3-Clause": ["BSD", "BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD", "Revised BSD", 'BSD 3-Clause "New" or "Revised"'],
    "Zlib": ["zlib", "zlib/libpng"],
    "Unlicense": ["Unlicense"],
}
TITLES = ["{0}", "The {0}", "{0} License", "The {0} License", "{0} License ({0})", "The {0} License ({0})", "License ({0})"]

END_OF_TERMS = "END OF TERMS AND CONDITIONS"

#: The usual notices that name a licence: SPDX identifier and text.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0-only", "SPDX-License-Identifier: GPL-2.0-only"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "SPDX-License-Identifier: CC0-1.0"),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
]


#: Notices and whole licences; a file of ``license_texts`` is named after its SPDX identifier.
KNOWN_TEXTS = NOTICES + [
    (file.name.removesuffix(".txt"), file.read_text("utf-8"))
    for file in sorted(files("parlex.llm").joinpath("license_texts").iterdir(), key=lambda file: file.name)
]


def with_optional_parts(license_id: str, text: str) -> list[str]:
    """A licence under each of its usual titles and without one, and with or without what follows its terms."""
    if "\n" not in text.strip():
        return [text]
    titles = ["", "License"] + [title.format(name) for name in NAMES.get(license_id, []) for title in TITLES]
    terms, end, _ = text.partition(END_OF_TERMS)
    bodies = [text, terms, terms + end] if end else [text]
    return [f"{title}\n\n{body}" for title in (titles if license_id in NAMES else [""]) for body in bodies]


def canonical(text: Column) -> Column:
    """Lower case, with one space for each run of punctuation and white space; line ends stay.

    Lines that name a copyright holder and the numbers of lists are left out.
    """
    return F.regexp_replace(F.regexp_replace(F.lower(text), HOLDERS_AND_NUMBERS, ""), r"[^\p{L}\p{N}\n]+", " ")


def one_line(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def digest(unit: Column) -> Column:
    """The digest of a canonical text on one line, equal for equal spellings and other holders."""
    for found, kept in EQUIVALENT_SPELLINGS.items():
        unit = F.replace(unit, F.lit(found), F.lit(kept))
    return F.sha2(F.regexp_replace(unit, HOLDER_NAMES, "$1 $2"), 256)


def known_digests(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """``(digest, license_id)`` for licence texts given as pairs of identifier and text."""
    forms = [(name, form) for name, text in texts or KNOWN_TEXTS for form in with_optional_parts(name, text)]
    rows = spark.createDataFrame(forms, "license_id string, text string")
    return rows.select(digest(one_line(canonical(F.col("text")))).alias("digest"), "license_id").distinct()


def license_matches(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``(doc_id, license_id, is_whole_text, n_lines)``: the licences of each document that has any.

    A document's whole text and each of its lines are brought to canonical form,
    hashed, and joined to the digests of the known texts, so wording beyond the
    canonical differences never matches. ``is_whole_text`` tells that the
    document is the licence itself; ``n_lines`` counts lines that are a known
    notice. Licences that are not among the known texts are not found. Null and empty texts match nothing; repeated rows of one document
    are counted together.
    """
    known = known_digests(docs.sparkSession) if known is None else known
    form = docs.select("doc_id", canonical(F.col("text")).alias("form"))
    units = form.select(
        "doc_id",
        F.posexplode(F.concat(F.array(one_line(F.col("form"))), F.transform(F.split("form", "\n"), lambda line: F.trim(line)))).alias("line", "unit"),
    ).filter("unit <> ''")
    found = units.select("doc_id", "line", digest(F.col("unit")).alias("digest")).join(known, "digest")
    return found.groupBy("doc_id", "license_id").agg(
        F.max(F.col("line") == 0).alias("is_whole_text"), F.count_if(F.col("line") > 0).alias("n_lines")
    )
