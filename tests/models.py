"""Loop-based reference models of the text rules, written independently of the Spark code."""

from __future__ import annotations

import re

DELIMS = re.compile(r"[ \t\n\r\f]+")


def model_tokens(text: str) -> list[str]:
    return [t for t in DELIMS.split(text) if t]


def model_words(text: str) -> list[str]:
    out = []
    for tok in model_tokens(text):
        word = "".join(ch for ch in tok if ch.isascii() and ch.isalnum()).lower()
        if word:
            out.append(word)
    return out


def model_following(text: str, keyword: str, window: int) -> list[tuple[int, int, str]]:
    """(window_start, k, word) for every emitted word; positions count a segment's words."""
    kept = "".join(ch for ch in text if (ch.isascii() and ch.isalnum()) or ch in " \n\r").lower()
    out = []
    for segment in re.split(r"[\n\r]", kept):
        toks = [t for t in segment.split(" ") if t]
        i = 0
        while i < len(toks):
            if toks[i] == keyword:
                j = i + 1
                while j < len(toks) and j - i <= window:
                    out.append((i + 1, j - i, toks[j]))
                    j += 1
                i = j
            else:
                i += 1
    return out
