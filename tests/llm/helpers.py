"""Plain restatements of what the corpus operators compute, for small tables."""

from __future__ import annotations

import re
import string

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
COPY = "the quick brown fox jumps over a lazy dog and then the old grey cat sleeps in the warm sun near our red barn"
#: Made-up texts: null, empty, blank, short, equal, nearly equal, repetitive and long ones.
TEXTS = [
    None, "", " \t\n", "one", "One two", "one two", COPY, COPY, COPY.replace("red", "green"), COPY.upper(),
    "a b c d e f g h " * 12, "x" * 130, "abcde" * 40, "Grüße an alle é É\n" * 9, COPY + " " + "tail " * 40,
    " ".join(f"w{i}" for i in range(3000)), " ".join(f"w{i}" for i in range(40, 3000)), "| # | $ % & * < >\n\n| #",
]


def words(text: str | None, lower: bool = True) -> list[str]:
    text = text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text.translate(LOWER) if lower else text)


def corpus(spark, texts=None):
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, "x", -1) for i, t in enumerate(TEXTS if texts is None else texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, node string, n long")
