"""Small document tables, with the odd rows that every text operator must take."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, id string, row int, place string"


def words(n: int, seed: int = 0) -> str:
    """Invented prose, made up for the tests: ``n`` words in sentences, a line break after some."""
    r = random.Random(seed)
    out = []
    for i in range(n):
        word = "".join(r.choice(["ba", "ne", "the", "ri", "so", "lum", "ké", "or"]) for _ in range(r.randint(1, 4)))
        out.append(word + (".\n" if i % 23 == 22 else " "))
    return "".join(out).strip()


def edited(text: str, every: int, seed: int = 1) -> str:
    """The text with one word in ``every`` replaced."""
    r = random.Random(seed)
    parts = text.split(" ")
    for i in range(r.randrange(every), len(parts), every):
        parts[i] = f"other{r.randrange(10**6)}"
    return " ".join(parts)


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) or (doc_id, text, source), with further columns whose names could clash."""

    def make(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", 0, "s", "i", 7, None) for r in rows]
        return spark.createDataFrame(full, SCHEMA).repartition(3)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty, blank and very long texts, a null id and repeated rows."""
    long_text = words(30_000, 99)
    return [(1, None, "a"), (2, "", None), (3, " \t\n ", "a"), (4, long_text, "b"), (4, long_text, "b"),
            (None, "no id here", "a"), (5, "one", "a"), (6, "one", "b"), (7, "x" * 20_000, None), (8, "é\r\n😀\n\n", "c")]


@pytest.fixture(scope="session")
def tokenizer_file():
    def read(name: str) -> bytes:
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
            return f.read()

    return read
