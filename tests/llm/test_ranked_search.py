"""Ranked search against scoring every document for every query."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventlake.llm import ranked_search, terms
from tests.llm.conftest import edited, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return WORD.findall(folded)


def brute_force(docs, items, top):
    tf = [(d, Counter(terms_of(t))) for d, t in docs]
    n_docs, n_words = sum(1 for _, c in tf if c), sum(sum(c.values()) for _, c in tf)
    df = Counter(t for _, c in tf for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
    found = []
    for item, text in items:
        scored = []
        for d, c in tf:
            m = 50 + 50 * sum(c.values()) * n_docs // n_words
            s = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms_of(text)) if t in c)
            if s > 0 and d is not None:
                scored.append((-s, d))
        found += [(item, i + 1, d, -s) for i, (s, d) in enumerate(sorted(scored)[:top])]
    return sorted(found, key=str)


def test_terms_are_those_of_the_pattern():
    texts = ["Ab9-c É_é\x7fz", None, "", "x" * 50, "ａ🙂b c D"]
    hashes, rows = terms.hashed_terms(pa.array(texts))
    expected = [(r, t) for r, text in enumerate(texts) for t in terms_of(text)]
    assert rows.tolist() == [r for r, _ in expected]
    one = {t: int(terms.hashed_terms(pa.array([t]))[0][0]) for _, t in expected}
    assert hashes.tolist() == [one[t] for _, t in expected] and len(set(one.values())) == len(one)


def test_long_texts_are_hashed_in_windows(monkeypatch):
    texts = [words(500, 3), "y" * 700 + " z", words(90, 4)]
    whole = terms.hashed_terms(pa.array(texts))
    monkeypatch.setattr(terms, "WINDOW", 64)
    for a, b in zip(whole, terms.hashed_terms(pa.array(texts))):
        assert np.array_equal(a, b)


@pytest.mark.parametrize("top", [3, 50])
def test_same_ranks_as_scoring_everything(make_docs, spark, odd_rows, top):
    texts = [words(5 + 13 * (i % 40), i % 130) for i in range(300)]  # many equal texts, so many ties
    rows = [(100 + i, t) for i, t in enumerate(texts)] + odd_rows
    items = [(1, texts[7]), (2, edited(texts[39], 4)), (3, ""), (4, None), (5, "unheard of"), (None, "one THE é")]
    found = ranked_search.rank_documents(make_docs(rows), spark.createDataFrame(items, "item_id long, text string"), top)
    got = sorted(((r["item_id"], r["rank"], r["doc_id"], r["score"]) for r in found.collect()), key=str)
    assert got == brute_force([r[:2] for r in rows], items, top)


def test_queries_in_several_readings(make_docs, spark, monkeypatch):
    rows = [(i, words(30, i)) for i in range(40)]
    items = spark.createDataFrame([(i, words(8, i)) for i in range(7)], "item_id int, text string")
    whole = ranked_search.rank_documents(make_docs(rows), items, 5).collect()
    monkeypatch.setattr(ranked_search, "QUERIES", 3)
    assert sorted(ranked_search.rank_documents(make_docs(rows), items, 5).collect()) == sorted(whole)


def test_empty_tables(make_docs, spark):
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    docs = make_docs([(1, "one two")])
    assert ranked_search.rank_documents(docs.where(F.lit(False)), items).collect() == []
    assert ranked_search.rank_documents(docs, items.where(F.lit(False))).collect() == []
