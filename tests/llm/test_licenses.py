"""Licence notices: every place of a phrase, and quoted notices with small changes."""

import random

import pytest
from pyspark.sql import functions as F

from eventlake.llm import licenses
from tests.llm.conftest import words
from tests.llm.test_ranked_search import terms_of


def places(text):
    found, tokens = [], terms_of(text)
    for phrase, label in licenses.PHRASES.items():
        wanted = phrase.split(" ")
        found += [(label, i) for i in range(len(tokens)) if tokens[i:i + len(wanted)] == wanted]
    return sorted(found, key=lambda x: (x[1], x[0]))


def test_every_place_of_a_phrase(make_docs, odd_rows):
    r = random.Random(5)
    bits = ["under", "the", "MIT", "license", "apache", "version 2", "CC-BY", "by", "NC", "Under the MIT License.", "\n", words(9)]
    rows = [(i + 10, " ".join(r.choice(bits) for _ in range(r.randint(0, 60)))) for i in range(200)] + odd_rows
    got = sorted((str(x["doc_id"]), x["n_words"], sorted([(f["label"], f["start"]) for f in x["found"] if f["phrase"]], key=lambda x: (x[1], x[0])))
                 for x in licenses.find_notices(make_docs(rows)).collect())
    assert got == sorted((str(d), len(terms_of(t)), places(t)) for d, t, *_ in rows)


def changed(text):
    """The notice as authors change it: a comment sign on each line, one word added, one left out."""
    parts = text.split(" ")
    parts[3] += " hereby"
    del parts[2]
    return "# " + "\n# ".join(" ".join(parts[i:i + 9]) for i in range(0, len(parts), 9))


@pytest.mark.parametrize("change", [str, changed])
def test_quoted_notices(make_docs, change):
    long = [n for n in licenses.NOTICES if len(n.text) > 150]
    rows = [(i, words(80, i) + "\n" + change(n.text) + "\n" + words(700, i + 50)) for i, n in enumerate(long)]
    found = {r["doc_id"]: {f["label"] for f in r["found"]} for r in licenses.find_notices(make_docs(rows)).collect()}
    assert found == {i: {n.label} for i, n in enumerate(long)}


def test_licence_words_alone_are_no_notice(make_docs):
    vocabulary = sorted({w for n in licenses.NOTICES for w in terms_of(n.text)})
    r = random.Random(3)
    docs = make_docs([(i, " ".join(r.choice(vocabulary) for _ in range(400))) for i in range(50)])
    assert not [x for x in licenses.find_notices(docs).collect() if x["found"]]


def test_no_documents(make_docs):
    assert licenses.find_notices(make_docs([(1, "a")]).where(F.lit(False))).collect() == []
