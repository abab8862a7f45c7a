import random

import numpy as np
import pytest

from eventlake.llm import edit_fingerprints as ef
from tests.llm.conftest import words


def typos(text, n, seed=0):
    """The text with ``n`` characters inserted, removed or replaced."""
    r, out = random.Random(seed), list(text)
    for _ in range(n):
        i = r.randrange(len(out))
        out[i:i + 1] = r.choice([[], ["x"], [out[i], "q"]])
    return "".join(out)


def test_one_by_one_equals_side_by_side(monkeypatch):
    texts = [words(n, n) for n in (1, 3, 40, 41, 44, 300, 320, 9000)] * 2 + ["", "a", "é" * 5000]
    alone = ef.fingerprint(texts)
    monkeypatch.setattr(ef, "_SIDE_BY_SIDE", 1)
    assert ef.fingerprint(texts) == alone
    assert [ef.fingerprint([t])[0] for t in texts] == alone


def test_likeness_follows_edit_distance():
    texts = [words(300 + 40 * i, i) for i in range(12)]
    at = lambda n: np.mean([ef.likeness(*ef.fingerprint([t, typos(t, n, i)])) for i, t in enumerate(texts)])
    few, some, many = at(2), at(20), at(400)
    assert few > 0.9 and few > some > many
    assert np.mean([ef.likeness(*ef.fingerprint([a, b])) for a, b in zip(texts, texts[1:])]) < 0.25
    assert ef.likeness(*ef.fingerprint(["", ""])) == 1.0 and ef.likeness(*ef.fingerprint(["", texts[0]])) == 0.0


def test_likeness_across_levels():
    text = words(2000)
    levels = {int(p.split(":")[0]) for p in ef.fingerprint([text[:n] for n in range(7000, 9000, 50)])}
    assert len(levels) > 1
    for n in range(7000, 9000, 200):
        assert ef.likeness(*ef.fingerprint([text[:n], text[:n - 100]])) > 0.85


def test_similar_texts_are_grouped(make_docs, odd_rows):
    base = [words(150 + 30 * i, i) for i in range(10)]
    rows = [(i, t) for i, t in enumerate(base)] + [(20 + i, typos(t, 2, i)) for i, t in enumerate(base)]
    groups = {r.id: r.root for r in ef.similar_texts(make_docs(rows + odd_rows)).collect()}
    prints = [ef.fingerprint([t, typos(t, 2, i)]) for i, t in enumerate(base)]
    for a, b in prints:
        if ef.likeness(a, b) >= 0.8:
            assert groups.get(a, a) == groups.get(b, b)
    assert len({groups.get(a, a) for a, _ in prints}) == len(base)
    assert ef.similar_texts(make_docs([])).count() == 0


def test_odd_rows_keep_their_columns(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    got = ef.with_fingerprints(docs, {"fingerprint": "text"})
    assert got.columns == [*docs.columns, "fingerprint"]
    assert {r.fingerprint for r in got.collect() if not r.text} == {"0:"}
