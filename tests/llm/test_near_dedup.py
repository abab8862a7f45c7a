from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from eventlake.llm import near_dedup as nd
from eventlake.llm.links import connected, similar_groups
from tests.llm.conftest import edited, words


def plain_similarity(a, b):
    """Probability Jaccard of five-word shingles, by its definition."""
    def counts(text):
        w, out = text.split(), defaultdict(int)
        for i in range(max(1, len(w) - 4)):
            out[tuple(w[i:i + 5])] += 1
        return out
    x, y = counts(a), counts(b)
    every = set(x) | set(y)
    return sum(1 / sum(max(x[j] / x[i], y[j] / y[i]) for j in every) for i in set(x) & set(y))


def test_exact_similarity_and_its_estimate():
    base = words(200)
    others = [edited(base, n) for n in (10, 25, 60, 150)] + [base + " " + base, "one two", base]
    for other in others:
        exact = plain_similarity(base, other)
        assert nd.probability_jaccard(base, other) == pytest.approx(exact)
        found = nd.signatures(*nd.weighted(*nd.shingles(pa.array([base, other]))), 2, 2048)
        assert np.mean(found[0] == found[1]) == pytest.approx(exact, abs=0.05)


def test_groups_equal_brute_force(make_docs, odd_rows):
    rows = [(100 * g + i, edited(words(120 + 10 * g, g), 60 + 20 * i, i) if i else words(120 + 10 * g, g))
            for g in range(1, 12) for i in range(g)]
    texts = dict(rows)
    roots = {d: d for d in texts}

    def root(d):
        return d if roots[d] == d else root(roots[d])

    ids = sorted(texts)
    for a in ids:
        for b in ids:
            if a < b and a // 100 == b // 100 and plain_similarity(texts[a], texts[b]) >= 0.8:
                low, high = sorted((root(a), root(b)))
                roots[high] = low
    odd = [r for r in odd_rows if r[0] is not None]
    got = {r.doc_id: r.class_id for r in nd.near_duplicates(make_docs(rows + odd)).collect()}
    assert {d: got[d] for d in ids} == {d: root(d) for d in ids}
    assert {d: got[d] for d in range(1, 9)} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7, 8: 8}


def test_one_of_each_group_stays(make_docs, odd_rows):
    docs = make_docs(odd_rows + [(9, odd_rows[3][1] + " end", "z")])
    kept = nd.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([1, 3, 4, None, 5, 7, 8], key=str)
    assert nd.keep_one_of_each(make_docs([])).count() == 0


def test_long_chains_form_one_group(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    got = {r.id: r.root for r in connected(links).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, 101: 100}


def test_unlike_members_of_a_bucket_all_meet(spark):
    """Forty items in one bucket, alike only if they share a remainder: everyone finds its group."""
    items = spark.createDataFrame([(i, list(range(8))) for i in range(40)], "id long, keys array<long>")
    got = {r.id: r.root for r in similar_groups(items, lambda pairs: pairs.where("a % 5 = b % 5")).collect()}
    assert got == {i: i % 5 for i in range(5, 40)}


def test_unlike_members_meet_in_their_only_bucket(spark):
    items = spark.createDataFrame([(i, [i // 20]) for i in range(40)], "id long, keys array<long>")
    got = {r.id: r.root for r in similar_groups(items, lambda pairs: pairs.where("a % 5 = b % 5")).collect()}
    assert got == {i: i // 20 * 20 + i % 5 for i in range(40) if i % 20 >= 5}


def test_chains_in_crowded_buckets_equal_brute_force(spark):
    """Items resemble their neighbours on a line only, so most of a group is unlike the smallest of a bucket."""
    place, keys = (lambda i: i * 7 % 30), {i: [i % 3, 3 + i % 2] for i in range(30)}
    roots = {i: i for i in keys}
    for a in keys:
        for b in keys:
            if set(keys[a]) & set(keys[b]) and abs(place(a) - place(b)) <= 2:
                low, high = sorted((roots[a], roots[b]))
                roots = {i: low if r == high else r for i, r in roots.items()}
    items = spark.createDataFrame(list(keys.items()), "id long, keys array<long>")
    got = {r.id: r.root for r in similar_groups(items, lambda pairs: pairs.where("abs(a * 7 % 30 - b * 7 % 30) <= 2")).collect()}
    assert got == {i: r for i, r in roots.items() if i != r}


def test_crowded_buckets_keep_their_links(make_docs):
    """A hundred and fifty edits of one text, about 0.7 alike, and a near copy of every second one."""
    base = words(300, 5)
    rows = [(i, edited(base, 30, i)) for i in range(150)]
    rows += [(1000 + i, edited(rows[i][1], 90, i)) for i in range(0, 150, 2)]
    whole = {r.doc_id: r.class_id for r in nd.near_duplicates(make_docs(rows), every_pair=True).collect()}
    found = {r.doc_id: r.class_id for r in nd.near_duplicates(make_docs(rows)).collect()}
    pairs = [(d, d - 1000) for d in whole if d >= 1000 and plain_similarity(dict(rows)[d], dict(rows)[d - 1000]) >= 0.8]
    assert len(pairs) > 50 and len(set(whole.values())) > 100
    for groups, least in ((whole, 0.99), (found, 0.95)):
        assert sum(groups[a] == groups[b] for a, b in pairs) >= least * len(pairs)
    # No group of the narrower buckets joins what comparing every pair leaves apart.
    assert all(whole[d] == whole[c] for d, c in found.items())


def test_quick_test_equals_exact_similarity():
    texts = [words(60 + 7 * i, i % 3) for i in range(12)] + ["one", "", "one two"]
    parts = nd.split_weighted(pa.array(texts))
    for i, a in enumerate(texts):
        for j, b in enumerate(texts):
            if a and b:
                exact = nd.probability_jaccard(a, b)
                for threshold in (0.2, 0.8):
                    if abs(exact - threshold) > 1e-9:
                        assert nd.at_least(parts[i], parts[j], threshold) == (exact >= threshold)
