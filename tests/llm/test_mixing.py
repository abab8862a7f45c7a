from collections import defaultdict

import pytest

from eventlake.llm import mixing
from tests.llm.conftest import words


def brute_targets(sizes, weights, budget, cap):
    """Clamp and redistribute, source by source."""
    clamped = {}
    while True:
        free = [s for s in sizes if s not in clamped]
        left = budget - sum(clamped.values())
        total = sum(weights[s] for s in free)
        over = [s for s in free if left * weights[s] / total > cap * sizes[s]]
        if not over:
            return clamped | {s: left * weights[s] / total for s in free}
        clamped |= {s: cap * sizes[s] for s in over}


def test_targets_equal_plain_water_filling(spark):
    sizes = {f"s{i}": (i * i * 37) % 900 + 1 for i in range(12)}
    weights = {s: (5.0, 2.0, 1.0)[i % 3] for i, s in enumerate(sizes)}
    budget = 1.5 * sum(sizes.values())
    sources = spark.createDataFrame([(s, n, weights[s]) for s, n in sizes.items()], "source string, size long, weight double")
    got = {r.source: r.target for r in mixing.water_fill(sources, budget, 2.0).collect()}
    assert got == pytest.approx(brute_targets(sizes, weights, budget, 2.0))
    assert sum(got.values()) == pytest.approx(budget)


def test_mix_meets_targets_with_whole_documents(make_docs):
    rows = [(i, words(20 + i % 30, i), ["a", "b", "c", None][(i * i) % 4 if i % 3 else 0]) for i in range(1200)]
    docs = make_docs(rows)
    taken = mixing.mix_documents(docs, mixing.ranked_weights(docs))
    assert taken.columns == docs.columns
    again = mixing.mix_documents(docs, mixing.ranked_weights(docs))
    first = sorted((r.doc_id, r.source or "") for r in taken.collect())
    assert first == sorted((r.doc_id, r.source or "") for r in again.collect())
    size, source = {r[0]: len(r[1].split()) for r in rows}, {r[0]: r[2] for r in rows}
    sizes, got, copies = defaultdict(int), defaultdict(int), defaultdict(int)
    for i, s in source.items():
        sizes[s] += size[i]
    for i, _ in first:
        got[source[i]] += size[i]
        copies[i] += 1
    assert max(copies.values()) <= 2
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = brute_targets(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 1.5 * sum(sizes.values()), 2)
    for s, target in targets.items():
        assert got[s] == pytest.approx(target, abs=50)


def test_odd_rows_and_empty_table(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    taken = mixing.mix_documents(docs, mixing.ranked_weights(docs))
    assert 0 < taken.count() <= 2 * len(odd_rows)
    empty = make_docs([])
    assert mixing.mix_documents(empty, mixing.ranked_weights(empty)).count() == 0
