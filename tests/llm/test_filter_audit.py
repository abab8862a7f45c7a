"""Filter outcomes against applying the filters one after the other."""

import itertools
import re
from collections import defaultdict

from pyspark.sql import functions as F

from eventlake.llm import filter_audit
from tests.llm.conftest import words


def fails(text, doc_id, first):
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(found) < 50, "B": 100 * len(set(found)) < 65 * len(found),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and first[text] is not None and first[text] < doc_id}


def brute_force(rows, labels):
    rows = [(d, t or "", s or "") for d, t, s in rows]
    first = defaultdict(lambda: None)
    for d, t, _ in rows:
        if d is not None and (first[t] is None or d < first[t]):
            first[t] = d
    marks = {k: {d for d, *v in labels if v[i] == 1} for i, k in enumerate(("good", "toxic"))}
    failed = [(d, s, fails(t, d, first)) for d, t, s in rows]
    out = {}
    for part in {s for _, s, _ in failed}:
        members = [(d, f) for d, s, f in failed if s == part]
        shapley = defaultdict(int)
        for order in itertools.permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                gone = [m for m in left if m[1][name]]
                left = [m for m in left if not m[1][name]]
                n_fail = sum(f[name] for _, f in members)
                out[part, "".join(order), step] = [
                    len(left), len(gone), n_fail - len(gone), sum(f[name] and sum(f.values()) == 1 for _, f in members),
                    sum(d in marks["good"] for d, _ in gone), sum(d in marks["toxic"] for d, _ in gone)]
                shapley[name] += len(gone)
        for (p, order, step), v in out.items():
            if p == part:
                v.append(shapley[order[step - 1]])
    return out


def test_same_outcomes_as_filtering_step_by_step(make_docs, spark, odd_rows, monkeypatch):
    monkeypatch.setattr(filter_audit, "SHARE", 4)  # several tasks per group of copies
    texts = [words(20 + 9 * (i % 12), i % 25) + ("$" if i % 7 == 0 else "") + (" ABC DEF GHI" * 3 if i % 5 == 0 else "") for i in range(90)]
    rows = [(1000 - i, t, "ab"[i % 2]) for i, t in enumerate(texts)] + odd_rows
    labels = [(1000 - i, i % 2, (i // 2) % 2) for i in range(0, 90, 3)] + [(999, None, None), (4, 1, 0), (4, 1, 1)]
    found = filter_audit.filter_interactions(make_docs(rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = {(r["part"], r["filter_order"], r["step"]): list(r)[3:] for r in found.collect()}
    assert got == brute_force(rows, labels)


def test_texts_with_equal_hashes_are_told_apart(make_docs, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *c: F.lit(7).cast("long"))
    docs = make_docs([(1, "a"), (2, "b"), (3, "b"), (4, "a"), (5, "c")])
    copies = {r["doc_id"] for r in filter_audit.failures(docs).collect() if r["failed"] & filter_audit.COPY}
    assert copies == {3, 4}


def test_no_documents(make_docs, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_interactions(make_docs([(1, "a")]).where(F.lit(False)), labels).collect() == []
