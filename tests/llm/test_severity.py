import random

import numpy as np

from eventlake.llm.severity import features, fit, severity, train
from tests.llm.conftest import words

# Made-up insults stand for the signs of each grade.
SIGNS = ["", "grumpel", "snotwick", "vileborn"]


def text(i):
    r = random.Random(i)
    parts = words(80, i).split(" ")
    for _ in range(4 if i % 4 else 0):
        parts.insert(r.randrange(len(parts)), SIGNS[i % 4])
    return " ".join(parts)


def test_held_out_grades(spark, make_docs, odd_rows):
    model = train(spark.createDataFrame([(text(i), i % 4) for i in range(800)], "text string, grade int"))
    assert np.all(np.diff(model.thresholds) > 0)
    got = {r.doc_id: r for r in severity(make_docs([(i, text(i)) for i in range(1000, 1200)]), model).collect()}
    assert np.mean([r.toxic == (i % 4 > 0) for i, r in got.items()]) > 0.97
    assert np.mean([r.grade == i % 4 for i, r in got.items()]) > 0.9
    means = [np.mean([r.severity for i, r in got.items() if i % 4 == g]) for g in range(4)]
    assert means == sorted(means)
    odd = severity(make_docs(odd_rows), model).collect()
    assert len(odd) == len(odd_rows) and not any(r.toxic for r in odd)
    assert severity(make_docs([]), model).count() == 0


def test_no_labels_give_a_model():
    model = fit([], np.zeros(0, np.int64))
    assert model.above(model.score([features("any text")])).shape == (1, 1)
