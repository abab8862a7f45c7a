import random

import pytest

from eventlake.llm.languages import identify, train

LETTERS = {"aa": "aeiklmno", "bb": "uvwxyzrt"}


def prose(lang, n, seed):
    r = random.Random(seed)
    return " ".join("".join(r.choices(LETTERS[lang], k=r.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, prose("ab"[i % 2] * 2, 60, i), "ab"[i % 2] * 2) for i in range(60)] + [(99, None, "aa"), (98, "x", None)]
    return train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string, host int")


def test_evidence_is_weighed(spark, model):
    page = lambda i, lang, declared, n=60: (i, f"https://{lang}.example.{lang}/{i}", f'<html lang="{declared}"><p>{prose(lang, n, i)}</p>' if n
                                            else "<html><p></p>", 0)
    rows = [page(i, "ab"[i % 2] * 2, "ab"[i % 2] * 2) for i in range(80)]
    rows += [page(100, "aa", "bb"), page(101, "bb", "", 0), page(102, "aa", "", 0)]
    got = {r.page_id: r for r in identify(pages(spark, rows), model).collect()}
    assert all(got[i].lang == "ab"[i % 2] * 2 for i in range(80))
    assert got[100].lang == "aa" and got[100].declared == "bb"  # clear text outweighs a wrong declaration
    assert got[101].lang == "bb" and got[102].lang == "aa"  # without text, the host decides


def test_odd_pages(spark, model):
    rows = [(1, None, None, 0), (2, "", "", 0), (2, "", "", 0), (None, "no address", "<" * 50_000, 0), (3, "http://x", prose("aa", 20_000, 1), 0)]
    got = identify(pages(spark, rows), model).collect()
    assert len(got) == 5 and all(r.lang in model and 0 < r.probability <= 1 for r in got)
    assert identify(pages(spark, []), model).count() == 0
