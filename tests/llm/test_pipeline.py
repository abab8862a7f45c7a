import corpus_pipeline
from tests.llm.conftest import edited, words


def test_stages_on_small_documents(spark, make_docs, odd_rows):
    prose = lambda n, seed: words(n, seed).replace("ba", "the and ")
    rows = [(100 + i, prose(200 + i, i), "ab"[i % 2]) for i in range(30)]
    rows += [(200, edited(rows[0][1].replace("\n", " "), 60), "a"), (300, "spam " * 500, "b"), (301, rows[3][1], "b")]
    docs = make_docs(rows + odd_rows)
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        kept.append({r.doc_id for r in docs.select("doc_id").distinct().collect()})
        if stage is not corpus_pipeline.STAGES[-1][1]:
            assert docs.columns == columns
    clean = {r[0] for r in rows[:30]}
    assert clean <= kept[0] and not kept[0] & {1, 2, 3, 5, 6, 7, 8, 300}
    assert clean <= kept[1] and 301 not in kept[1]
    assert clean <= kept[2] and 200 not in kept[2]
    assert kept[4] == kept[3] <= kept[2]


def test_empty_table_passes_every_stage(spark, make_docs):
    docs = make_docs([])
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0


def test_whole_run(spark, data_root):
    pieces = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert pieces.select("sequence_id", "offset").distinct().count() == pieces.count() > 100
