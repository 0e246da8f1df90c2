"""The corpus pipeline keeps clean documents and drops the others."""

import os

import corpus_pipeline

def test_whole_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = {r.doc_id: r.text for r in docs.collect()}
    out = corpus_pipeline.run(spark, folder)
    assert set(docs.columns) < set(out.columns)
    after = {r.doc_id: r for r in out.collect()}
    assert len(after) == out.count() and after.keys() < before.keys()
    assert 0.6 * len(before) < len(after) < 0.95 * len(before)
    assert not any("@" in r.text and "example.com" in r.text for r in after.values())
    assert all(r.n_chars == len(r.text) for r in after.values())


def test_odd_rows(spark):
    """Nulls, repeats and clashing columns pass through every stage."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = [(1, None, None, 1), (None, "a b c", "s", 2), (None, "a b c", "s", 2), (3, "", "s", None), (4, "x " * 5000, "t", 0), (4, "x " * 5000, "t", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot int")
    for frame in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            out = stage(spark, frame, folder)
            frame = spark.createDataFrame(out.collect(), out.schema)
        assert {r.doc_id for r in frame.collect()} <= {1, 3, 4, None}
    columns = corpus_pipeline.STAGES[1][1](spark, docs, folder)
    assert columns.columns == docs.columns and columns.count() == 4


def test_columns_of_any_name_pass_every_stage_unchanged(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    names = ["row", "_text", "_bad", "_dropped", "_spans", "a.b", "_none", "key", "Text_id"]
    texts = [f"number {i} of some short and clean texts about the weather in town {i}" for i in range(5)]
    schema = ", ".join(["doc_id int, text string, source string", *(f"`{n}` string" for n in names)])
    docs = spark.createDataFrame([(i, t, "s", *(f"{n} {i}" for n in names)) for i, t in enumerate(texts)], schema)
    want = sorted(docs.collect())
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert sorted(docs.select("doc_id", "text", "source", *(f"`{n}`" for n in names)).collect()) == want
