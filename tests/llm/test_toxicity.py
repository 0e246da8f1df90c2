"""Held-out accuracy of the toxicity model, and its answers for odd rows."""

import os

from cytospark.llm.toxicity import toxic_documents, toxicity_scores


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    got = toxic_documents(spark, folder)
    assert got.columns == ["doc_id", "held_out", "score", "predicted"]
    rows = got.join(labels, "doc_id").where("held_out").collect()
    toxic = [r.predicted for r in rows if r.toxic == 1]
    clean = [r.predicted for r in rows if r.toxic == 0]
    assert sum(toxic) >= 0.85 * len(toxic)
    assert sum(clean) <= 0.03 * len(clean)
    assert all(0 <= r.score <= 1 for r in rows)


def test_unseen_misspelling_and_odd_rows(spark):
    # The sentences and the insult are made up for the test.
    plain = ["the sea was calm", "we walked home late", "bread and some cheese", "rain fell on the hill"]
    rows = [(i, f"{plain[i % 4]} {'you grumbolt' if i % 3 == 0 else 'my friend'} {plain[i % 3]} {i}") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0), None) for i in range(400)], "doc_id long, toxic int, text string")
    odd = [(1001, "the sea you grumboltt was calm"), (1002, "the sea my friend was calm"), (1003, None), (1004, ""), (1005, "?! -"), (None, "home"), (3, "home")]
    docs = spark.createDataFrame([(*r, "x") for r in rows + odd], "doc_id long, text string, toxic string")
    got = toxicity_scores(docs, labels).collect()
    assert len(got) == len(rows) + len(odd)
    found = {r.doc_id: r for r in got}
    assert [found[i].predicted for i in range(1001, 1006)] == [1, 0, 0, 0, 0]
    assert found[None].held_out is False


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a word")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity_scores(docs, labels).count() == 1
    assert toxicity_scores(docs.limit(0), labels).count() == 0
