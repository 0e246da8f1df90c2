"""Held-out accuracy of the quality model, and its answers for odd rows."""

import os

import numpy as np
import pyarrow as pa

from cytospark.llm.quality import document_quality, quality_scores, train


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    got = document_quality(spark, folder)
    assert got.columns == ["doc_id", "held_out", "score", "predicted"]
    rows = got.join(labels, "doc_id").where("held_out").collect()
    right = sum(r.predicted == r.quality for r in rows)
    assert right >= 0.97 * len(rows)
    bad = [r.predicted for r in rows if r.quality == 0]
    assert sum(bad) <= 0.1 * len(bad)


def test_words_count_where_the_make_up_is_equal():
    # Made-up words of four small letters; only the words tell good from bad.
    rng = np.random.default_rng(7)
    words = np.array(["".join(rng.choice(list("abcdefghij"), 4)) for _ in range(60)])
    good = np.arange(400) % 2
    texts = pa.array([" ".join(rng.choice(words[:40] if g else words[20:], 120)) for g in good])
    model = train(texts[:300], good[:300])
    assert ((model.score(texts[300:]) >= 0.5) == good[300:]).mean() >= 0.95


def test_odd_rows(spark):
    # Good and bad texts are made up for the test.
    rows = [(i, f"word{i} and other text {i * 7} follows here" if i % 2 else "BUY!! " * (5 + i % 70)) for i in range(300)]
    labels = spark.createDataFrame([(i, i % 2, None) for i in range(300)] + [(5, None, None)], "doc_id long, quality int, text string")
    odd = [(1001, "some words that follow other text"), (1002, "NOW!! " * 500), (1003, None), (1004, ""), (1005, " \n"), (None, "home"), (3, "x" * 100_000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows + odd], "doc_id long, text string, quality int")
    got = quality_scores(docs, labels).collect()
    assert len(got) == len(rows) + len(odd)
    found = {r.doc_id: r for r in got}
    assert (found[1001].predicted, found[1002].predicted) == (1, 0)
    assert found[1003].score == found[1004].score
    assert all(0 <= r.score <= 1 for r in got)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a word")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_scores(docs, labels).count() == 1
    assert quality_scores(docs.limit(0), labels).count() == 0
