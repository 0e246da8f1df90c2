"""Repeated passages against a plain count of all windows."""

import os
import re

import numpy as np
import pytest

from cytospark.llm import repeated_passages
from cytospark.llm.repeated_passages import occurs_before, repeated_word_counts, without_repeated_passages


def plain_count(docs, window):
    """Each text without the words of windows that start earlier too."""
    first, out = {}, []
    docs = sorted(((d, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t in docs), key=lambda x: x[0])
    for doc, w in docs:
        gone = set()
        for i in range(len(w) - window + 1):
            if first.setdefault(tuple(w[i : i + window]), (doc, i)) != (doc, i):
                gone.update(range(i, i + window))
        out.append((doc, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("window", [6, 7, 20])
@pytest.mark.parametrize("batch_bytes", [200, 1 << 24])
def test_made_up_texts(spark, monkeypatch, window, batch_bytes):
    monkeypatch.setattr(repeated_passages, "BATCH_BYTES", batch_bytes)
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 3000)
    rng = np.random.default_rng(window)
    text = [f"wörd{i}" for i in range(200)]
    docs = [(i, "\t ".join(text[i : i + window + i % 3]) + " end\n" * (i % 2)) for i in range(0, 150, 4)]
    docs += [(i + 1, " ".join(rng.choice(["a", "b", "A"], rng.integers(0, 60)))) for i in range(0, 150, 4)]
    docs += [(200, ""), (201, " \n"), (202, "one"), (203, "again " * 500), (204, " ".join(text)), (205, " ".join(text[:window])), (-3, " ".join(text[50:90]))]
    docs += [(i, "x " * i + " ".join(text[100:140]) + " y" * i) for i in range(300, 340)]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    assert rows(repeated_word_counts(df, window)) == plain_count(docs, window)


def test_windows_with_equal_hashes_are_compared_by_their_words():
    data = np.frombuffer(b"abcdefghij.abcdefghij.abcdefghiX.abcdefghiX.abcdefghi.", np.uint8)
    start, length = np.array([0, 11, 22, 33, 44]), np.array([10, 10, 10, 10, 9])
    assert occurs_before(np.zeros(5, np.uint64), np.arange(5), data, start, length).tolist() == [False, True, False, True, False]


def test_odd_rows_and_columns(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = [(1, text, "a", 1), (1, text, "b", 2), (2, "x " + text, None, 3), (None, text + " z", "c", 4), (5, None, "d", 5), (5, "", "e", 6)]
    df = spark.createDataFrame(docs, "doc_id int, text string, `a.b` string, n_words int")
    got = without_repeated_passages(df)
    assert got.columns == df.columns
    assert sorted((tuple(r) for r in got.collect()), key=lambda r: r[3]) == [
        (1, "", "a", 1),
        (1, "", "b", 2),
        (2, "x", None, 3),
        (None, text + " z", "c", 4),
        (5, None, "d", 5),
        (5, "", "e", 6),
    ]
    assert without_repeated_passages(df.limit(0)).collect() == []


def test_rows_that_repeat_a_document_in_other_partitions(spark):
    text = " ".join(f"w{i}" for i in range(60))
    df = spark.createDataFrame([(7, text + " " + text)] * 6 + [(8, text)], "doc_id long, text string").repartition(7)
    assert rows(repeated_word_counts(df)) == [(7, 120, 60, text)] * 6 + [(8, 60, 60, "")]


def test_whole_table(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).select("doc_id", "text")
    want = plain_count(docs.collect(), 20)
    assert rows(repeated_word_counts(docs)) == want
    assert sum(r[2] for r in want) > 0
