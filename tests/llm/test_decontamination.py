"""Benchmark overlap against a plain search for every window."""

import hashlib
import os
import re

from cytospark.llm.decontamination import benchmark_overlap, contaminated_documents

LOWER = {i: i + 32 for i in range(65, 91)}


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def plain_search(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        n = min(13, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + n]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if (ids := windows.get(tuple(w[i : i + n]))) is not None:
                    hit.update(range(i, i + n))
                    found |= ids
        out.append((doc, len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w)))
    return sorted(out, key=str)


def test_made_up_texts(spark):
    text = [f"w{i}" for i in range(80)]
    items = [(1, " ".join(text[:40])), (2, " ".join(text[30:43])), (10, "Just three words"), (11, "one"), (12, None), (13, "?!")]
    items += [(14, " ".join(["again"] * 20)), (1, " ".join(text[60:75]))]
    docs = [(i, "pad " * i + ", ".join(text[i : i + 12 + i % 3]).upper() + " pad" * i) for i in range(70)]
    docs += [(100, None), (101, ""), (102, "- -"), (103, "one"), (104, "just three words one"), (105, "again " * 500)]
    docs += [(106, "x " * 900 + " ".join(text)), (None, " ".join(text)), (106, "a second text of this id")]
    got = benchmark_overlap(
        spark.createDataFrame([(*r, 0) for r in docs], "doc_id long, text string, item_id int"),
        spark.createDataFrame([(*r, 0) for r in items], "item_id long, text string, doc_id int"),
    )
    assert sorted((tuple(r) for r in got.collect()), key=str) == plain_search(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in benchmark_overlap(docs, none).collect()] == [(1, 2, 0, [], False)]
    assert benchmark_overlap(docs.limit(0), none).collect() == []


def test_whole_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()
    want = [
        (doc, n, hit, len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), bad)
        for doc, n, hit, ids, bad in plain_search(docs, items)
    ]
    got = sorted((tuple(r) for r in contaminated_documents(spark, folder).collect()), key=str)
    assert got == want
    assert any(r[5] for r in got)
