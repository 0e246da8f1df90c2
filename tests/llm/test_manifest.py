"""Manifests against a tree built in plain Python."""

import os
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cytospark.llm.manifest import manifest

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def h(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[c] for c in COLUMNS)))


def tree(nodes):
    """The root, and for each node what stands left and right of its path."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, path in enumerate(paths):
            lo = at[i] - at[i] % 8
            path.append(("".join(nodes[lo : at[i]]), "".join(nodes[at[i] + 1 : lo + 8])))
            at[i] //= 8
        nodes = [h("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def plain(rows, change):
    langs = {}
    for r in rows:
        langs.setdefault(r["lang"], []).append(r)
    order = sorted(langs, key=lambda x: (x is not None, (x or "").encode()))
    for x in order:
        langs[x].sort(key=lambda r: (r["doc_id"] is not None, r["doc_id"], leaf(r)))
    subtrees = [tree([leaf(r) for r in langs[x]]) for x in order]
    root, across = tree([t[0] for t in subtrees])
    out = []
    for x, (subroot, paths), on in zip(order, subtrees, across, strict=True):
        for r, path in zip(langs[x], paths, strict=True):
            node = leaf(change(r))
            for left, right in path + on:
                node = h(left + node + right)
            out.append((r["doc_id"], leaf(r), subroot, root, h("".join(a + b for a, b in path + on)), node, node == root))
    return sorted(out, key=str)


def got(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_groups_of_all_sizes(spark, levels):
    sizes = {None: 1, "de": 8, "en": 600, "fr": 65, "é": 2, "zz": 9}
    rows = [(i * 7 % 1000 - 5, "s" * (i % 3) or None, lang, i, f"Täxt {i}" if i % 5 else None) for lang, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string").repartition(5)
    part = F.col("n_chars") % 3 == 0
    found = manifest(df, received={"text": F.when(part, F.lower("text")).otherwise(F.col("text"))}, levels=levels)
    want = plain(df.collect(), lambda r: r.asDict() | {"text": r["text"] and (r["text"].lower() if r["n_chars"] % 3 == 0 else r["text"])})
    assert got(found) == want
    assert {r[-1] for r in want} == {True, False}


def test_odd_rows(spark):
    rows = [(None, None, None, None, None), (3, "a", "en", 1, ""), (3, "a", "en", 1, ""), (None, "b", "en", 2, "x")]
    df = spark.createDataFrame([(*r, 0, 1) for r in rows], "doc_id int, source string, lang string, n_chars int, text string, root int, `a.b` int")
    assert got(manifest(df)) == [r for r in plain(df.collect(), lambda r: r) if r[-1]]
    assert len(got(manifest(df))) == 4
    assert manifest(df.limit(0)).collect() == []
    one = df.where("text = 'x'")
    assert got(manifest(one)) == plain(one.collect(), lambda r: r)


def test_whole_table(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet"))
    assert got(manifest(docs, levels=2)) == plain(docs.collect(), lambda r: r)
