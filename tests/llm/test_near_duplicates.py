"""Near-duplicate groups against a comparison of all pairs."""

import os
import re

import numpy as np
import pytest

from cytospark.llm.near_duplicates import SIGNATURE, Collisions, matching_groups, near_duplicate_documents, near_duplicates

LOWER = {i: i + 32 for i in range(65, 91)}


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if len(words) < n:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}


def all_pairs(rows, n, percent):
    """The expected rows by comparing every two texts that share a shingle."""
    sets = {i: shingles(t, n) for i, t in rows}
    label = {i: i for i in sets}

    def find(x):
        while label[x] != x:
            x = label[x]
        return x

    holders = {}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)
    for i, s in sets.items():
        for j in {j for x in s for j in holders[x] if j > i}:
            both = len(s & sets[j])
            if 100 * both >= percent * (len(s) + len(sets[j]) - both):
                a, b = find(i), find(j)
                label[max(a, b)] = min(a, b)
    return sorted((i, len(s), find(i), find(i) == i) for i, s in sets.items())


def result(df):
    return sorted(tuple(r)[:4] for r in df.select("doc_id", "n_shingles", "component_id", "kept").collect())


def test_made_up_texts(spark):
    base = [f"w{i}" for i in range(100)]
    rows = [(1000 + i, " ".join(base[:i] + ["changed"] + base[i + 1 :])) for i in range(0, 100, 3)]
    rows += [(7, " ".join(base)), (8, " ".join(base).upper()), (9, None), (10, ""), (11, " \t\n"), (12, "one two")]
    rows += [(13, "One  two"), (14, "two one"), (15, "x " * 3000), (16, "x " * 50), (17, "é a b c d e f")]
    rows += [(20 + i, " ".join(base[i * 4 : 60 + i * 4])) for i in range(10)]  # a chain of shifted texts
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for words in (4, 5):
        assert result(near_duplicates(docs, words)) == all_pairs(rows, words, 80)


def test_whole_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    assert result(near_duplicate_documents(spark, folder)) == all_pairs(rows, 4, 80)


def test_groups_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr("cytospark.llm.near_duplicates.PART_SHINGLES", 500)
    base = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(base[:i] + ["changed"] + base[i + 1 :])) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert result(near_duplicates(docs, 4)) == all_pairs(rows, 4, 80)


@pytest.mark.parametrize("rows", [[], [(None, "a b c d e", "x"), (None, None, None), (3, "a b c d e", "x"), (3, "a b c d e", "x")]])
def test_odd_rows(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert all(r.kept and r.component_id == r.doc_id for r in got)


def made_up_signatures():
    """Chains of rows that differ in a few coordinates, and rows that share a single rare one."""
    rng = np.random.default_rng(5)
    rows = rng.integers(0, 1 << 30, (300, SIGNATURE), dtype=np.int32)
    for i in range(1, 120):
        changed = rng.permutation(SIGNATURE)[: rng.integers(5, 40)]
        new = rows[i, changed].copy()
        rows[i] = rows[i - 1]
        rows[i, changed] = new
    rows[200:, 7] = rows[200, 7]
    return rows


def test_partners_are_all_rows_with_enough_collisions():
    rows = made_up_signatures()
    collisions = Collisions(rows, 34)
    for gone in ([], range(0, 300, 2), range(1, 250, 2)):
        collisions.join(np.array(gone, int))
        for i, row in enumerate(rows):
            expected = np.flatnonzero(((rows == row).sum(1) >= 34) & collisions.waiting)
            assert collisions.partners(i).tolist() == expected.tolist()


@pytest.mark.parametrize("part", [100_000, 40])
def test_texts_with_one_equal_coordinate_are_not_grouped(spark, monkeypatch, part):
    monkeypatch.setattr("cytospark.llm.near_duplicates.PART_SIGNATURES", part)
    rows = made_up_signatures()
    label = list(range(len(rows)))
    for i, row in enumerate(rows):
        for j in np.flatnonzero((rows == row).sum(1) >= 34):
            old, new = max(label[i], label[j]), min(label[i], label[j])
            label = [new if x == old else x for x in label]
    expected = {(i, x) for i, x in enumerate(label) if label.count(x) > 1}
    signatures = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "doc_id long, signature array<int>")
    assert {tuple(r) for r in matching_groups(signatures, 34).collect()} == expected
    assert max(i for i, _ in expected) < 120
