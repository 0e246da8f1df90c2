"""Mixed streams keep every document, and keep each source within a block of its share."""

import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cytospark.llm.mixing import Schedule, mixed, mixed_documents, one_period, whole_shares


@settings(max_examples=60, deadline=None)
@given(st.lists(st.floats(0.001, 100), min_size=1, max_size=12))
def test_less_than_one_block_away(weights):
    parts = whole_shares({f"s{i}": w for i, w in enumerate(weights)}, 200)
    assert sum(parts.values()) == 200
    sent = Counter()
    for source, block, slot in one_period(parts):
        assert sent[source] == block
        sent[source] += 1
        for s, n in parts.items():
            assert abs(sent[s] - (slot + 1) * n / 200) < 1
    assert sent == Counter(parts)


@pytest.mark.parametrize(
    "weights",
    [[0.3] + [0.7 / 19] * 19, [0.5] + [0.5 / 899] * 899, [1.0] * 1500, [1, 1e-3, 1e-4, 1e-5, 3e-5], np.random.default_rng(1).uniform(0.01, 5, 30).tolist()],
)
def test_less_than_one_block_away_over_many_periods(weights):
    weights = {f"s{i}": w for i, w in enumerate(weights)}
    shares = whole_shares(weights)
    schedule, n = Schedule(shares), 20_000
    taken = np.zeros(n, int)
    for source, share in shares.items():
        slots = schedule.slots(source, np.arange(n * share // schedule.period + 5))
        assert (np.diff(slots) > 0).all()
        slots = slots[slots < n]
        taken[slots] += 1
        # Compared in whole numbers: blocks sent times the period.
        sent = np.cumsum(np.bincount(slots, minlength=n)) * schedule.period
        assert np.abs(sent - np.arange(1, n + 1) * share).max() < schedule.period
    assert (taken == 1).all()


def test_shares_of_whole_and_decimal_weights():
    assert whole_shares({"a": 3, "b": 1}, 8) == {"a": 6, "b": 2}
    assert whole_shares({"a": 0.5, "b": 0.3, "c": 0.2}, 10) == {"a": 5, "b": 3, "c": 2}
    assert whole_shares({"a": 1, "b": 1e-9}, 10) == {"a": 9, "b": 1}
    assert whole_shares({}, 10) == {}
    with pytest.raises(ValueError):
        whole_shares({"a": 0})
    with pytest.raises(ValueError):
        Schedule({"a": 0.5, "b": 0.5})


def test_blocks_follow_the_schedule(spark):
    rows = [(i, "x" * 10, "a" if i % 4 else "b", 0) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot int")
    out = mixed(docs, {"a": 3, "b": 1}, block_chars=100).orderBy("slot", "offset", "doc_id").collect()
    assert sorted(r.doc_id for r in out) == list(range(4000))
    sent = Counter()
    for n, r in enumerate(out, 1):
        sent[r.source] += 1
        assert abs(sent["b"] - n / 4) <= 10


def test_odd_rows(spark):
    rows = [(1, None, None), (1, None, None), (None, "", "a"), (2, "y" * 300_000, "a"), (3, "z", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert mixed(docs, {"": 1, "a": 2}).count() == 5
    assert mixed(docs.limit(0), {}).count() == 0
    with pytest.raises(Exception, match="no share for source"):
        mixed(docs, {"a": 1}).collect()


def test_whole_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    ids = [r.doc_id for r in mixed_documents(spark, folder).collect()]
    assert sorted(ids) == sorted(r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").collect())
