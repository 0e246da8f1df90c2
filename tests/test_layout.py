"""Per-group rankings and physical placement."""

import re

import pytest
from pyspark.sql import functions as F

from cytospark.operators import layout, ranking

# Small key/value rows made up for the test.
PAIRS = [(4, 31), (8, 12), (4, 18), (8, 50), (8, 44), (4, 77)]


def test_bottom_two_per_key(spark):
    df = spark.createDataFrame(PAIRS, "key int, value int")
    got = sorted((r["key"], r["value"]) for r in ranking.bottom_n_per_group(df, "key", ["value"], 2).collect())
    assert got == [(4, 18), (4, 31), (8, 12), (8, 44)]


def test_quota_per_key(spark):
    df = spark.createDataFrame([("a", v, None) for v in (5, 2, 3)] + [("b", v, None) for v in (7, 9, 10)] + [("c", 1, None)],
                               "sample_id string, event_no long, acquired_at timestamp_ntz")
    quotas = spark.createDataFrame([("a", 0), ("b", 5), ("b", None), ("c", -1), ("z", 3)], "sample_id string, last_index int")
    got = sorted((r["sample_id"], r["event_no"]) for r in ranking.quota_per_group(df, quotas).collect())
    assert got == [("a", 2), ("b", 7), ("b", 9), ("b", 10)]


def test_sort_within_groups_keeps_groups_contiguous(spark):
    df = spark.createDataFrame(PAIRS * 3, "key int, value int").repartition(5)
    rows = [(r["key"], r["value"]) for r in layout.sort_within_groups(df, "key", [F.desc("value")]).collect()]
    keys = [k for k, _ in rows]
    assert keys == sorted(keys)
    for k in (4, 8):
        vals = [v for kk, v in rows if kk == k]
        assert vals == sorted(vals, reverse=True)


def test_range_partition_descending(spark):
    df = spark.createDataFrame([(i, label) for i, label in enumerate(["kiwi", "plum", "fig", "pear", "lime", "date"])] * 4, "key int, label string")
    out = layout.partition_by_range(df, 3, "label").collect()
    by_part = {}
    for r in out:
        by_part.setdefault(r["partition_id"], set()).add(r["label"])
    parts = sorted(by_part)
    for i, j in zip(parts, parts[1:]):
        assert min(by_part[i]) > max(by_part[j])
    assert len(out) == 24


def test_modulo_partition_places_rows_by_remainder(spark):
    df = spark.createDataFrame([(9, "x"), (14, "y"), (-3, "z"), (20, "x"), (9, "w")], "key int, label string")
    placed = layout.partition_by_modulo(df, 4, "key").withColumn("_actual", F.spark_partition_id()).collect()
    assert all(r["partition_id"] == r["_actual"] for r in placed)
    assert {r["key"]: r["partition_id"] for r in placed} == {9: 1, 14: 2, -3: 1, 20: 0}


@pytest.mark.parametrize("block", [10_000, 7, 1])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quota_downsample_matches_brute_force(spark, folder, block):
    from collections import Counter

    from conftest import data_dir
    from cytospark.sources import tables

    d = data_dir(folder)
    m = tables.measurements(spark, d)
    quotas = tables.sample_quotas(spark, d)
    best = {}
    for r in quotas.collect():
        if r["last_index"] is not None:
            best[r["sample_id"]] = max(best.get(r["sample_id"], r["last_index"]), r["last_index"])
    groups = {}
    for r in m.select("sample_id", "event_no", "acquired_at").collect():
        groups.setdefault(r["sample_id"], []).append((r["event_no"], r["acquired_at"]))
    want = Counter()
    for sid, evs in groups.items():
        if sid in best:
            for e, t in sorted(evs)[: max(best[sid] + 1, 0)]:
                want[(sid, e, t)] += 1
    kept = ranking.quota_per_group(m, quotas, block=block)
    got = Counter(tuple(r) for r in kept.select("sample_id", "event_no", "acquired_at").collect())
    assert got == want


def test_quota_reads_the_events_three_times(spark):
    from conftest import data_dir
    from cytospark.plans import queries

    plan = queries.quota_downsample(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert 1 <= len(re.findall(r"Relation \[sample_id#\d+,fsc_a", plan)) <= 4


def test_numbered_rows_of_groups_that_span_tasks(spark):
    rows = [(g, (i * 37) % n) for g, n in ((None, 5), ("a", 1000), ("b", 1), ("c", 300)) for i in range(n)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(6)
    got = ranking.numbered(df, ["g"], ["v"])
    assert got.columns == ["g", "v", "position"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(((g, v, v) for g, v in rows), key=str)
    whole = ranking.numbered(df.where("g is not null"), [], ["g", "v"], "n").orderBy("n").collect()
    assert [r["n"] for r in whole] == list(range(1301))
    assert [tuple(r)[:2] for r in whole] == sorted(r for r in rows if r[0])
    assert ranking.numbered(df.limit(0), ["g"], ["v"]).collect() == []
