"""Whole queries against brute-force numpy versions and their stated laws, on the test tables."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of
from conftest import data_dir
from cytospark.plans import queries
from cytospark.sources import tables
from test_kmeans import brute_force_lloyd, label

FOLDERS = ["sf0.001", "odd"]


def finite_points(spark, d):
    m = tables.measurements(spark, d).where("fsc_a between 1 and 150000 and ssc_a between 1 and 150000")
    arr = np.array([tuple(r) for r in m.select("ly6c", "cd11b", "sca1").collect()], dtype=float)
    return arr[np.isfinite(arr).all(axis=1)]


def init_set(spark, d, name):
    rows = tables.initial_centroids(spark, d).where(F.col("init_set") == name).collect()
    return sorted((r["cluster_id"], (r["ly6c"], r["cd11b"], r["sca1"])) for r in rows)


def report_of(pts, cents):
    lab = label(pts, cents)
    sizes = Counter(lab.tolist())
    return {cid: (sizes[cid], c) for cid, c in cents if sizes[cid]}


def brute_trim(pts_with_ids, centroids, keep=0.9):
    by = {}
    for cid, x, y, z in pts_with_ids:
        if cid in centroids:
            c = centroids[cid]
            d = math.sqrt((x - c[0]) * (x - c[0]) + (y - c[1]) * (y - c[1]) + (z - c[2]) * (z - c[2]))
            by.setdefault(cid, []).append(((math.isnan(d), d), (x, y, z)))
    kept = []
    for cid, rows in by.items():
        rows.sort(key=lambda r: (r[0], tuple((math.isnan(v), v) for v in r[1])))
        kept += [p for _, p in rows[: math.ceil(keep * len(rows))]]
    arr = np.array(kept, dtype=float)
    return arr[np.isfinite(arr).all(axis=1)]


def assert_report(got_df, want):
    got = {r["cluster_id"]: (r["n_measurements"], (r["ly6c"], r["cd11b"], r["sca1"])) for r in got_df.collect()}
    assert set(got) == set(want)
    for cid, (n, c) in want.items():
        assert got[cid][0] == n
        assert np.allclose(got[cid][1], c, rtol=1e-12, atol=1e-12)


@pytest.mark.parametrize("folder", FOLDERS)
def test_recluster_report_brute_force(spark, folder):
    d = data_dir(folder)
    saved = [tuple(r) for r in tables.labelled_points(spark, d).collect()]
    cents = {r["cluster_id"]: (r["ly6c"], r["cd11b"], r["sca1"]) for r in tables.fitted_centroids(spark, d).collect()}
    kept = brute_trim(saved, cents)
    fitted, _ = brute_force_lloyd(kept, init_set(spark, d, "k5_a"), 10)
    assert_report(queries.recluster_report(spark, d), report_of(kept, fitted))


def test_cluster_then_recluster_brute_force(spark):
    d = data_dir("sf0.001")
    pts = finite_points(spark, d)
    init = init_set(spark, d, "k5_a")
    first, _ = brute_force_lloyd(pts, init, 10)
    lab = label(pts, first)
    saved = [(int(c), *p) for c, p in zip(lab, pts)]
    kept = brute_trim(saved, dict(first))
    second, _ = brute_force_lloyd(kept, init, 10)
    assert_report(queries.cluster_then_recluster(spark, d), report_of(kept, second))


def test_cost_by_k_and_multi_start_brute_force(spark):
    d = data_dir("sf0.001")
    pts = finite_points(spark, d)
    want = {}
    for s in ["k5_a", "k8", "k12", "k5_b"]:
        cents, _ = brute_force_lloyd(pts, init_set(spark, d, s), 10)
        C = dict(cents)
        lab = label(pts, cents)
        diff = pts - np.array([C[int(c)] for c in lab])
        want[s] = (len(cents), float((diff * diff).sum()), cents)
    for r in queries.kmeans_cost_by_k(spark, d).collect():
        n, sse, _ = want[r["init_set"]]
        assert r["n_centroids"] == n and math.isclose(r["sse"], sse, rel_tol=1e-9)
    best = min(["k5_a", "k5_b"], key=lambda s: (want[s][1], s != "k5_a"))
    rows = queries.kmeans_multi_start(spark, d).collect()
    assert {r["init_set"] for r in rows} == {best}
    assert_report(queries.kmeans_multi_start(spark, d), report_of(pts, want[best][2]))


def test_labelled_points_include_unusable_rows(spark):
    d = data_dir("odd")
    got = queries.kmeans_labelled_points(spark, d)
    valid = queries.valid_events(spark, d)
    assert got.count() == valid.count()
    bad = valid.where(~(F.col("ly6c").between(-1e308, 1e308) & F.col("cd11b").between(-1e308, 1e308) & F.col("sca1").between(-1e308, 1e308)) | F.col("ly6c").isNull() | F.col("cd11b").isNull() | F.col("sca1").isNull())
    assert got.where("cluster_id = -1").count() == bad.count()


def test_seeded_report_is_reproducible(spark):
    d = data_dir("sf0.001")
    a = rows_of(queries.cluster_report_seeded(spark, d))
    assert a == rows_of(queries.cluster_report_seeded(spark, d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_exports_read_back_whole(spark, folder):
    d = data_dir(folder)
    lp = tables.labelled_points(spark, d).select("cluster_id", "ly6c", "cd11b", "sca1")
    assert_same_rows(rows_of(queries.labelled_points_csv_export(spark, d)), rows_of(lp))
    back = queries.partitioned_event_export(spark, d)
    assert_same_rows(rows_of(back.drop("day")), rows_of(queries.valid_events(spark, d)))
    assert back.where(F.to_date("acquired_at") != F.col("day")).count() == 0


def test_layout_laws_on_the_tables(spark):
    d = data_dir("odd")
    rows = queries.range_partitioned_samples(spark, d).withColumn("_actual", F.spark_partition_id()).collect()
    assert all(r["partition_id"] == r["_actual"] and 0 <= r["partition_id"] < 16 for r in rows)
    parts = {}
    for r in rows:
        parts.setdefault(r["partition_id"], set()).add(r["sample_id"])
    owners = Counter(s for ids in parts.values() for s in ids)
    assert all(n == 1 for n in owners.values())
    ordered = sorted(parts)
    for i, j in zip(ordered, ordered[1:]):
        assert min(parts[i]) > max(parts[j])
    placed = queries.modulo_partitioned_points(spark, d).withColumn("_actual", F.spark_partition_id()).collect()
    assert all(r["partition_id"] == r["_actual"] == r["cluster_id"] % 4 for r in placed)
    seq = [(r["sample_id"], r["event_no"], r["acquired_at"]) for r in queries.events_sorted_within_sample(spark, d).collect()]
    seen, last = set(), None
    for s, e, t in seq:
        if last is None or s != last[0]:
            assert s not in seen
            seen.add(s)
        else:
            assert (e, t) >= (last[1], last[2])
        last = (s, e, t)
    assert len(seq) == queries.valid_events(spark, d).count()


def test_marker_points_are_the_valid_markers(spark):
    d = data_dir("odd")
    got = Counter(
        tuple("nan" if v is not None and v != v else v for v in r["point"])
        for r in queries.marker_points(spark, d).collect()
    )
    want = Counter(
        tuple("nan" if v is not None and v != v else v for v in r)
        for r in queries.valid_events(spark, d).select("ly6c", "cd11b", "sca1").collect()
    )
    assert got == want


def test_results_do_not_depend_on_partitioning(spark):
    from cytospark.operators import kmeans, outliers, summary

    d = data_dir("odd")
    m, e = tables.measurements(spark, d), tables.experiments(spark, d)
    lp, fc = tables.labelled_points(spark, d), tables.fitted_centroids(spark, d)
    base = rows_of(summary.researcher_totals(m, e))
    assert_same_rows(rows_of(summary.researcher_totals(m.repartition(7), e.repartition(3))), base)
    trim = rows_of(outliers.trim_outliers(outliers.euclidean_residuals(lp, fc)))
    again = rows_of(outliers.trim_outliers(outliers.euclidean_residuals(lp.repartition(5, "ly6c"), fc)))
    assert_same_rows(again, trim)
    init = kmeans.starting_centroids(tables.initial_centroids(spark, d), "k5_a")
    pts = queries.jobs.cluster_points(m)
    one = kmeans.cluster_report(pts, init, rounds=3).report.collect()
    two = kmeans.cluster_report(pts.repartition(6), init, rounds=3).report.collect()
    assert [r["cluster_id"] for r in one] == [r["cluster_id"] for r in two]
    assert [r["n_measurements"] for r in one] == [r["n_measurements"] for r in two]
    for a, b in zip(one, two):
        assert np.allclose(tuple(a)[2:], tuple(b)[2:], rtol=1e-12)


@pytest.mark.parametrize(
    "name",
    ["hourly_event_counts", "daily_bead_summary", "researcher_totals_by_month", "late_arrivals", "sample_qc_summary"],
)
def test_time_queries_do_not_depend_on_the_session_time_zone(spark, name):
    d = data_dir("odd")
    utc = rows_of(getattr(queries, name)(spark, d))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = rows_of(getattr(queries, name)(spark, d))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(other, utc)
