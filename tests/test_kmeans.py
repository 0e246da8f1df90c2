"""k-means against hand-worked fits and a brute-force Lloyd's loop in numpy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from cytospark.operators import kmeans
from cytospark.plans import jobs
from cytospark.sources import tables

FEATURES = ["ly6c", "cd11b", "sca1"]


def _float(v):
    return None if v is None else float(v)


def points(spark, rows):
    rows = [tuple(_float(v) for v in r) for r in rows]
    return spark.createDataFrame(rows, "ly6c double, cd11b double, sca1 double")


def centres_df(spark, rows):
    rows = [(int(r[0]), *[_float(v) for v in r[1:]]) for r in rows]
    return spark.createDataFrame(rows, "cluster_id int, ly6c double, cd11b double, sca1 double")


def brute_force_lloyd(pts: np.ndarray, init, rounds, until_stable=False):
    """Plain Lloyd's loop: lowest id wins ties, empty clusters vanish."""
    cents = sorted(init)
    prev = None
    done = 0
    for _ in range(rounds):
        ids = np.array([c[0] for c in cents])
        C = np.array([c[1] for c in cents])
        diff = pts[:, None, :] - C[None, :, :]
        d = np.sqrt(diff[..., 0] * diff[..., 0] + diff[..., 1] * diff[..., 1] + diff[..., 2] * diff[..., 2])
        lab = ids[np.argmin(d, axis=1)]
        done += 1
        new = []
        for cid in sorted(set(lab.tolist())):
            sel = pts[lab == cid]
            new.append((cid, tuple(sel.sum(axis=0) / len(sel))))
        stable = until_stable and prev is not None and np.array_equal(prev, lab)
        prev, cents = lab, new
        if stable:
            break
    return cents, done


def label(pts, cents):
    ids = np.array([c[0] for c in cents])
    C = np.array([c[1] for c in cents])
    diff = pts[:, None, :] - C[None, :, :]
    d = np.sqrt(diff[..., 0] * diff[..., 0] + diff[..., 1] * diff[..., 1] + diff[..., 2] * diff[..., 2])
    return ids[np.argmin(d, axis=1)]


def test_one_round_drops_empty_centroid_and_reports_final_sizes(spark):
    p = points(spark, [(0, 0, 0), (2, 0, 0), (4, 4, 4), (6, 4, 4)])
    init = centres_df(spark, [(1, 0, 0, 0), (2, 2, 0, 0), (3, 50, 50, 50)])
    one = kmeans.cluster_report(p, init, rounds=1)
    got = sorted(tuple(r) for r in one.report.collect())
    assert got == [(1, 2, 0.0, 0.0, 0.0), (2, 2, 4.0, 8 / 3, 8 / 3)]
    two = kmeans.cluster_report(p, init, rounds=2)
    assert sorted(tuple(r) for r in two.report.collect()) == [(1, 2, 1.0, 0.0, 0.0), (2, 2, 5.0, 4.0, 4.0)]


def test_centroid_without_points_after_the_last_round_is_not_reported(spark):
    p = points(spark, [(x, 0, 0) for x in (1, 2, 8, 9)])
    init = centres_df(spark, [(1, -2, 0, 0), (2, 5, 0, 0), (3, 12, 0, 0)])
    res = kmeans.cluster_report(p, init, rounds=1)
    assert sorted(c[1][0] for c in res.fit.centres[None]) == [1.0, 5.0, 9.0]
    assert sorted((r["cluster_id"], r["n_measurements"]) for r in res.report.collect()) == [(1, 2), (3, 2)]


def test_report_order_numeric_or_text(spark):
    report = spark.createDataFrame([(2,), (10,), (1,)], "cluster_id int")
    assert [r[0] for r in kmeans.sort_by_cluster_id(report).collect()] == [1, 2, 10]
    assert [r[0] for r in kmeans.sort_by_cluster_id(report, legacy=True).collect()] == [1, 10, 2]


def test_non_finite_points_are_labelled_noise_and_left_out(spark):
    p = points(spark, [(0, 0, 0), (1, 0, 0), (float("nan"), 0, 0), (None, 0, 0), (float("inf"), 1, 1)])
    init = centres_df(spark, [(1, 0, 0, 0)])
    res = kmeans.cluster_report(p, init, rounds=3)
    assert [tuple(r) for r in res.report.collect()] == [(1, 2, 0.5, 0.0, 0.0)]
    assert sorted(r["cluster_id"] for r in res.labelled.collect()) == [-1, -1, -1, 1, 1]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("init_set", ["k5_a", "k12", "far"])
def test_fit_matches_brute_force(spark, folder, init_set):
    d = data_dir(folder)
    pts_df = jobs.cluster_points(tables.measurements(spark, d))
    arr = np.array([tuple(r) for r in pts_df.collect()], dtype=float)
    arr = arr[np.isfinite(arr).all(axis=1)]
    init_df = kmeans.starting_centroids(tables.initial_centroids(spark, d), init_set)
    init = kmeans.collect_centres(init_df)[None]
    want, _ = brute_force_lloyd(arr, init, 10)
    res = kmeans.cluster_report(pts_df, init_df, rounds=10)
    got = res.fit.centres[None]
    assert [c[0] for c in got] == [c[0] for c in want]
    for (_, g), (_, w) in zip(got, want):
        assert np.allclose(g, w, rtol=1e-12, atol=1e-12)
    sizes = dict(zip(*np.unique(label(arr, want), return_counts=True)))
    assert {r["cluster_id"]: r["n_measurements"] for r in res.report.collect()} == sizes


def test_until_stable_matches_brute_force(spark):
    d = data_dir("sf0.001")
    pts_df = jobs.cluster_points(tables.measurements(spark, d))
    arr = np.array([tuple(r) for r in pts_df.collect()], dtype=float)
    arr = arr[np.isfinite(arr).all(axis=1)]
    init = kmeans.collect_centres(kmeans.starting_centroids(tables.initial_centroids(spark, d), "k5_a"))
    want, rounds = brute_force_lloyd(arr, init[None], 100, until_stable=True)
    fit = kmeans.kmeans_fit(pts_df, init, rounds=100, until_stable=True)
    assert fit.rounds == rounds
    assert [c[0] for c in fit.centres[None]] == [c[0] for c in want]


def test_grouped_fits_equal_separate_fits(spark):
    d = data_dir("sf0.001")
    pts_df = jobs.cluster_points(tables.measurements(spark, d))
    initial = tables.initial_centroids(spark, d)
    sets = ["k5_a", "k8"]
    grouped = kmeans.kmeans_fit(
        kmeans.replicate_per_set(pts_df, sets),
        kmeans.collect_centres(initial.where(F.col("init_set").isin(sets)), group="init_set"),
        rounds=4,
        group="init_set",
    )
    for s in sets:
        alone = kmeans.kmeans_fit(pts_df, kmeans.collect_centres(kmeans.starting_centroids(initial, s)), rounds=4)
        assert grouped.centres[s] == alone.centres[None]


def test_fit_cost_is_the_squared_error(spark):
    p = points(spark, [(0, 0, 0), (2, 0, 0), (10, 0, 0)])
    cost = kmeans.fit_cost(p, {None: [(1, (1.0, 0.0, 0.0)), (2, (10.0, 0.0, 0.0))]}).first()["sse"]
    assert cost == 2.0


def test_seeded_centroids_are_reproducible_and_inside_the_box(spark):
    a = [tuple(r) for r in kmeans.seed_centroids(spark, 7).collect()]
    b = [tuple(r) for r in kmeans.seed_centroids(spark, 7).repartition(3).orderBy("cluster_id").collect()]
    assert a == b
    assert [r[0] for r in a] == list(range(1, 8))
    assert all(0.0 <= v < 5.0 for r in a for v in r[1:])
    assert a != [tuple(r) for r in kmeans.seed_centroids(spark, 7, seed=1).collect()]


def test_arguments_are_checked(spark):
    with pytest.raises(ValueError):
        kmeans.seed_centroids(spark, 0)
    with pytest.raises(ValueError):
        kmeans.kmeans_fit(points(spark, [(0, 0, 0)]), {None: [(1, (0.0, 0.0, 0.0))]}, rounds=0)


def test_per_tissue_reports_equal_separate_reports(spark):
    from cytospark.operators import gating
    from cytospark.plans import queries

    d = data_dir("sf0.001")
    got = {(r["tissue"], r["cluster_id"]): tuple(r)[2:] for r in queries.kmeans_per_tissue(spark, d).collect()}
    tissues = tables.experiments(spark, d).where("tissue is not null").select("sample_id", "tissue").distinct()
    init = kmeans.starting_centroids(tables.initial_centroids(spark, d), "k5_a")
    names = sorted({t for t, _ in got})
    assert names
    for t in names:
        samples = tissues.where(F.col("tissue") == t).select("sample_id")
        pts = gating.valid_events(tables.measurements(spark, d)).join(samples, "sample_id").select(*FEATURES)
        alone = kmeans.cluster_report(pts, init).report.collect()
        want = {(t, r["cluster_id"]): tuple(r)[1:] for r in alone}
        assert {k: v for k, v in got.items() if k[0] == t} == want


def test_a_fit_leaves_the_session_settings_alone(spark):
    import threading

    names = ["spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled", "spark.sql.codegen.wholeStage"]
    seen, over = set(), threading.Event()

    def watch():
        while not over.is_set():
            seen.add(tuple(spark.conf.get(n) for n in names))

    watcher = threading.Thread(target=watch)
    watcher.start()
    try:
        points = spark.createDataFrame([(float(i), 0.0, 1.0) for i in range(50)], "ly6c double, cd11b double, sca1 double")
        kmeans.kmeans_fit(points, {None: [(1, (0.0, 0.0, 0.0)), (2, (40.0, 0.0, 0.0))]}, rounds=3)
    finally:
        over.set()
        watcher.join()
    assert len(seen) == 1


def test_weights_count_as_copies(spark):
    rows = [(float(i), i % 3 * 1.5, 1.0, i % 4) for i in range(40)]
    points = spark.createDataFrame(rows, "ly6c double, cd11b double, sca1 double, times int")
    points = points.where("times > 0")
    copies = points.withColumn("n", F.expr("explode(sequence(1, times))"))
    init = spark.createDataFrame([(1, 0.0, 0.0, 0.0), (2, 30.0, 0.0, 0.0)], "cluster_id int, ly6c double, cd11b double, sca1 double")
    got = kmeans.cluster_report(points, init, 4, weight="times").report.collect()
    want = kmeans.cluster_report(copies, init, 4).report.collect()
    assert [tuple(r)[:2] for r in got] == [tuple(r)[:2] for r in want]
    assert all(abs(a - b) < 1e-9 for g, w in zip(got, want) for a, b in zip(g[2:], w[2:]))
