"""Dense regions, mixtures, axes and samples against plain numpy versions over the whole tables."""

import math
from collections import Counter

import numpy as np
import pytest
from conftest import data_dir

from cytospark.operators import gating, populations
from cytospark.plans import queries
from cytospark.schemas import MARKERS
from cytospark.sources import tables


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def plain_points(spark, folder, columns=("ly6c", "cd11b", "sca1"), beads=True):
    m = tables.measurements(spark, folder)
    cells = gating.valid_events(m) if beads else gating.cell_events(m)
    x = cells.select(*columns).toPandas().to_numpy(float)
    return x[np.isfinite(x).all(axis=1)]


def test_density_clusters_match_a_flood_fill(spark, folder):
    x = plain_points(spark, folder)
    cubes = Counter(map(tuple, np.floor(4 * x).astype(int)))
    label, clusters = {}, []
    for start in (c for c, n in cubes.items() if n * 2000 >= len(x)):
        if start in label:
            continue
        todo, label[start] = [start], len(clusters)
        clusters.append([])
        while todo:
            c = todo.pop()
            clusters[-1].append(c)
            for d in np.vstack([np.eye(3, dtype=int), -np.eye(3, dtype=int)]):
                other = tuple(np.add(c, d))
                if cubes[other] * 2000 >= len(x) and other not in label:
                    label[other] = len(clusters) - 1
                    todo.append(other)
    clusters.sort(key=lambda g: (-sum(cubes[c] for c in g), min(g)))
    number = {c: i for i, g in enumerate(clusters, 1) for c in g}
    ids = np.array([number.get(tuple(c), 0) for c in np.floor(4 * x).astype(int)])
    got = {r[0]: r[1:] for r in queries.density_clusters(spark, folder).collect()}
    assert set(got) == set(ids)
    for i, row in got.items():
        assert row[0] == (ids == i).sum()
        assert np.allclose(row[1:], x[ids == i].mean(axis=0))


def test_labelled_points_of_two_touching_and_one_distant_region(spark):
    rows = [(0.1, 0.1, 0.1)] * 3 + [(0.3, 0.1, 0.1)] * 2 + [(0.3, 0.3, 0.3)] * 6
    report, labelled = populations.density_clusters(spark.createDataFrame(rows, "ly6c double, cd11b double, sca1 double"), least_part=5)
    assert sorted((r["cluster_id"], r["n_measurements"]) for r in report.collect()) == [(0, 2), (1, 6), (2, 3)]
    assert Counter(r["cluster_id"] for r in labelled.collect()) == {0: 2, 1: 6, 2: 3}
    report, labelled = populations.density_clusters(labelled.drop("cluster_id").limit(0))
    assert report.collect() == labelled.collect() == []


def test_mixture_matches_plain_rounds(spark, folder):
    x = plain_points(spark, folder)
    start = [r for r in tables.initial_centroids(spark, folder).collect() if r["init_set"] == "k5_a"]
    start.sort(key=lambda r: r["cluster_id"])
    means, weights = np.array([r[2:] for r in start], float), np.full(5, 0.2)
    covs = [np.eye(3)] * 5
    for _ in range(10):
        logs = []
        for w, m, c in zip(weights, means, covs, strict=True):
            d = x - m
            logs.append(math.log(w) - 0.5 * np.sum(d @ np.linalg.inv(c) * d, axis=1) - 0.5 * math.log(np.linalg.det(c)))
        logs = np.array(logs)
        share = np.exp(logs - np.logaddexp.reduce(logs))
        weights = share.mean(axis=1)
        means = share @ x / share.sum(axis=1)[:, None]
        covs = [(s[:, None] * (x - m)).T @ (x - m) / s.sum() + 1e-6 * np.eye(3) for s, m in zip(share, means, strict=True)]
    got = queries.gaussian_mixture_fit(spark, folder).orderBy("cluster_id").collect()
    want = [[r["cluster_id"], w, *m, *np.diag(c), c[0, 1], c[0, 2], c[1, 2]] for r, w, m, c in zip(start, weights, means, covs, strict=True)]
    assert np.allclose(np.array(got, float), np.array(want, float), rtol=1e-6, atol=1e-8)


def test_mixture_of_far_and_of_no_points(spark):
    schema = "cluster_id int, ly6c double, cd11b double, sca1 double"
    centres = spark.createDataFrame([(1, 0.0, 0.0, 0.0), (2, 9.0, 0.0, 0.0)], schema)
    far = spark.createDataFrame([(0, 1e4, 0.0, 0.0), (0, -1e4, 1.0, 0.0)], schema).drop("cluster_id")
    got = populations.gaussian_mixture_fit(far, centres, rounds=1).orderBy("cluster_id").collect()
    assert [(r["weight"], r["ly6c"]) for r in got] == [(0.5, -1e4), (0.5, 1e4)]
    assert [r["weight"] for r in populations.gaussian_mixture_fit(far.limit(0), centres).collect()] == [0.5, 0.5]


def test_principal_axes_match_numpy(spark, folder):
    x = plain_points(spark, folder, MARKERS, beads=False)
    variances, axes = np.linalg.eigh(np.cov(x.T))
    got = queries.marker_principal_axes(spark, folder).orderBy("axis").collect()
    assert len(got) == 10
    for r, variance, axis in zip(got, variances[::-1], axes.T[::-1], strict=True):
        axis = axis * np.sign(axis[np.argmax(np.abs(axis))])
        assert np.allclose([r["variance"], r["share"]], [variance, variance / variances.sum()])
        assert np.allclose(r[3:], axis, atol=1e-6)


def test_rare_population_sample_keeps_its_laws(spark, folder):
    columns = ["sample_id", "event_no", "acquired_at", "ly6c", "cd11b", "sca1"]
    m = tables.measurements(spark, folder)
    cells = [r for r in gating.cell_events(m).select(*columns).collect() if all(v is not None and math.isfinite(v) for v in r[3:])]
    cube = lambda r: tuple(math.floor(4 * v) for v in r[3:6])
    sizes, got = Counter(map(cube, cells)), populations.rare_population_sample(m).collect()
    drawn = Counter(map(cube, got))
    assert drawn == {c: math.isqrt(n - 1) + 1 for c, n in sizes.items()}
    assert all(math.isclose(r["weight"], sizes[cube(r)] / drawn[cube(r)]) for r in got)
    assert not Counter(tuple(r)[:6] for r in got) - Counter(map(tuple, cells))
    again = populations.rare_population_sample(m.orderBy("fsc_h").repartition(3)).collect()
    assert Counter(again) == Counter(got)
    assert Counter(populations.rare_population_sample(m, seed=1).collect()) != Counter(got)
