"""The exact per-cluster trim, its legacy form, and the approximate cut."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cytospark.operators import outliers, ranking

SCHEMA = "cluster_id int, ly6c double, cd11b double, sca1 double, residual double"


def scored(spark, rows):
    return spark.createDataFrame([(int(c), float(a), float(b), float(s), float(r)) for c, a, b, s, r in rows], SCHEMA)


def one_cluster(xs):
    return [(1, x, 0.0, 0.0, abs(x)) for x in xs]


def sort_key(r):
    c, a, b, s, res = r
    nan = lambda v: (1, 0.0) if math.isnan(v) else (0, v)
    return (c, nan(res), nan(a), nan(b), nan(s))


def brute_trim(rows, keep=0.9):
    out = []
    for c in {r[0] for r in rows}:
        group = sorted((r for r in rows if r[0] == c), key=sort_key)
        out += group[: math.ceil(keep * len(group))]
    return Counter(out)


def brute_legacy(rows, keep=0.9):
    out = Counter()
    for c in {r[0] for r in rows}:
        group = [r for r in rows if r[0] == c]
        scores = sorted((r[4] for r in group), key=lambda v: (math.isnan(v), v))
        kept = Counter("nan" if math.isnan(v) else v for v in scores[: math.ceil(keep * len(group))])
        for r in group:
            k = "nan" if math.isnan(r[4]) else r[4]
            if kept[k]:
                out[r] += kept[k]
    return out


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def nan_safe(counter):
    return Counter({tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in k): n for k, n in counter.items()})


@pytest.mark.parametrize(
    "xs, default_rows, legacy_rows",
    [
        ([1], 1, 1),
        (list(range(1, 10)), 9, 9),
        (list(range(1, 11)), 9, 9),
        (list(range(1, 13)), 11, 11),
        (list(range(1, 10)) + [-9], 9, 10),
        (list(range(1, 10)) + [-1], 9, 11),
        ([1] * 10, 9, 90),
    ],
)
def test_trim_hand_worked(spark, xs, default_rows, legacy_rows):
    df = scored(spark, one_cluster(xs))
    assert outliers.trim_outliers(df).count() == default_rows
    assert outliers.legacy_trim_join_back(df).count() == legacy_rows


def random_rows(seed, n_clusters=4, size=(1, 400)):
    rng = random.Random(seed)
    rows = []
    for c in range(n_clusters):
        for _ in range(rng.randint(*size)):
            a, b, s = (rng.choice([0.0, 0.25, 0.5, 1.0, rng.random()]) for _ in range(3))
            r = rng.choice([round(rng.random(), 2), abs(a - b), float("nan") if rng.random() < 0.02 else 1.0])
            rows.append((c, a, b, s, r))
        rows += rows[-3:]
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("accuracy", [100000, 3])
def test_trim_matches_brute_force_with_ties_and_nan(spark, seed, accuracy):
    rows = random_rows(seed)
    df = scored(spark, rows)
    got = rows_of(outliers.trim_outliers(df, accuracy=accuracy))
    want = brute_trim(rows)
    # Rows equal in every column are interchangeable, so compare as multisets.
    assert nan_safe(got) == nan_safe(want)


@pytest.mark.parametrize("seed", [4, 5])
@pytest.mark.parametrize("accuracy", [100000, 3])
def test_legacy_join_back_matches_brute_force(spark, seed, accuracy):
    rows = random_rows(seed, size=(1, 60))
    df = scored(spark, rows)
    got = rows_of(outliers.legacy_trim_join_back(df, accuracy=accuracy))
    assert nan_safe(got) == nan_safe(brute_legacy(rows))


def test_half_a_cluster_at_one_distance_is_ranked_by_all_tasks(spark, monkeypatch):
    # Made-up saturated markers: 3,000 different points and 3,000 equal ones at distance 5.
    rows = [(1, i % 97, i, 0, i / 1000) for i in range(4000)] + [(1, i, -i, 0, 5) for i in range(3000)] + [(1, 7, 7, 7, 5)] * 3000
    shares = []

    def counted(df, keys, order, name):
        keys_and_order = [*keys, *order]
        shares.extend(r["count"] for r in df.repartitionByRange(8, *keys_and_order).groupBy(F.spark_partition_id()).count().collect())
        return ranking.numbered(df, keys, order, name)

    monkeypatch.setattr(outliers, "numbered", counted)
    got = rows_of(outliers.trim_outliers(scored(spark, rows)))
    assert got == brute_trim([tuple(map(float, r)) for r in rows])
    assert sum(shares) >= 6000
    assert max(shares) < sum(shares) / 4


def test_one_large_cluster_stays_spread_over_the_tasks(spark):
    points = spark.range(0, 8000, 1, 8).selectExpr("1 as cluster_id", "double(id) as ly6c", "0D as cd11b", "0D as sca1")
    centroids = spark.createDataFrame([(1, 0.0, 0.0, 0.0)], "cluster_id int, ly6c double, cd11b double, sca1 double")
    distances = outliers.euclidean_residuals(points, centroids)
    for df, n in ((distances, 8000), (outliers.trim_outliers(distances), 7200)):
        shares = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(shares) == n
        assert max(shares) <= 1000


def test_brackets_are_proven_or_fall_back_to_the_whole_group(spark):
    rows = random_rows(7, size=(200, 400))
    b = outliers.cut_brackets(scored(spark, rows), accuracy=3).collect()
    for r in b:
        assert r["whole"] or r["n_below"] < r["need"]


def test_trim_keep_is_checked(spark):
    with pytest.raises(ValueError):
        outliers.trim_outliers(scored(spark, one_cluster([1])), keep=0.0)


def test_approx_cut_rank_is_within_tolerance(spark):
    rows = random_rows(9, size=(300, 900))
    cuts = {r["cluster_id"]: (r["n_points"], r["cut"]) for r in outliers.approx_residual_cut(scored(spark, rows)).collect()}
    for c, (n, cut) in cuts.items():
        values = sorted((r[4] for r in rows if r[0] == c), key=lambda v: (math.isnan(v), v))
        assert n == len(values)
        target = math.ceil(0.9 * n)
        ok = [
            v for i, v in enumerate(values, start=1)
            if abs(i - target) <= 0.005 * n
        ]
        assert any((math.isnan(cut) and math.isnan(v)) or cut == v for v in ok)


def test_nearest_to_centroid_ranks(spark):
    df = scored(spark, one_cluster([5, 1, 3, 2, 4, 6, 1]))
    got = [(r["rank"], r["residual"]) for r in outliers.nearest_to_centroid(df, n=3).orderBy("rank").collect()]
    assert got == [(1, 1.0), (2, 1.0), (3, 2.0)]


def test_lists_unnest_to_the_kept_values(spark):
    df = scored(spark, one_cluster([3, 1, 2, 2, 5, 4, 9, 8, 7, 6, 10, 11]))
    trimmed = outliers.trim_outliers(df)
    lists = outliers.smallest_residual_lists(trimmed)
    assert lists.first()["residuals"] == [1.0, 2.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0, 10.0]
    back = Counter(tuple(r) for r in outliers.explode_residuals(lists).collect())
    assert back == Counter(tuple(r) for r in trimmed.select("cluster_id", "residual").collect())
