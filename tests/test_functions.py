"""Column expressions: researcher splitting, the scatter gate, distances, nearest centroid."""

import math

from pyspark.sql import functions as F

from cytospark.functions import (
    euclidean_distance,
    gate_reason,
    is_finite,
    is_valid_scatter,
    legacy_residual,
    nearest_centroid,
    split_researchers,
)

# Researcher lists below are made up for the test.
SPLIT_CASES = [
    ("A; B", ["A", "B"]),
    ("A;B", ["A", "B"]),
    ("A;  B", ["A", " B"]),
    ("A ;B", ["A ", "B"]),
    ("A;", ["A"]),
    ("A; ; ", ["A"]),
    ("A;;B", ["A", "", "B"]),
    (";A", ["", "A"]),
    ("", [""]),
    (";", []),
    ("; ;", []),
    ("\tA; B ", ["A", "B"]),
    ("A; A", ["A", "A"]),
    (None, [""]),
    ("A;\tB", ["A", "B"]),
    ("A;\t\tB", ["A", "\tB"]),
    ("  ;  ", []),
    ("A;\u0085", ["A", "\u0085"]),
    ("A \u2028", ["A \u2028"]),
]


def test_split_matches_java_rules(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(SPLIT_CASES)], "i int, s string")
    got = {r["i"]: r["names"] for r in df.select("i", split_researchers("s").alias("names")).collect()}
    for i, (_, want) in enumerate(SPLIT_CASES):
        assert got[i] == want, SPLIT_CASES[i]


def test_gate_bounds_and_reasons(spark):
    rows = [(1, 1), (150000, 150000), (0, 500), (500, 150001), (None, 5), (5, None), (-5, 10), (10, 0)]
    df = spark.createDataFrame(rows, "fsc_a int, ssc_a int")
    out = df.select(is_valid_scatter().alias("ok"), gate_reason().alias("why")).collect()
    assert [r["ok"] for r in out] == [True, True, False, False, False, False, False, False]
    assert [r["why"] for r in out] == [
        None, None, "fsc_a_range", "ssc_a_range", "fsc_a_null", "ssc_a_null", "fsc_a_range", "ssc_a_range",
    ]


def test_is_finite(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (float("inf"),), (float("-inf"),), (None,)], "x double")
    assert [r[0] for r in df.select(is_finite("x")).collect()] == [True, False, False, False, False]


def test_nearest_centroid_ties_and_unusable_points(spark):
    centres = [(2, (2.0, 0.0, 0.0)), (1, (0.0, 0.0, 0.0))]
    xs = [0.5, 1.5, 1.0, float("nan"), float("inf"), None]
    df = spark.createDataFrame([(x, 0.0, 0.0) for x in xs], "a double, b double, c double")
    got = [r[0] for r in df.select(nearest_centroid(["a", "b", "c"], centres)).collect()]
    assert got == [1, 2, 1, -1, -1, -1]


def test_nearest_centroid_with_no_centroids_is_noise(spark):
    df = spark.createDataFrame([(1.0, 1.0, 1.0)], "a double, b double, c double")
    assert df.select(nearest_centroid(["a", "b", "c"], [])).first()[0] == -1


def test_residuals_default_and_legacy(spark):
    df = spark.createDataFrame([(1.0, 4.0, 0.0), (4.0, 4.0, 0.0)], "a double, b double, c double")
    centre = (1.0, 4.0, 0.0)
    out = df.select(
        euclidean_distance(["a", "b", "c"], centre).alias("e"), legacy_residual(["a", "b", "c"], centre).alias("l")
    ).collect()
    assert [(r["e"], r["l"]) for r in out] == [(0.0, 3.0), (3.0, 0.0)]


def test_distance_is_computed_in_the_original_order(spark):
    p, c = (0.1, 0.7, 1e-3), (0.3, 0.2, 0.9)
    df = spark.createDataFrame([p], "a double, b double, c double")
    got = df.select(euclidean_distance(["a", "b", "c"], c)).first()[0]
    d = [x - y for x, y in zip(p, c)]
    assert got == math.sqrt(d[0] * d[0] + d[1] * d[1] + d[2] * d[2])


def test_packed_points_flatten_back(spark):
    from cytospark.operators.gating import flatten_points, marker_points

    rows = [(1.0, 2.0, 3.0), (None, float("inf"), 0.5)]
    packed = marker_points(spark.createDataFrame(rows, "ly6c double, cd11b double, sca1 double"))
    flat = flatten_points(packed.select(F.lit(7).alias("cluster_id"), "point"))
    assert flat.columns == ["cluster_id", "ly6c", "cd11b", "sca1"]
    assert sorted(map(tuple, flat.collect()), key=str) == sorted([(7, *r) for r in rows], key=str)
