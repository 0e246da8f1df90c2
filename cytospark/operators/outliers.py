"""Outlier scores and the per-cluster trim of the recluster job.

The trim keeps the ``ceil(keep * n)`` points of each cluster nearest to its
centroid. A plain window over each cluster would put a whole cluster, a fifth
of the data with k = 5, into one task. Instead the cut is found in three
scans that all stay distributed:

1. one aggregate per cluster: its size and an approximate quantile bracket
   ``[lo, hi]`` around the cut (mergeable sketches, map-side partial);
2. one aggregate that counts exactly how many points fall below and inside
   the bracket, which proves the bracket holds the cut (otherwise the whole
   cluster is ranked, so the answer is exact either way);
3. points below the bracket are kept as they stream by; only the band inside
   it is ranked. It mostly holds a small multiple of ``n / accuracy`` points,
   but more where many lie at one distance, so all tasks share the ranking.

Residual order puts NaN after every number and null after NaN.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cytospark.functions.geometry import euclidean_distance, legacy_residual, squared_distance
from cytospark.operators.ranking import numbered
from cytospark.schemas import CLUSTER_FEATURES, DEFAULT_KEEP

_INF = float("inf")
# Rank accuracy of the bracketing sketch: rank error at most n / accuracy.
BRACKET_ACCURACY = 100000


def centre_columns(features: Sequence[str] = CLUSTER_FEATURES) -> list[str]:
    return [f"c_{f}" for f in features]


def points_with_centroids(
    labelled: DataFrame,
    centroids: DataFrame,
    features: Sequence[str] = CLUSTER_FEATURES,
) -> DataFrame:
    """Pair each labelled point with its own cluster's centroid coordinates.

    Points whose id has no centroid (such as -1) drop out. The centroid table
    has one row per cluster and goes to every task, so the points stay where
    they are and a large cluster never meets in one task.
    """
    cs = centroids.select(
        F.col("cluster_id").cast("int").alias("cluster_id"),
        *[F.col(f).alias(c) for f, c in zip(features, centre_columns(features))],
    )
    return labelled.join(F.broadcast(cs), "cluster_id", "inner").select(
        "cluster_id", *features, *centre_columns(features)
    )


def euclidean_residuals(
    labelled: DataFrame, centroids: DataFrame, features: Sequence[str] = CLUSTER_FEATURES
) -> DataFrame:
    """Distance of every paired point to its own centroid, as ``residual``."""
    paired = points_with_centroids(labelled, centroids, features)
    return paired.select(
        "cluster_id",
        *features,
        euclidean_distance(features, centre_columns(features)).alias("residual"),
    )


def legacy_residuals(
    labelled: DataFrame, centroids: DataFrame, features: Sequence[str] = CLUSTER_FEATURES
) -> DataFrame:
    """The original outlier score, whose first term uses the centroid's second axis."""
    paired = points_with_centroids(labelled, centroids, features)
    centre = [F.col(c) for c in centre_columns(features)]
    return paired.select(
        "cluster_id", *features, legacy_residual(features, centre).alias("residual")
    )


def _order_value(value: Column) -> Column:
    """The residual as the sketch sees it: NaN and null fold into +infinity."""
    return F.when(value.isNull() | F.isnan(value), F.lit(_INF)).otherwise(value)


def _need(n: Column, keep: float) -> Column:
    """``ceil(keep * n)`` in double arithmetic."""
    return F.ceil(F.lit(float(keep)) * n.cast("double")).cast("long")


def _check_keep(keep: float) -> None:
    if not 0.0 < float(keep) <= 1.0:
        raise ValueError(f"keep must lie in (0, 1], got {keep}")


def cut_brackets(
    scored: DataFrame,
    keep: float = DEFAULT_KEEP,
    key: str = "cluster_id",
    value: str = "residual",
    accuracy: int = BRACKET_ACCURACY,
) -> DataFrame:
    """Per group: ``n``, ``need = ceil(keep * n)`` and a proven bracket of the cut.

    The result has one row per group with ``lo``, ``hi``, ``n_below`` (points
    whose order value is below ``lo``) and ``whole`` (true when the bracket
    could not be proven and the whole group must be ranked). Points with an
    order value below ``lo`` are certainly kept and points above ``hi``
    certainly dropped. The table has one row per group and is collected.
    """
    _check_keep(keep)
    spark = scored.sparkSession
    delta = 4.0 / accuracy
    lo_p, hi_p = max(0.0, keep - delta), min(1.0, keep + delta)
    ov = _order_value(F.col(value))
    stats = scored.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(ov, [lo_p, hi_p], accuracy).alias("q"),
    )
    stats = stats.select(
        key,
        "n",
        _need(F.col("n"), keep).alias("need"),
        F.col("q")[0].alias("lo"),
        F.col("q")[1].alias("hi"),
    )
    rows = stats.collect()
    key_type = scored.schema[key].dataType
    brackets = spark.createDataFrame(
        [(r[key], r["n"], r["need"], r["lo"], r["hi"]) for r in rows],
        T.StructType(
            [
                T.StructField(key, key_type),
                T.StructField("n", T.LongType()),
                T.StructField("need", T.LongType()),
                T.StructField("lo", T.DoubleType()),
                T.StructField("hi", T.DoubleType()),
            ]
        ),
    )
    j = scored.join(F.broadcast(brackets), key)
    checks = j.groupBy(key).agg(
        F.sum((ov < F.col("lo")).cast("long")).alias("n_below"),
        F.sum(((ov >= F.col("lo")) & (ov <= F.col("hi"))).cast("long")).alias("n_mid"),
    )
    proven = {
        r[key]: (r["n_below"], r["n_mid"]) for r in checks.collect()
    }
    out = []
    for r in rows:
        below, mid = proven.get(r[key], (0, 0))
        ok = below < r["need"] <= below + mid
        out.append(
            (r[key], r["n"], r["need"], r["lo"], r["hi"], below if ok else 0, not ok)
        )
    return spark.createDataFrame(
        out,
        T.StructType(
            list(brackets.schema.fields)
            + [
                T.StructField("n_below", T.LongType()),
                T.StructField("whole", T.BooleanType()),
            ]
        ),
    )


def _bands(scored: DataFrame, brackets: DataFrame, key: str, value: str):
    ov = _order_value(F.col(value))
    j = scored.join(F.broadcast(brackets), key)
    below = ~F.col("whole") & (ov < F.col("lo"))
    inside = F.col("whole") | ((ov >= F.col("lo")) & (ov <= F.col("hi")))
    return j, below, inside


def trim_outliers(
    scored: DataFrame,
    keep: float = DEFAULT_KEEP,
    key: str = "cluster_id",
    value: str = "residual",
    tiebreak: Sequence[str] = CLUSTER_FEATURES,
    accuracy: int = BRACKET_ACCURACY,
) -> DataFrame:
    """Keep exactly ``ceil(keep * n)`` rows per group with the smallest ``value``.

    Ties on ``value`` go to the smaller ``tiebreak`` columns in turn; rows
    still tied are interchangeable copies. Groups of 9 or fewer lose nothing
    at the default ``keep`` of 0.9.
    """
    cols = scored.columns
    brackets = cut_brackets(scored, keep, key, value, accuracy)
    j, below, inside = _bands(scored, brackets, key, value)
    kept_below = j.where(below).select(*cols)
    order = [F.col(c).asc_nulls_last() for c in (value, *tiebreak)]
    # Saturated markers put many points at one distance, or make them equal: the band may hold a large
    # part of a group. It is numbered over all tasks, equal points in any order.
    band = j.where(inside).select(*cols, (F.col("need") - F.col("n_below")).alias("_left"), F.rand(0).alias("_any"))
    kept_band = numbered(band, [key], [*order, F.col("_any")], "_rank").where("_rank < _left").select(*cols)
    return kept_below.unionByName(kept_band)


def smallest_residual_lists(trimmed: DataFrame, key: str = "cluster_id", value: str = "residual") -> DataFrame:
    """One row per group with its kept values as an ascending list (NaN last).

    The output holds a whole group's kept values in one row by definition, so
    it suits reports over few groups; pipelines use the trimmed rows instead.
    """
    return trimmed.groupBy(key).agg(
        F.array_sort(F.collect_list(value)).alias("residuals")
    )


def explode_residuals(lists: DataFrame, key: str = "cluster_id", value: str = "residuals") -> DataFrame:
    """Unnest per-group residual lists into one ``(key, residual)`` row per element.

    Repeated values stay repeated.
    """
    return lists.select(key, F.explode(value).alias("residual"))


def legacy_trim_copies(
    scored: DataFrame,
    keep: float = DEFAULT_KEEP,
    key: str = "cluster_id",
    value: str = "residual",
    accuracy: int = BRACKET_ACCURACY,
) -> DataFrame:
    """The original trim, with the number of ``copies`` it makes of each point.

    Per group, the first ``ceil(keep * n)`` values of the ascending score list
    are kept. Every kept copy of a value ``v`` then yields every point of the
    group whose score equals ``v`` (NaN equal to NaN), so ``m`` points sharing
    a score of which ``r`` copies are kept come with ``copies`` of ``r`` each.
    """
    cols = scored.columns
    brackets = cut_brackets(scored, keep, key, value, accuracy)
    values = scored.groupBy(key, value).agg(F.count(F.lit(1)).alias("_m"))
    j, below, inside = _bands(values, brackets, key, value)
    w = (
        Window.partitionBy(key)
        .orderBy(F.col(value).asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    before = F.coalesce(F.sum("_m").over(w), F.lit(0)) + F.col("n_below")
    band = (
        j.where(inside)
        .withColumn("_r", F.least(F.col("_m"), F.greatest(F.col("need") - before, F.lit(0))))
        .select(key, value, "_r")
    )
    copies = j.where(below).select(key, value, F.col("_m").alias("_r")).unionByName(band)
    copies = copies.where(F.col("_r") > 0)
    return scored.join(copies, [key, value], "inner").select(*cols, F.col("_r").alias("copies"))


def legacy_trim_join_back(
    scored: DataFrame,
    keep: float = DEFAULT_KEEP,
    key: str = "cluster_id",
    value: str = "residual",
    accuracy: int = BRACKET_ACCURACY,
) -> DataFrame:
    """The original trim's own output: ``legacy_trim_copies`` with a row for every copy."""
    kept = legacy_trim_copies(scored, keep, key, value, accuracy)
    return kept.withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop("copies")


def approx_residual_cut(
    scored: DataFrame,
    keep: float = DEFAULT_KEEP,
    key: str = "cluster_id",
    value: str = "residual",
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate value per group below which ``keep`` of its points lie.

    The cut's rank is within ``n / accuracy`` of ``ceil(keep * n)``; NaN
    values rank after all numbers, so a cut that falls among them is NaN.
    """
    _check_keep(keep)
    v = F.col(value)
    stats = scored.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.sum((v.isNull() | F.isnan(v)).cast("long")).alias("_nan"),
        F.percentile_approx(_order_value(v), float(keep), accuracy).alias("_q"),
    )
    cut = F.when(
        _need(F.col("n_points"), keep) > F.col("n_points") - F.col("_nan"), F.lit(float("nan"))
    ).otherwise(F.col("_q"))
    return stats.select(key, "n_points", cut.alias("cut"))


def nearest_to_centroid(
    scored: DataFrame,
    n: int = 5,
    key: str = "cluster_id",
    value: str = "residual",
    tiebreak: Sequence[str] = CLUSTER_FEATURES,
) -> DataFrame:
    """The ``n`` rows per group with the smallest ``value``, with their rank.

    The constant limit lets Spark cut each group to ``n`` rows per task before
    the shuffle, so a large cluster ships only ``n`` rows per task.
    """
    order = [F.col(value).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tiebreak]
    w = Window.partitionBy(key).orderBy(*order)
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(key, "rank", *tiebreak, value)
    )


def within_cluster_sse(
    labelled: DataFrame, centroids: DataFrame, features: Sequence[str] = CLUSTER_FEATURES
) -> DataFrame:
    """Per cluster and overall: points and sum of squared distances to the centroid.

    The overall row has a null cluster id.
    """
    paired = points_with_centroids(labelled, centroids, features)
    sq = squared_distance(features, centre_columns(features))
    per_cluster = paired.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n_points"), F.sum(sq).alias("sse"))
    # Only the clusters' rows are added up again for the overall one.
    return per_cluster.rollup("cluster_id").agg(F.sum("n_points").alias("n_points"), F.sum("sse").alias("sse"))
