"""Reproducible k-means (Lloyd's algorithm) on DataFrames.

A round labels every point with its nearest centroid and moves each centroid
to the mean of its points. Centroids travel as literals inside the labelling
expression, so a round is one scan of the cached points plus a hash
aggregate whose map-side partial step leaves at most k rows per task; only
those k rows per fit come back to the driver. A centroid that labels no point
in a round is gone for good, and equal distances go to the lowest id.

Several independent fits can share the scans: ``group`` names a column that
splits the points into fits (a tissue, or a starting set after the points were
replicated per set), and every round then updates all of them at once.
"""

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cytospark.functions.geometry import (
    NOISE_ID,
    all_finite,
    nearest_centroid,
    squared_distance,
)
from cytospark.schemas import CLUSTER_FEATURES, DEFAULT_K, DEFAULT_ROUNDS
from cytospark.sources.tables import fresh_output_dir

# Centroids of one fit: ``[(cluster_id, (x1, x2, ...)), ...]``.
Centres = list[tuple[int, tuple[float, ...]]]
# Centroids of several fits, keyed by the value of the grouping column
# (``None`` when there is no grouping column).
CentreSets = dict[object, Centres]


def _check_positive(name: str, value: int) -> None:
    if int(value) < 1:
        raise ValueError(f"{name} must be at least 1, got {value}")


def collect_centres(
    centroids: DataFrame,
    features: Sequence[str] = CLUSTER_FEATURES,
    group: str | None = None,
) -> CentreSets:
    """Bring a centroid table to the driver as literal values.

    Only centroid tables go through here; they hold at most k rows per fit.
    """
    cols = ([group] if group else []) + ["cluster_id", *features]
    out: CentreSets = {}
    for row in centroids.select(*cols).collect():
        key = row[group] if group else None
        out.setdefault(key, []).append(
            (int(row["cluster_id"]), tuple(float(row[f]) for f in features))
        )
    for key in out:
        out[key].sort(key=lambda c: c[0])
    return out


def centres_frame(
    spark: SparkSession,
    centres: CentreSets,
    features: Sequence[str] = CLUSTER_FEATURES,
    group: str | None = None,
    group_type: T.DataType = T.StringType(),
) -> DataFrame:
    """A centroid table made from literal centroids (an inline table)."""
    fields = [T.StructField(group, group_type)] if group else []
    fields += [T.StructField("cluster_id", T.IntegerType())]
    fields += [T.StructField(f, T.DoubleType()) for f in features]
    rows = []
    for key, cs in centres.items():
        for cid, coords in cs:
            rows.append(([key] if group else []) + [int(cid), *map(float, coords)])
    return spark.createDataFrame(rows, T.StructType(fields))


def label_column(
    features: Sequence[str], centres: CentreSets, group: str | None = None, checked: bool = True
) -> Column:
    """Nearest-centroid id of each point, choosing the fit by ``group``.

    ``checked=False`` is for points already filtered to finite features.
    """
    if group is None:
        return nearest_centroid(features, centres.get(None, []), checked)
    expr = None
    for key, cs in centres.items():
        cond = F.col(group) == F.lit(key)
        e = nearest_centroid(features, cs, checked)
        expr = F.when(cond, e) if expr is None else expr.when(cond, e)
    return F.lit(NOISE_ID) if expr is None else expr.otherwise(F.lit(NOISE_ID))


def squared_distance_to_label(
    features: Sequence[str],
    centres: CentreSets,
    label: Column,
    group: str | None = None,
) -> Column:
    """Squared distance of each point to the centroid its label names."""
    expr = None
    for key, cs in centres.items():
        for cid, coords in cs:
            cond = label == F.lit(int(cid))
            if group is not None:
                cond = cond & (F.col(group) == F.lit(key))
            e = squared_distance(features, coords)
            expr = F.when(cond, e) if expr is None else expr.when(cond, e)
    return F.lit(None).cast("double") if expr is None else expr


def seed_centroids(
    spark: SparkSession,
    k: int = DEFAULT_K,
    lo: float = 0.0,
    hi: float = 5.0,
    seed: int = 42,
    features: Sequence[str] = CLUSTER_FEATURES,
) -> DataFrame:
    """``k`` starting centroids with ids 1..k drawn uniformly from ``[lo, hi)``.

    Each coordinate comes from the first 32 bits of ``md5("<seed>:<id>:<axis>")``,
    so the draw is the same on every run and every partitioning.
    """
    _check_positive("k", k)
    ids = spark.range(1, int(k) + 1).select(F.col("id").cast("int").alias("cluster_id"))
    cols = [F.col("cluster_id")]
    for axis, f in enumerate(features):
        digest = F.md5(
            F.concat_ws(":", F.lit(str(seed)), F.col("cluster_id").cast("string"), F.lit(str(axis)))
        )
        unit = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(2.0**32)
        cols.append((F.lit(float(lo)) + F.lit(float(hi - lo)) * unit).alias(f))
    return ids.select(*cols)


_ROUND_SETTINGS = {
    # The centroids are literals, so every round generates new code. Fused
    # (whole-stage) code for k distance terms takes several times longer to
    # compile than per-expression code, and both run equally fast on this one
    # projection and partial aggregate.
    "spark.sql.codegen.wholeStage": "false",
    # The map side leaves at most k rows per task, so one reducer suffices at
    # any scale and there is nothing for adaptive execution to re-plan.
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.adaptive.enabled": "false",
}


def round_points(points: DataFrame, columns: Sequence[str], features: Sequence[str] = CLUSTER_FEATURES) -> DataFrame:
    """The points with finite features, cached in a session that suits the rounds.

    They pass through the shared folder, because a DataFrame runs with the
    settings of the session that made it. The caller's session keeps its own.
    """
    finite = points.where(all_finite(features)).select(*columns)
    path = fresh_output_dir(points.sparkSession, "fit-points")
    finite.write.parquet(path)
    session = points.sparkSession.newSession()
    for name, value in _ROUND_SETTINGS.items():
        session.conf.set(name, value)
    return session.read.schema(finite.schema).parquet(path).persist(StorageLevel.MEMORY_AND_DISK)


def needs_checks(centres: CentreSets) -> bool:
    """True unless some centroid has a non-finite coordinate (then labels need checks)."""
    import math

    return not all(math.isfinite(v) for cs in centres.values() for _, coords in cs for v in coords)


class KMeansFit:
    """Result of a fit: final centroids per group and the rounds that were run."""

    def __init__(self, centres: CentreSets, rounds: int):
        self.centres = centres
        self.rounds = rounds


def kmeans_fit(
    points: DataFrame,
    init: CentreSets,
    rounds: int = DEFAULT_ROUNDS,
    features: Sequence[str] = CLUSTER_FEATURES,
    group: str | None = None,
    until_stable: bool = False,
    weight: str | None = None,
    ready: bool = False,
) -> KMeansFit:
    """Run Lloyd's algorithm for ``rounds`` rounds (no convergence test).

    Points with a null, NaN or infinite feature take no part. With
    ``until_stable`` the fit stops after the first round whose assignment
    equals the previous round's, with ``rounds`` as the limit. ``weight``
    names a column that says how many times each point counts. ``ready``
    points come from ``round_points`` and stay cached.
    """
    _check_positive("rounds", rounds)
    keys = [group] if group else []
    pts = points if ready else round_points(points, [*keys, *features, *([weight] if weight else [])], features)
    times = F.col(weight) if weight else F.lit(1)
    centres: CentreSets = {k: list(v) for k, v in init.items()}
    previous: CentreSets | None = None
    done = 0
    try:
        for _ in range(int(rounds)):
            label = label_column(features, centres, group, checked=needs_checks(centres))
            aggs = [F.sum(times).alias("_n")]
            aggs += [F.sum(F.col(f) * times if weight else f).alias(f"_s{i}") for i, f in enumerate(features)]
            if until_stable and previous is not None:
                moved = label != label_column(features, previous, group, checked=needs_checks(previous))
                aggs.append(F.sum(moved.cast("long")).alias("_moved"))
            rows = (
                pts.groupBy(*keys, label.alias("cluster_id"))
                .agg(*aggs)
                .where(F.col("cluster_id") != NOISE_ID)
                .collect()
            )
            updated: CentreSets = {}
            moved_total = 0
            for row in rows:
                key = row[group] if group else None
                n = row["_n"]
                means = tuple(row[f"_s{i}"] / n for i in range(len(features)))
                updated.setdefault(key, []).append((int(row["cluster_id"]), means))
                if until_stable and previous is not None:
                    moved_total += row["_moved"]
            for key in updated:
                updated[key].sort(key=lambda c: c[0])
            done += 1
            stable = until_stable and previous is not None and moved_total == 0
            previous, centres = centres, updated
            if stable:
                break
    finally:
        if not ready:
            pts.unpersist()
    return KMeansFit(centres, done)


def kmeans_label(
    points: DataFrame,
    centres: CentreSets,
    features: Sequence[str] = CLUSTER_FEATURES,
    group: str | None = None,
) -> DataFrame:
    """Add ``cluster_id``: the nearest final centroid, or -1 for a non-finite point."""
    return points.withColumn("cluster_id", label_column(features, centres, group))


def cluster_sizes(labelled: DataFrame, group: str | None = None) -> DataFrame:
    """Points per cluster id; -1 (points without a label) is left out."""
    keys = ([group] if group else []) + ["cluster_id"]
    return (
        labelled.where(F.col("cluster_id") != NOISE_ID)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_measurements"))
    )


def join_sizes_centroids(
    sizes: DataFrame,
    centroids: DataFrame,
    features: Sequence[str] = CLUSTER_FEATURES,
    group: str | None = None,
) -> DataFrame:
    """Attach centroid coordinates to cluster sizes; unmatched ids drop out."""
    keys = ([group] if group else []) + ["cluster_id"]
    return sizes.join(centroids, keys, "inner").select(
        *keys, "n_measurements", *features
    )


def sort_by_cluster_id(report: DataFrame, legacy: bool = False) -> DataFrame:
    """Ascending cluster id; ``legacy`` compares ids as text (1, 10, 2)."""
    key = F.col("cluster_id").cast("string") if legacy else F.col("cluster_id")
    return report.orderBy(key)


class ClusterResult:
    """The three outputs of one clustering run, all from the same fit."""

    def __init__(self, report: DataFrame, labelled: DataFrame, centroids: DataFrame, fit: KMeansFit):
        self.report = report
        self.labelled = labelled
        self.centroids = centroids
        self.fit = fit


def cluster_report(
    points: DataFrame,
    init: DataFrame,
    rounds: int = DEFAULT_ROUNDS,
    features: Sequence[str] = CLUSTER_FEATURES,
    group: str | None = None,
    legacy_order: bool = False,
    weight: str | None = None,
) -> ClusterResult:
    """Fit, label, count and report, in that order.

    ``points`` holds the feature columns (and ``group``, if given); points
    with non-finite features are labelled -1 and left out of fit and report.
    The report lists each final centroid that labels at least one point, with
    its size and its final coordinates. The finite points stay cached from the
    first round to the final count, which is one more aggregate of at most k
    rows per task; ``labelled`` is left lazy for callers that save it. With
    ``weight``, a column of whole numbers, each point counts that many times.
    """
    spark = points.sparkSession
    start = collect_centres(init, features, group)
    keys = [group] if group else []
    finite = round_points(points, [*keys, *features, *([weight] if weight else [])], features)
    try:
        fit = kmeans_fit(finite, start, rounds, features, group, weight=weight, ready=True)
        label = label_column(features, fit.centres, group, checked=needs_checks(fit.centres))
        sizes = (
            finite.groupBy(*keys, label.alias("cluster_id"))
            .agg(F.sum(weight or F.lit(1)).alias("n"))
            .where(F.col("cluster_id") != NOISE_ID)
            .collect()
        )
    finally:
        finite.unpersist()
    group_type = points.schema[group].dataType if group else T.StringType()
    centroids = centres_frame(spark, fit.centres, features, group, group_type)
    coords = {(k, cid): c for k, cs in fit.centres.items() for cid, c in cs}
    fields = [T.StructField(group, group_type)] if group else []
    fields += [T.StructField("cluster_id", T.IntegerType()), T.StructField("n_measurements", T.LongType())]
    fields += [T.StructField(f, T.DoubleType()) for f in features]
    rows = []
    for r in sizes:
        key = r[group] if group else None
        rows.append(([key] if group else []) + [int(r["cluster_id"]), int(r["n"]), *coords[(key, int(r["cluster_id"]))]])
    report = spark.createDataFrame(rows, T.StructType(fields))
    if group is None:
        report = sort_by_cluster_id(report, legacy_order)
    labelled = kmeans_label(points, fit.centres, features, group).select(*keys, "cluster_id", *features)
    return ClusterResult(report, labelled, centroids, fit)


def fit_cost(
    points: DataFrame,
    centres: CentreSets,
    features: Sequence[str] = CLUSTER_FEATURES,
    group: str | None = None,
) -> DataFrame:
    """Sum of squared distances of the finite points to their label's centroid."""
    keys = [group] if group else []
    labelled = points.where(all_finite(features)).withColumn(
        "_label", label_column(features, centres, group)
    )
    sq = squared_distance_to_label(features, centres, F.col("_label"), group)
    return labelled.groupBy(*keys).agg(F.sum(sq).alias("sse"))


def replicate_per_set(points: DataFrame, sets: Sequence[str], name: str = "init_set") -> DataFrame:
    """One copy of every point per starting set, so several fits share each scan."""
    return points.withColumn(name, F.explode(F.array(*[F.lit(s) for s in sets])))


def starting_centroids(initial: DataFrame, init_set: str) -> DataFrame:
    """The rows of one named starting set; an unknown name gives no rows."""
    return initial.where(F.col("init_set") == F.lit(init_set)).select(
        F.col("cluster_id").cast("int").alias("cluster_id"), *CLUSTER_FEATURES
    )
