"""Cell populations without hard borders: dense regions, mixtures, axes of variation, samples that keep rare cells."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cytospark.functions.geometry import all_finite
from cytospark.operators.gating import cell_events
from cytospark.operators.ranking import bottom_n_per_group
from cytospark.schemas import BOUNDS, CLUSTER_FEATURES, MARKERS
from cytospark.sources.tables import saved

CUBE_SIDE = 0.25


def _cube(features: Sequence[str], side: float = CUBE_SIDE) -> list:
    return [F.floor(F.col(c) / side).alias(f"cube_{c}") for c in features]


def connected_cubes(cubes: Sequence[tuple[int, ...]]) -> list[list[tuple[int, ...]]]:
    """Groups of cubes linked by common faces."""
    left, groups = set(cubes), []
    while left:
        group = [left.pop()]
        for cube in group:
            for axis in range(len(cube)):
                for step in (-1, 1):
                    beside = (*cube[:axis], cube[axis] + step, *cube[axis + 1 :])
                    if beside in left:
                        left.remove(beside)
                        group.append(beside)
        groups.append(group)
    return groups


def density_clusters(points: DataFrame, features: Sequence[str] = CLUSTER_FEATURES, least_part: int = 2000) -> tuple[DataFrame, DataFrame]:
    """Clusters of any shape: connected cubes that each hold one in ``least_part`` points or more.

    Returns a report (``cluster_id``, ``n_measurements`` and the means of the ``features``) and all points
    with their ``cluster_id``. Clusters are numbered from 1 by falling size, ties by their first cube;
    points elsewhere are noise with id 0. At most ``least_part`` cubes can be dense, so linking them is
    a small step on the driver.
    """
    spark, cube = points.sparkSession, [f"cube_{c}" for c in features]
    sums = [F.sum(c).alias(c) for c in features]
    cubes = saved(points.groupBy(*_cube(features)).agg(F.count("*").alias("n"), *sums), "cubes")
    n_points = cubes.agg(F.sum("n")).first()[0] or 0
    dense = {tuple(r[c] for c in cube): r["n"] for r in cubes.where(F.col("n") * least_part >= n_points).collect()}
    groups = sorted(connected_cubes(list(dense)), key=lambda g: (-sum(dense[c] for c in g), min(g)))
    schema = T.StructType([T.StructField(c, T.LongType()) for c in cube] + [T.StructField("cluster_id", T.IntegerType())])
    ids = spark.createDataFrame([(*c, i) for i, g in enumerate(groups, 1) for c in g], schema)
    cluster = F.coalesce("cluster_id", F.lit(0)).alias("cluster_id")
    report = cubes.join(ids, cube, "left").groupBy(cluster).agg(F.sum("n").alias("n_measurements"), *sums)
    report = report.select("cluster_id", "n_measurements", *((F.col(c) / F.col("n_measurements")).alias(c) for c in features))
    labelled = points.select("*", *_cube(features)).join(ids, cube, "left").select(cluster, *points.columns)
    return report, labelled


def _shared_sums(weights: np.ndarray, means: np.ndarray, covariances: np.ndarray):
    """Each batch's sums for the next round: shares, and first and second moments around the old means."""
    used = np.flatnonzero(weights > 0)
    inverse = np.linalg.inv(covariances[used])
    start = np.log(weights[used]) - 0.5 * np.linalg.slogdet(covariances[used])[1]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(weights), 1 + means.shape[1] + means.shape[1] ** 2))
        for batch in batches:
            x = np.stack([c.to_numpy() for c in batch.columns], axis=1)
            off = x[:, None] - means[used]
            log = start - 0.5 * np.einsum("pki,kij,pkj->pk", off, inverse, off)
            share = np.exp(log - log.max(axis=1, initial=-np.inf, keepdims=True))
            share /= share.sum(axis=1, keepdims=True)
            total[used, 0] += share.sum(axis=0)
            total[used, 1 : 1 + x.shape[1]] += np.einsum("pk,pki->ki", share, off)
            total[used, 1 + x.shape[1] :] += np.einsum("pk,pki,pkj->kij", share, off, off).reshape(len(used), -1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total))], ["component", "sums"])

    return work


def gaussian_mixture_fit(
    points: DataFrame, centroids: DataFrame, rounds: int = 10, features: Sequence[str] = CLUSTER_FEATURES, ridge: float = 1e-6
) -> DataFrame:
    """Fit a mixture of normal distributions to ``points``, one component for each of ``centroids``.

    Components start at the centroids with unit covariance and equal weights. A round is one scan, of
    which a task returns a few sums. Returns ``cluster_id``, ``weight``, the mean, variances (``var_``) and
    covariances (``cov_``). A component that no point has a share in keeps its shape with weight 0.
    Without points there are no rounds.
    """
    start = centroids.select(F.col("cluster_id").cast("int"), *features).orderBy("cluster_id").collect()
    n = len(features)
    means = np.array([r[1:] for r in start], float).reshape(-1, n)
    weights, covariances = np.full(len(start), 1 / max(1, len(start))), np.tile(np.eye(n), (len(start), 1, 1))
    points = saved(points.select(*(F.col(c).cast("double").alias(c) for c in features)), "mixture-points")
    for _ in range(rounds):
        parts = points.mapInArrow(_shared_sums(weights, means, covariances), "component long, sums array<double>")
        place = parts.select("component", F.posexplode("sums").alias("i", "v")).groupBy("component", "i").agg(F.sum("v").alias("v"))
        total = np.zeros((len(start), 1 + n + n * n))
        for r in place.collect():  # a few numbers for each component
            total[r["component"], r["i"]] = r["v"]
        if not total[:, 0].sum():
            break
        weights = total[:, 0] / total[:, 0].sum()
        for k in np.flatnonzero(weights > 0):
            moved = total[k, 1 : 1 + n] / total[k, 0]
            covariances[k] = total[k, 1 + n :].reshape(n, n) / total[k, 0] - np.outer(moved, moved) + ridge * np.eye(n)
            means[k] += moved
    pairs = [(i, j) for i in range(n) for j in range(i + 1, n)]
    names = ["weight", *features, *(f"var_{c}" for c in features), *(f"cov_{features[i]}_{features[j]}" for i, j in pairs)]
    rows = [
        (r[0], float(w), *map(float, m), *map(float, np.diag(c)), *(float(c[i, j]) for i, j in pairs))
        for r, w, m, c in zip(start, weights, means, covariances, strict=True)
    ]
    return points.sparkSession.createDataFrame(rows, ", ".join(["cluster_id int", *(f"`{c}` double" for c in names)]))


def principal_axes(spark: SparkSession, covariance: np.ndarray, names: Sequence[str]) -> DataFrame:
    """Unit eigenvectors of a covariance matrix by falling variance, the largest component positive."""
    variances, axes = np.linalg.eigh(covariance)
    variances = np.maximum(variances, 0)
    rows = []
    for i, k in enumerate(np.argsort(-variances, kind="stable"), 1):
        axis = axes[:, k] * np.sign(axes[np.argmax(np.abs(axes[:, k])), k])
        rows.append((i, float(variances[k]), float(variances[k] / variances.sum()) if variances.any() else None, *map(float, axis)))
    return spark.createDataFrame(rows, ", ".join(["axis int, variance double, share double", *(f"`{c}` double" for c in names)]))


def marker_principal_axes(measurements: DataFrame, markers: Sequence[str] = MARKERS, bounds=BOUNDS) -> DataFrame:
    """The main directions in which cells vary over ``markers``, and each one's share of the variance.

    One scan returns the covariance matrix. With fewer than two usable events there are no axes.
    """
    cells = cell_events(measurements, bounds=bounds).where(all_finite(markers))
    pairs = [(i, j) for i in range(len(markers)) for j in range(i, len(markers))]
    row = cells.agg(F.count("*"), *(F.covar_samp(markers[i], markers[j]) for i, j in pairs)).first()
    covariance = np.zeros((len(markers), len(markers)))
    if row[0] > 1:
        for (i, j), v in zip(pairs, row[1:], strict=True):
            covariance[i, j] = covariance[j, i] = v
    axes = principal_axes(measurements.sparkSession, covariance, markers)
    return axes if row[0] > 1 else axes.limit(0)


def rare_population_sample(
    measurements: DataFrame, seed: int = 0, features: Sequence[str] = CLUSTER_FEATURES, side: float = CUBE_SIDE, bounds=BOUNDS
) -> DataFrame:
    """A sample of cell events that thins out common cells and keeps rare ones.

    Of the ``n`` events in a cube of marker space the square root of ``n``, rounded up, are drawn, each
    with the ``weight`` that restores the true proportions. An event's lot comes from its values, the
    number of its copy and the ``seed``, so the same events give the same sample in any order.
    """
    columns = ["sample_id", "event_no", "acquired_at", *features]
    cells = cell_events(measurements, bounds=bounds).where(all_finite(features))
    copies = cells.groupBy(*columns).agg(F.count("*").alias("copies"))
    drawn_from = copies.select(*columns, *_cube(features, side), F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy"))
    lot = F.pmod(F.xxhash64(F.lit(seed), *columns, "copy"), F.lit(1 << 52)) / float(1 << 52)
    drawn_from = saved(drawn_from.withColumn("lot", lot), "lots")
    cube = [f"cube_{c}" for c in features]
    root = F.floor(F.sqrt("n"))
    sizes = drawn_from.groupBy(*cube).agg(F.count("*").alias("n"))
    sizes = sizes.withColumn("k", root + (root * root < F.col("n")).cast("long"))
    # Lots up to this almost surely hold the k lowest; where they don't, all of the cube's lots compete.
    enough = (F.col("k") + 8 * F.sqrt("k") + 20) / F.col("n")
    sizes = saved(sizes.withColumn("enough", enough), "cube-sizes")
    low = drawn_from.join(sizes, cube).groupBy(*cube).agg(F.count_if(F.col("lot") <= F.col("enough")).alias("n_low"))
    sizes = sizes.join(low, cube).withColumn("enough", F.when(F.col("n_low") < F.col("k"), 1.0).otherwise(F.col("enough")))
    running = drawn_from.join(sizes, cube).where("lot <= enough").withColumn("_cube", F.struct(*cube))
    ranked = bottom_n_per_group(running, "_cube", ["lot", *columns, "copy"], (1 << 31) - 1)
    return ranked.where("rank <= k").select(*columns, (F.col("n") / F.col("k")).alias("weight"))
