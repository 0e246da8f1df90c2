"""The three batch jobs, file in and file out.

* ``summarize``: valid events per researcher, written unsorted as CSV and as a
  sorted tab-separated report.
* ``cluster``: k-means over three markers of the valid events; writes the
  report (unsorted CSV and sorted TSV), every labelled point and the final
  centroids, all from one fit.
* ``recluster``: reloads those labelled points and centroids, drops the
  farthest tenth of each cluster and clusters the rest again from a fresh
  start.

Run one from the command line, for example::

    python -m cytospark.plans.jobs summarize MEASUREMENTS EXPERIMENTS TOTALS REPORT
    python -m cytospark.plans.jobs cluster MEASUREMENTS REPORT SORTED POINTS CENTROIDS --k 5 --rounds 10
    python -m cytospark.plans.jobs recluster POINTS CENTROIDS REPORT SORTED --k 5 --rounds 10
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytospark.operators.gating import valid_events
from cytospark.operators.kmeans import ClusterResult, cluster_report, seed_centroids
from cytospark.operators.outliers import (
    euclidean_residuals,
    legacy_residuals,
    legacy_trim_copies,
    trim_outliers,
)
from cytospark.operators.summary import researcher_totals
from cytospark.schemas import (
    BOUNDS,
    CLUSTER_FEATURES,
    DEFAULT_K,
    DEFAULT_KEEP,
    DEFAULT_ROUNDS,
)
from cytospark.sources.csv import (
    MEASUREMENT_CLUSTER_MASK,
    MEASUREMENT_SCATTER_MASK,
    read_experiments_csv,
    read_measurements_csv,
    read_points_csv,
    write_csv,
    write_sorted_tsv,
)
from cytospark.sources.tables import saved


def _check_positive(name: str, value: int) -> None:
    if int(value) < 1:
        raise ValueError(f"{name} must be at least 1, got {value}")


def _write_mode(spark: SparkSession, overwrite: bool, *outputs: str) -> str:
    """The write mode, after making sure that no output is in the way of hours of work."""
    if len(set(outputs)) < len(outputs):
        raise ValueError("every output needs a location of its own")
    if overwrite:
        return "overwrite"
    for path in outputs:
        place = spark._jvm.org.apache.hadoop.fs.Path(path)
        if place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place):
            raise FileExistsError(f"{path} exists; ask for overwriting to replace it")
    return "errorifexists"


def summarize(
    spark: SparkSession,
    measurements_path: str,
    experiments_path: str,
    totals_out: str,
    report_out: str,
    bounds=BOUNDS,
    overwrite: bool = False,
) -> DataFrame:
    """Researcher totals from the two CSV exports, written twice.

    ``totals_out`` gets headerless ``researcher,n_measurements`` lines in no
    particular order; ``report_out`` the same rows tab-separated, largest
    total first. Existing outputs stop the job before it starts, unless
    ``overwrite`` replaces them. Returns the totals.
    """
    mode = _write_mode(spark, overwrite, totals_out, report_out)
    m = read_measurements_csv(spark, measurements_path, mask=MEASUREMENT_SCATTER_MASK)
    e = read_experiments_csv(spark, experiments_path)
    return write_totals(researcher_totals(m, e, bounds), totals_out, report_out, mode)


def write_totals(totals: DataFrame, totals_out: str, report_out: str, mode: str = "errorifexists") -> DataFrame:
    """Write researcher totals unsorted as CSV and sorted as TSV, computing them once."""
    totals = saved(totals, "researcher-totals")
    write_csv(totals, totals_out, mode=mode)
    write_sorted_tsv(totals, report_out, [F.desc("n_measurements"), F.asc("researcher")], mode=mode)
    return totals


def cluster_points(measurements: DataFrame, bounds=BOUNDS, features: Sequence[str] = CLUSTER_FEATURES) -> DataFrame:
    """The clustering markers of the valid events; repeats are separate points."""
    return valid_events(measurements, bounds).select(*features)


def cluster(
    spark: SparkSession,
    measurements_path: str,
    report_out: str,
    report_sorted_out: str,
    labelled_out: str,
    centroids_out: str,
    k: int = DEFAULT_K,
    rounds: int = DEFAULT_ROUNDS,
    init: DataFrame | None = None,
    seed: int = 42,
    legacy_order: bool = False,
    bounds=BOUNDS,
    overwrite: bool = False,
) -> ClusterResult:
    """The cluster job over the instrument's CSV export.

    Starts from ``init`` or, by default, from ``k`` seeded centroids in the
    marker box. Writes the report, every labelled point (-1 included) and the
    final centroids as headerless CSV, and the report sorted by cluster id
    (as text with ``legacy_order``) as TSV. Existing outputs stop the job
    before it starts, unless ``overwrite`` replaces them.
    """
    _check_positive("k", k)
    _check_positive("rounds", rounds)
    mode = _write_mode(spark, overwrite, report_out, report_sorted_out, labelled_out, centroids_out)
    m = read_measurements_csv(spark, measurements_path, mask=MEASUREMENT_CLUSTER_MASK)
    start = init if init is not None else seed_centroids(spark, k, seed=seed)
    result = cluster_report(cluster_points(m, bounds), start, rounds, legacy_order=legacy_order)
    write_clustering(result, labelled_out, centroids_out, mode)
    write_report(result.report, report_out, report_sorted_out, legacy_order, mode)
    return result


def write_clustering(result: ClusterResult, labelled_out: str, centroids_out: str, mode: str = "errorifexists") -> None:
    """Write what the recluster job takes over: every labelled point and the final centroids."""
    write_csv(result.labelled.select("cluster_id", *CLUSTER_FEATURES), labelled_out, mode=mode)
    write_csv(result.centroids, centroids_out, mode=mode)


def write_report(
    report: DataFrame, report_out: str, report_sorted_out: str, legacy_order: bool = False, mode: str = "errorifexists"
) -> None:
    """Write a cluster report unsorted as CSV and sorted by cluster id as TSV."""
    write_csv(report, report_out, mode=mode)
    key = F.col("cluster_id").cast("string") if legacy_order else F.col("cluster_id")
    write_sorted_tsv(report, report_sorted_out, [key], mode=mode)


def recluster_points(
    labelled: DataFrame,
    centroids: DataFrame,
    keep: float = DEFAULT_KEEP,
    legacy: bool = False,
    features: Sequence[str] = CLUSTER_FEATURES,
) -> DataFrame:
    """The points the recluster job fits, each cluster without its farthest tenth, with ``copies``.

    By default each cluster keeps exactly ``ceil(keep * n)`` points by
    Euclidean distance to its centroid, ties broken by coordinates. With
    ``legacy`` the original score (wrong axis) and its duplicate-producing
    join-back are used instead; a repeated point is one row with its number
    of copies. The trim reads its scores several times, so they are written to
    the shared folder once.
    """
    score = legacy_residuals if legacy else euclidean_residuals
    scored = saved(score(labelled, centroids, features), "scored-points")
    if legacy:
        return legacy_trim_copies(scored, keep).select(*features, "copies")
    return trim_outliers(scored, keep).select(*features, F.lit(1).cast("long").alias("copies"))


def recluster_report(
    labelled: DataFrame,
    centroids: DataFrame,
    init: DataFrame,
    rounds: int = DEFAULT_ROUNDS,
    keep: float = DEFAULT_KEEP,
    legacy: bool = False,
) -> ClusterResult:
    """Trim, then fit again from ``init`` and report; ids are unrelated to the saved ones."""
    points = recluster_points(labelled, centroids, keep, legacy)
    return cluster_report(points, init, rounds, legacy_order=legacy, weight="copies" if legacy else None)


def recluster(
    spark: SparkSession,
    labelled_path: str,
    centroids_path: str,
    report_out: str,
    report_sorted_out: str,
    k: int = DEFAULT_K,
    rounds: int = DEFAULT_ROUNDS,
    init: DataFrame | None = None,
    keep: float = DEFAULT_KEEP,
    legacy: bool = False,
    seed: int = 42,
    overwrite: bool = False,
) -> ClusterResult:
    """The recluster job over the cluster job's headerless CSV outputs.

    Existing outputs stop the job before it starts, unless ``overwrite``
    replaces them.
    """
    _check_positive("k", k)
    _check_positive("rounds", rounds)
    mode = _write_mode(spark, overwrite, report_out, report_sorted_out)
    labelled = read_points_csv(spark, labelled_path)
    centroids = read_points_csv(spark, centroids_path)
    start = init if init is not None else seed_centroids(spark, k, seed=seed)
    result = recluster_report(labelled, centroids, start, rounds, keep, legacy)
    write_report(result.report, report_out, report_sorted_out, legacy, mode)
    return result


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cytospark.plans.jobs", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="job", required=True)
    s = sub.add_parser("summarize", help="valid events per researcher")
    s.add_argument("measurements")
    s.add_argument("experiments")
    s.add_argument("totals_out")
    s.add_argument("report_out")
    c = sub.add_parser("cluster", help="k-means over the valid events")
    c.add_argument("measurements")
    c.add_argument("report_out")
    c.add_argument("report_sorted_out")
    c.add_argument("labelled_out")
    c.add_argument("centroids_out")
    r = sub.add_parser("recluster", help="trim each cluster and cluster again")
    r.add_argument("labelled")
    r.add_argument("centroids")
    r.add_argument("report_out")
    r.add_argument("report_sorted_out")
    r.add_argument("--keep", type=float, default=DEFAULT_KEEP)
    r.add_argument("--legacy", action="store_true")
    c.add_argument("--text-order", action="store_true", help="sort cluster ids as text (1, 10, 2)")
    for p in (s, c, r):
        p.add_argument("--overwrite", action="store_true", help="replace existing outputs")
    for p in (c, r):
        p.add_argument("--k", type=int, default=DEFAULT_K)
        p.add_argument("--rounds", type=int, default=DEFAULT_ROUNDS)
        p.add_argument("--seed", type=int, default=42)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"cytospark-{args.job}").getOrCreate()
    if args.job == "summarize":
        summarize(spark, args.measurements, args.experiments, args.totals_out, args.report_out, overwrite=args.overwrite)
    elif args.job == "cluster":
        cluster(
            spark, args.measurements, args.report_out, args.report_sorted_out,
            args.labelled_out, args.centroids_out, k=args.k, rounds=args.rounds, seed=args.seed,
            legacy_order=args.text_order, overwrite=args.overwrite,
        )
    else:
        recluster(
            spark, args.labelled, args.centroids, args.report_out, args.report_sorted_out,
            k=args.k, rounds=args.rounds, keep=args.keep, legacy=args.legacy, seed=args.seed,
            overwrite=args.overwrite,
        )


if __name__ == "__main__":
    main()
