"""Named queries over a folder of Parquet tables.

Every function takes a session and the folder holding the tables
(``measurements``, ``experiments``, ``sample_quotas``, ``labelled_points``,
``fitted_centroids``, ``initial_centroids``, ``uploads``) and returns a DataFrame.
Queries that must write (quarantine tables, exports, deduplicated copies)
write under a fresh folder in the session's shared folder and return what
they wrote, read back.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cytospark.operators import (
    acquisition,
    distributions,
    gating,
    kmeans,
    layout,
    outliers,
    populations,
    quality,
    ranking,
    stats,
    summary,
)
from cytospark.plans import jobs
from cytospark.schemas import CLUSTER_FEATURES, MEASUREMENT_SCHEMA
from cytospark.sources import tables
from cytospark.sources.csv import read_lines, read_points_csv, write_csv
from cytospark.sources.daily_load import load_uploads, read_ledger
from cytospark.sources.study_release import pack_studies, read_manifest

DEFAULT_SET = "k5_a"


def _measurements(spark, d):
    return tables.measurements(spark, d)


def _points(spark, d) -> DataFrame:
    return jobs.cluster_points(_measurements(spark, d))


def _init(spark, d, name=DEFAULT_SET) -> DataFrame:
    return kmeans.starting_centroids(tables.initial_centroids(spark, d), name)


def _report(result: kmeans.ClusterResult) -> DataFrame:
    return result.report.select(
        F.col("cluster_id").cast("int").alias("cluster_id"), "n_measurements", *CLUSTER_FEATURES
    )


# Summarize job and its pieces.


def researcher_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    return summary.researcher_totals(_measurements(spark, sf_dir), tables.experiments(spark, sf_dir))


def valid_counts_per_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    return summary.valid_counts_per_sample(_measurements(spark, sf_dir))


def researcher_sample_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return summary.researcher_sample_pairs(tables.experiments(spark, sf_dir))


def split_researcher_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    return summary.split_researcher_lists(tables.experiments(spark, sf_dir))


def sample_researcher_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    counts = summary.valid_counts_per_sample(_measurements(spark, sf_dir))
    pairs = summary.researcher_sample_pairs(tables.experiments(spark, sf_dir))
    return summary.sample_researcher_counts(counts, pairs)


def researcher_distinct_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    return summary.researcher_distinct_totals(_measurements(spark, sf_dir), tables.experiments(spark, sf_dir))


def researcher_totals_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    return summary.researcher_totals_by_month(_measurements(spark, sf_dir), tables.experiments(spark, sf_dir))


def researcher_top_samples(spark: SparkSession, sf_dir: str) -> DataFrame:
    return summary.researcher_top_samples(_measurements(spark, sf_dir), tables.experiments(spark, sf_dir))


# Gate and projections.


def valid_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    return gating.valid_events(_measurements(spark, sf_dir))


def gate_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rejected rows, written to a quarantine table and read back."""
    out = tables.fresh_output_dir(spark, "quarantine")
    gating.gate_rejects(_measurements(spark, sf_dir)).write.parquet(out)
    return spark.read.parquet(out)


def marker_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    return gating.marker_points(gating.valid_events(_measurements(spark, sf_dir)))


# Cluster job and its pieces.


def cluster_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _report(kmeans.cluster_report(_points(spark, sf_dir), _init(spark, sf_dir)))


def cluster_report_text_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    result = kmeans.cluster_report(_points(spark, sf_dir), _init(spark, sf_dir, "k12"), legacy_order=True)
    return _report(result)


def cluster_report_seeded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster job from 5 seeded centroids drawn inside the marker box [0, 5)."""
    return _report(kmeans.cluster_report(_points(spark, sf_dir), kmeans.seed_centroids(spark, 5)))


def starting_centroids(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _init(spark, sf_dir)


def kmeans_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    start = kmeans.collect_centres(_init(spark, sf_dir))
    fit = kmeans.kmeans_fit(_points(spark, sf_dir), start)
    return kmeans.centres_frame(spark, fit.centres)


def kmeans_labelled_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    result = kmeans.cluster_report(_points(spark, sf_dir), _init(spark, sf_dir))
    return result.labelled.select("cluster_id", *CLUSTER_FEATURES)


def kmeans_until_stable(spark: SparkSession, sf_dir: str) -> DataFrame:
    start = kmeans.collect_centres(_init(spark, sf_dir))
    fit = kmeans.kmeans_fit(_points(spark, sf_dir), start, rounds=100, until_stable=True)
    return kmeans.centres_frame(spark, fit.centres).withColumn("rounds", F.lit(int(fit.rounds)))


def _fit_sets(spark, sf_dir, sets):
    """Fit every starting set in ``sets`` on the same points, sharing each scan.

    The points are cached once; each round replicates them per set on the fly,
    so the cache holds one copy whatever the number of sets.
    """
    initial = tables.initial_centroids(spark, sf_dir).where(F.col("init_set").isin(list(sets)))
    start = kmeans.collect_centres(initial, group="init_set")
    start = {s: start.get(s, []) for s in sets}
    base = kmeans.round_points(_points(spark, sf_dir), CLUSTER_FEATURES)
    try:
        points = kmeans.replicate_per_set(base, sets)
        fit = kmeans.kmeans_fit(points, start, group="init_set", ready=True)
        costs = kmeans.fit_cost(points, fit.centres, group="init_set").collect()
    finally:
        base.unpersist()
    cost = spark.createDataFrame([(r["init_set"], r["sse"]) for r in costs], "init_set string, sse double")
    return fit, cost


def kmeans_cost_by_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    sets = ["k5_a", "k8", "k12"]
    fit, cost = _fit_sets(spark, sf_dir, sets)
    sizes = spark.createDataFrame(
        [(s, len(fit.centres.get(s, []))) for s in sets], "init_set string, n_centroids int"
    )
    return sizes.join(cost, "init_set", "left").select(
        "init_set", "n_centroids", F.coalesce("sse", F.lit(0.0)).alias("sse")
    )


def kmeans_multi_start(spark: SparkSession, sf_dir: str) -> DataFrame:
    sets = ["k5_a", "k5_b"]
    fit, cost = _fit_sets(spark, sf_dir, sets)
    costs = {r["init_set"]: r["sse"] for r in cost.collect()}
    best = min(sets, key=lambda s: (costs.get(s, 0.0), sets.index(s)))
    chosen = {None: fit.centres.get(best, [])}
    pts = _points(spark, sf_dir)
    labelled = kmeans.kmeans_label(pts, chosen)
    centroids = kmeans.centres_frame(spark, chosen)
    report = kmeans.join_sizes_centroids(kmeans.cluster_sizes(labelled), centroids)
    return report.select(
        F.lit(best).alias("init_set"),
        "cluster_id",
        "n_measurements",
        *CLUSTER_FEATURES,
        F.lit(float(costs.get(best, 0.0))).alias("sse"),
    )


def kmeans_per_tissue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One cluster report per source tissue, all tissues fitted in the same scans."""
    tissues = (
        tables.experiments(spark, sf_dir)
        .where(F.col("tissue").isNotNull())
        .select("sample_id", "tissue")
        .distinct()
    )
    points = gating.valid_events(_measurements(spark, sf_dir)).join(tissues, "sample_id").select(
        "tissue", *CLUSTER_FEATURES
    )
    init = kmeans.collect_centres(_init(spark, sf_dir))[None]
    names = [r["tissue"] for r in tissues.select("tissue").distinct().collect()]
    start = spark.createDataFrame(
        [(t, cid, *coords) for t in names for cid, coords in init],
        "tissue string, cluster_id int, ly6c double, cd11b double, sca1 double",
    )
    return kmeans.cluster_report(points, start, group="tissue").report


def cluster_then_recluster(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster, trim and cluster again in one run; hand-over without files."""
    init = _init(spark, sf_dir)
    first = kmeans.cluster_report(_points(spark, sf_dir), init)
    return _report(jobs.recluster_report(first.labelled, first.centroids, init))


# Recluster job and its pieces.


def _saved(spark, sf_dir):
    return tables.labelled_points(spark, sf_dir), tables.fitted_centroids(spark, sf_dir)


def recluster_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    labelled, centroids = _saved(spark, sf_dir)
    return _report(jobs.recluster_report(labelled, centroids, _init(spark, sf_dir)))


def recluster_report_legacy(spark: SparkSession, sf_dir: str) -> DataFrame:
    labelled, centroids = _saved(spark, sf_dir)
    return _report(jobs.recluster_report(labelled, centroids, _init(spark, sf_dir), legacy=True))


def points_with_centroids(spark: SparkSession, sf_dir: str) -> DataFrame:
    return outliers.points_with_centroids(*_saved(spark, sf_dir))


def euclidean_residuals(spark: SparkSession, sf_dir: str) -> DataFrame:
    return outliers.euclidean_residuals(*_saved(spark, sf_dir))


def legacy_residuals(spark: SparkSession, sf_dir: str) -> DataFrame:
    return outliers.legacy_residuals(*_saved(spark, sf_dir))


def trim_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return outliers.trim_outliers(outliers.euclidean_residuals(*_saved(spark, sf_dir)))


def kept_residual_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    return trim_outliers(spark, sf_dir).select("cluster_id", "residual")


def smallest_residual_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    return outliers.smallest_residual_lists(trim_outliers(spark, sf_dir))


def legacy_trim_join_back(spark: SparkSession, sf_dir: str) -> DataFrame:
    kept = outliers.legacy_trim_join_back(outliers.legacy_residuals(*_saved(spark, sf_dir)))
    return kept.withColumnRenamed("residual", "score")


def approx_residual_cut(spark: SparkSession, sf_dir: str) -> DataFrame:
    return outliers.approx_residual_cut(outliers.euclidean_residuals(*_saved(spark, sf_dir)))


def nearest_events_to_centroid(spark: SparkSession, sf_dir: str) -> DataFrame:
    return outliers.nearest_to_centroid(outliers.euclidean_residuals(*_saved(spark, sf_dir)))


def within_cluster_sse(spark: SparkSession, sf_dir: str) -> DataFrame:
    return outliers.within_cluster_sse(*_saved(spark, sf_dir))


def cluster_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stats.saved_cluster_sizes(tables.labelled_points(spark, sf_dir))


def cluster_sizes_with_centroids(spark: SparkSession, sf_dir: str) -> DataFrame:
    labelled, centroids = _saved(spark, sf_dir)
    return kmeans.join_sizes_centroids(stats.saved_cluster_sizes(labelled), centroids)


def cluster_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stats.cluster_means(tables.labelled_points(spark, sf_dir))


def nearest_centroid_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stats.nearest_centroid_labels(_measurements(spark, sf_dir), tables.fitted_centroids(spark, sf_dir))


def cluster_composition_per_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stats.cluster_composition_per_sample(_measurements(spark, sf_dir), tables.fitted_centroids(spark, sf_dir))


def cluster_composition_per_researcher(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stats.cluster_composition_per_researcher(
        _measurements(spark, sf_dir), tables.experiments(spark, sf_dir), tables.fitted_centroids(spark, sf_dir)
    )


def cluster_marker_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stats.cluster_marker_stats(_measurements(spark, sf_dir), tables.fitted_centroids(spark, sf_dir))


# Rankings and layout.


def lowest_scatter_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ranking.lowest_scatter_events(_measurements(spark, sf_dir))


def quota_downsample(spark: SparkSession, sf_dir: str) -> DataFrame:
    kept = ranking.quota_per_group(_measurements(spark, sf_dir), tables.sample_quotas(spark, sf_dir))
    return kept.select("sample_id", "event_no", "acquired_at")


def events_sorted_within_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    valid = gating.valid_events(_measurements(spark, sf_dir)).select(
        "sample_id", "event_no", "acquired_at", "fsc_a", "ssc_a"
    )
    return layout.sort_within_groups(valid, "sample_id", ["event_no", "acquired_at"])


def range_partitioned_samples(spark: SparkSession, sf_dir: str) -> DataFrame:
    rows = _measurements(spark, sf_dir).select("sample_id", "event_no")
    return layout.partition_by_range(rows, 16, "sample_id", descending=True)


def modulo_partitioned_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    return layout.partition_by_modulo(tables.labelled_points(spark, sf_dir), 4, "cluster_id")


# Quality and statistics.


def sample_qc_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.sample_qc_summary(_measurements(spark, sf_dir))


def unmatched_samples(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.unmatched_samples(_measurements(spark, sf_dir), tables.experiments(spark, sf_dir))


def duplicate_event_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.duplicate_event_rows(_measurements(spark, sf_dir))


def distinct_measurements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The deduplicated table, written under the shared folder and read back."""
    out = tables.fresh_output_dir(spark, "distinct-measurements")
    quality.distinct_measurements(_measurements(spark, sf_dir)).write.parquet(out)
    return spark.read.schema(MEASUREMENT_SCHEMA).parquet(out)


def conflicting_registrations(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.conflicting_registrations(tables.experiments(spark, sf_dir))


def researcher_name_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.researcher_name_variants(tables.experiments(spark, sf_dir))


def late_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Events uploaded after events of the same instrument that are over an hour newer."""
    return quality.late_arrivals(_measurements(spark, sf_dir), tables.uploads(spark, sf_dir))


def researcher_totals_canonical(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.researcher_totals_canonical(_measurements(spark, sf_dir), tables.experiments(spark, sf_dir))


def bead_cluster_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stats.bead_cluster_drift(_measurements(spark, sf_dir), tables.fitted_centroids(spark, sf_dir))


def daily_bead_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stats.daily_bead_summary(_measurements(spark, sf_dir))


def hourly_event_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stats.hourly_event_counts(_measurements(spark, sf_dir))


def marker_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stats.marker_histogram(_measurements(spark, sf_dir))


def approx_marker_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stats.approx_marker_quantiles(_measurements(spark, sf_dir))


def approx_distinct_samples_per_researcher(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stats.approx_distinct_samples_per_researcher(tables.experiments(spark, sf_dir))


# Sinks.


def labelled_points_csv_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the saved labelled points as one headerless CSV file, twice, and read it back.

    The second write overwrites the first in the folder this query made, so
    the folder holds one copy.
    """
    out = tables.fresh_output_dir(spark, "labelled-points-csv")
    labelled = tables.labelled_points(spark, sf_dir).select("cluster_id", *CLUSTER_FEATURES)
    write_csv(labelled, out, single_file=True)
    write_csv(labelled, out, single_file=True, mode="overwrite")
    return read_points_csv(spark, out)


def partitioned_event_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid events exported to a folder with one sub-folder per acquisition day."""
    from cytospark.sources.export import read_day_partitioned, write_day_partitioned

    out = tables.fresh_output_dir(spark, "events-by-day")
    write_day_partitioned(gating.valid_events(_measurements(spark, sf_dir)), out)
    return read_day_partitioned(spark, out)


def cluster_report_sorted_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster job's sorted report as it stands in its file, ids in text order."""
    result = kmeans.cluster_report(_points(spark, sf_dir), _init(spark, sf_dir, "k12"), legacy_order=True)
    report, in_order = (tables.fresh_output_dir(spark, name) for name in ("report", "report-sorted"))
    jobs.write_report(_report(result), report, in_order, legacy_order=True)
    fields = F.split("line", "\t")
    types = {"cluster_id": "int", "n_measurements": "bigint"} | dict.fromkeys(CLUSTER_FEATURES, "double")
    return read_lines(spark, in_order).select("line_no", "line", *[fields[i].cast(t).alias(c) for i, (c, t) in enumerate(types.items())])


def recluster_from_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The recluster job run on the files that the cluster job left."""
    init = _init(spark, sf_dir)
    points, centroids, report, in_order = (tables.fresh_output_dir(spark, n) for n in ("points", "centroids", "report", "report-sorted"))
    result = kmeans.cluster_report(_points(spark, sf_dir), init)
    jobs.write_clustering(result, points, centroids, mode="overwrite")
    jobs.write_report(_report(result), report, in_order, mode="overwrite")
    return _report(jobs.recluster(spark, points, centroids, report, in_order, init=init, overwrite=True))


def researcher_totals_rerun(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The summarize job run for the events up to 2025 and again for all: its sorted report's lines."""
    totals, report = (tables.fresh_output_dir(spark, n) for n in ("totals", "totals-sorted"))
    m, e = _measurements(spark, sf_dir), tables.experiments(spark, sf_dir)
    for part in (m.where(F.col("acquired_at") < F.lit("2026-01-01").cast("timestamp_ntz")), m):
        jobs.write_totals(summary.researcher_totals(part, e), totals, report, mode="overwrite")
    return read_lines(spark, report)


def daily_upload_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ledger after loading all uploaded runs, and the first day once more."""
    path = tables.fresh_output_dir(spark, "daily-load")
    m, uploads = _measurements(spark, sf_dir), tables.uploads(spark, sf_dir)
    load_uploads(m, uploads, path)
    first = read_ledger(spark, path).agg(F.min("load_day")).first()[0]
    if first is not None:
        load_uploads(m, uploads, path, day=first)
    return read_ledger(spark, path)


def population_response_by_treatment(spark: SparkSession, sf_dir: str) -> DataFrame:
    args = (f(spark, sf_dir) for f in (tables.measurements, tables.experiments, tables.fitted_centroids))
    return stats.population_response_by_treatment(*args)


def bead_corrected_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stats.bead_corrected_events(_measurements(spark, sf_dir))


def researcher_collaborations(spark: SparkSession, sf_dir: str) -> DataFrame:
    return summary.researcher_collaborations(_measurements(spark, sf_dir), tables.experiments(spark, sf_dir))


def recluster_population_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the points of each saved cluster spread over the recluster job's clusters."""
    labelled, centroids = _saved(spark, sf_dir)
    scored = tables.saved(outliers.euclidean_residuals(labelled, centroids), "scored-points")
    kept = tables.saved(outliers.trim_outliers(scored).select(F.col("cluster_id").alias("saved_cluster_id"), *CLUSTER_FEATURES), "trimmed-points")
    fit = kmeans.kmeans_fit(kept, kmeans.collect_centres(_init(spark, sf_dir)))
    moved = kmeans.kmeans_label(kept, fit.centres).where(F.col("cluster_id") != -1)
    counts = moved.groupBy("saved_cluster_id", F.col("cluster_id").cast("int").alias("new_cluster_id")).agg(F.count(F.lit(1)).alias("n_points"))
    whole = F.sum("n_points").over(Window.partitionBy("saved_cluster_id"))
    return counts.withColumn("fraction", F.col("n_points") / whole)


# Acquisition.


def acquisition_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return acquisition.acquisition_sessions(_measurements(spark, sf_dir))


def steady_acquisition_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cell events of steady stretches; those removed are written to a table of their own."""
    steady, unsteady = acquisition.steady_and_unsteady_events(_measurements(spark, sf_dir))
    tables.saved(unsteady, "unsteady-events")
    return steady


def overlapping_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return acquisition.overlapping_runs(_measurements(spark, sf_dir), tables.uploads(spark, sf_dir))


# Distributions and populations.


def quantile_normalised_markers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return distributions.quantile_normalised_markers(_measurements(spark, sf_dir))


def treatment_shift_test(spark: SparkSession, sf_dir: str) -> DataFrame:
    return distributions.treatment_shift_test(_measurements(spark, sf_dir), tables.experiments(spark, sf_dir))


def sample_phenotype_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts at cuts found in the data, which are written to a table first."""
    cells = gating.cell_events(_measurements(spark, sf_dir))
    return distributions.sample_phenotype_counts(cells, tables.saved(distributions.marker_cuts(cells), "marker-cuts"))


def density_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The report on dense regions; all points are written with their cluster."""
    report, labelled = populations.density_clusters(gating.finite_points(gating.valid_events(_measurements(spark, sf_dir))))
    tables.saved(labelled, "density-labelled-points")
    return report


def gaussian_mixture_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    return populations.gaussian_mixture_fit(gating.finite_points(gating.valid_events(_measurements(spark, sf_dir))), _init(spark, sf_dir))


def marker_principal_axes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return populations.marker_principal_axes(_measurements(spark, sf_dir))


def rare_population_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    return populations.rare_population_sample(_measurements(spark, sf_dir))


def study_release(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The manifest of all studies, packed for publication in folders of their own."""
    out = tables.fresh_output_dir(spark, "study-release")
    pack_studies(_measurements(spark, sf_dir), tables.experiments(spark, sf_dir), out)
    return read_manifest(spark, out)
