"""Descriptive statistics of events and clusters.

Wide statistics are computed in one aggregate with one column per marker and
unpivoted afterwards, so the unpivot touches the small result rather than
multiplying the events.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cytospark.functions.geometry import all_finite, is_finite
from cytospark.operators.gating import valid_events
from cytospark.operators.kmeans import collect_centres, label_column
from cytospark.operators.summary import researcher_sample_pairs
from cytospark.schemas import BOUNDS, CLUSTER_FEATURES, MARKERS


def _finite(c: str):
    return F.when(is_finite(c), F.col(c))


def unpivot_stats(df: DataFrame, keys: Sequence[str], markers: Sequence[str], stats: Sequence[str]) -> DataFrame:
    """Turn columns ``<stat>_<marker>`` into rows ``(keys..., marker, stats...)``."""
    rows = F.array(
        *[
            F.struct(F.lit(m).alias("marker"), *[F.col(f"{s}_{m}").alias(s) for s in stats])
            for m in markers
        ]
    )
    return df.select(*keys, F.explode(rows).alias("_s")).select(*keys, "_s.*")


def label_with_centroids(
    events: DataFrame, centroids: DataFrame, features: Sequence[str] = CLUSTER_FEATURES
) -> DataFrame:
    """Add ``cluster_id``: the nearest saved centroid, or -1 for unusable markers."""
    centres = collect_centres(centroids, features)
    return events.withColumn("cluster_id", label_column(features, centres))


def nearest_centroid_labels(measurements: DataFrame, centroids: DataFrame, bounds=BOUNDS) -> DataFrame:
    labelled = label_with_centroids(valid_events(measurements, bounds), centroids)
    return labelled.select("sample_id", "event_no", "acquired_at", "cluster_id")


def cluster_marker_stats(
    measurements: DataFrame,
    centroids: DataFrame,
    markers: Sequence[str] = MARKERS,
    bounds=BOUNDS,
) -> DataFrame:
    """Per saved cluster and marker: finite count, mean, sample stddev, min, max."""
    labelled = label_with_centroids(
        valid_events(measurements, bounds).where(all_finite(CLUSTER_FEATURES)), centroids
    )
    aggs = []
    for m in markers:
        v = _finite(m)
        aggs += [
            F.count(v).alias(f"n_{m}"),
            F.avg(v).alias(f"mean_{m}"),
            F.stddev_samp(v).alias(f"stddev_{m}"),
            F.min(v).alias(f"min_{m}"),
            F.max(v).alias(f"max_{m}"),
        ]
    wide = labelled.groupBy("cluster_id").agg(*aggs)
    return unpivot_stats(wide, ["cluster_id"], markers, ["n", "mean", "stddev", "min", "max"])


def marker_histogram(
    measurements: DataFrame, markers: Sequence[str] = MARKERS, width: float = 0.25, bounds=BOUNDS
) -> DataFrame:
    """Counts of finite marker values in fixed bins starting at ``floor(v / width) * width``."""
    values = F.array(
        *[F.struct(F.lit(m).alias("marker"), _finite(m).alias("v")) for m in markers]
    )
    per_value = (
        valid_events(measurements, bounds)
        .select(F.explode(values).alias("_m"))
        .select("_m.marker", "_m.v")
        .where(F.col("v").isNotNull())
    )
    scale = 1.0 / width
    bin_start = F.floor(F.col("v") * F.lit(scale)).cast("double") / F.lit(scale)
    return per_value.groupBy("marker", bin_start.alias("bin_start")).agg(
        F.count(F.lit(1)).alias("n_events")
    )


def approx_marker_quantiles(
    measurements: DataFrame,
    markers: Sequence[str] = CLUSTER_FEATURES,
    accuracy: int = 10000,
    bounds=BOUNDS,
) -> DataFrame:
    """Approximate median and 90th percentile of each marker per sample.

    The quantile sketches merge map-side, so a hot sample costs one sketch
    per task. Ranks are within ``n / accuracy`` of the exact ones.
    """
    aggs = []
    for m in markers:
        v = _finite(m)
        aggs += [
            F.count(v).alias(f"n_{m}"),
            F.percentile_approx(v, [0.5, 0.9], accuracy).alias(f"q_{m}"),
        ]
    wide = valid_events(measurements, bounds).groupBy("sample_id").agg(*aggs)
    for m in markers:
        wide = wide.withColumn(f"p50_{m}", F.col(f"q_{m}")[0]).withColumn(
            f"p90_{m}", F.col(f"q_{m}")[1]
        )
    long = unpivot_stats(wide, ["sample_id"], markers, ["n", "p50", "p90"])
    return long.where(F.col("n") > 0)


def approx_distinct_samples_per_researcher(experiments: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Approximate number of distinct samples each researcher is listed on.

    A theta sketch per researcher merges map-side, so a researcher on a third
    of all samples ships one sketch per task instead of its pairs. It counts
    exactly up to ``2 ** lg_entries`` distinct samples and estimates beyond,
    with a relative standard error of about ``2 ** (-lg_entries / 2)``. Ids are
    hashed first, because sketches skip empty strings.
    """
    pairs = researcher_sample_pairs(experiments)
    return pairs.groupBy("researcher").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(F.xxhash64("sample_id"), lg_entries))
        .cast("long")
        .alias("n_samples")
    )


def daily_bead_summary(measurements: DataFrame, bead_well: str = "QC", bounds=BOUNDS) -> DataFrame:
    """Daily count and mean clustering markers of the calibration bead events."""
    beads = valid_events(measurements, bounds).where(F.col("well") == F.lit(bead_well))
    return beads.groupBy(F.to_date("acquired_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_events"),
        *[F.avg(_finite(m)).alias(m) for m in CLUSTER_FEATURES],
    )


def bead_cluster_drift(measurements: DataFrame, centroids: DataFrame, bead_well: str = "QC", bounds=BOUNDS) -> DataFrame:
    """Daily share of the calibration bead events falling into each saved cluster.

    Beads should land in the same cluster every day; a share moving between
    clusters shows the instrument drifting in the space the clusters live in.
    """
    beads = valid_events(measurements, bounds).where(F.col("well") == F.lit(bead_well))
    counts = (
        label_with_centroids(beads, centroids)
        .groupBy(F.to_date("acquired_at").alias("day"), "cluster_id")
        .agg(F.count(F.lit(1)).alias("n_events"))
    )
    total = F.sum("n_events").over(Window.partitionBy("day"))
    return counts.withColumn("fraction", F.col("n_events") / total)


def hourly_event_counts(measurements: DataFrame, bounds=BOUNDS) -> DataFrame:
    """Valid events per sample per one-hour tumbling window of acquisition time."""
    return (
        valid_events(measurements, bounds)
        .groupBy("sample_id", F.window("acquired_at", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("n_events"))
        .select("sample_id", F.col("w.start").alias("window_start"), "n_events")
    )


def cluster_composition_per_sample(measurements: DataFrame, centroids: DataFrame, bounds=BOUNDS) -> DataFrame:
    """Share of each sample's valid events falling into each saved cluster (-1 included)."""
    counts = (
        label_with_centroids(valid_events(measurements, bounds), centroids)
        .groupBy("sample_id", "cluster_id")
        .agg(F.count(F.lit(1)).alias("n_events"))
    )
    total = F.sum("n_events").over(Window.partitionBy("sample_id"))
    return counts.withColumn("fraction", F.col("n_events") / total)


def cluster_composition_per_researcher(
    measurements: DataFrame, experiments: DataFrame, centroids: DataFrame, bounds=BOUNDS
) -> DataFrame:
    """Share of each researcher's valid events falling into each saved cluster.

    Events are counted per (sample, cluster) first, so the join to the
    researcher pairs sees at most k + 1 rows per sample.
    """
    counts = (
        label_with_centroids(valid_events(measurements, bounds), centroids)
        .groupBy("sample_id", "cluster_id")
        .agg(F.count(F.lit(1)).alias("n_events"))
    )
    pairs = researcher_sample_pairs(experiments).distinct()
    per = (
        counts.join(pairs, "sample_id", "inner")
        .groupBy("researcher", "cluster_id")
        .agg(F.sum("n_events").alias("n_events"))
    )
    total = F.sum("n_events").over(Window.partitionBy("researcher"))
    return per.withColumn("fraction", F.col("n_events") / total)


def cluster_means(labelled: DataFrame, features: Sequence[str] = CLUSTER_FEATURES) -> DataFrame:
    """One centroid update: the mean point of each saved cluster, with its size.

    Label -1 and rows with a non-finite marker are left out.
    """
    usable = labelled.where((F.col("cluster_id") != -1) & all_finite(features))
    return usable.groupBy("cluster_id").agg(
        *[(F.sum(f) / F.count(F.lit(1))).alias(f) for f in features],
        F.count(F.lit(1)).alias("n_points"),
    )


update_centroids = cluster_means


def saved_cluster_sizes(labelled: DataFrame) -> DataFrame:
    """Rows per cluster id of a labelled table, -1 included."""
    return labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n_measurements"))


def bead_corrected_events(measurements: DataFrame, bead_well: str = "QC", bounds=BOUNDS) -> DataFrame:
    """Cell events with their clustering markers corrected for instrument drift.

    A day's level of a marker is its mean over the day's calibration beads, and
    an event is moved by how far the latest level up to its day lies from the
    mean over all beads. Events before the first level take the first one.
    Markers that are not finite, or that no bead has, stay as they are. Levels
    are carried forward over a table with one row per calendar day.
    """
    valid = valid_events(measurements, bounds).withColumn("_day", F.to_date("acquired_at"))
    is_bead = F.coalesce(F.col("well") == bead_well, F.lit(False))
    beads = valid.where(is_bead)
    base = beads.agg(*[F.avg(_finite(m)).alias(f"_base_{m}") for m in CLUSTER_FEATURES])
    levels = valid.groupBy("_day").agg(*[F.avg(F.when(is_bead, _finite(m))).alias(f"_level_{m}") for m in CLUSTER_FEATURES])
    so_far = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    from_here = Window.orderBy("_day").rowsBetween(0, Window.unboundedFollowing)
    carried = {
        f"_level_{m}": F.coalesce(
            F.last(f"_level_{m}", ignorenulls=True).over(so_far), F.first(f"_level_{m}", ignorenulls=True).over(from_here)
        )
        for m in CLUSTER_FEATURES
    }
    moved = levels.withColumns(carried).join(base)  # the base is a single row
    shifts = moved.select("_day", *[(F.col(f"_level_{m}") - F.col(f"_base_{m}")).alias(f"_shift_{m}") for m in CLUSTER_FEATURES])
    corrected = [
        F.when(is_finite(m) & F.col(f"_shift_{m}").isNotNull(), F.col(m) - F.col(f"_shift_{m}")).otherwise(F.col(m)).alias(m)
        for m in CLUSTER_FEATURES
    ]
    return valid.where(~is_bead).join(shifts, "_day", "left").select("sample_id", "event_no", "acquired_at", *corrected)


def population_response_by_treatment(
    measurements: DataFrame, experiments: DataFrame, centroids: DataFrame, control: str = "vehicle", bounds=BOUNDS
) -> DataFrame:
    """Mean share of each saved cluster under every treatment, beside the control arm's.

    Shares are taken per sample over its valid events with finite markers, 0
    for a cluster without any, and averaged over samples, so each sample counts
    the same. A sample counts once in every tissue and treatment that its
    registrations name.
    """
    labelled = label_with_centroids(valid_events(measurements, bounds).where(all_finite(CLUSTER_FEATURES)), centroids)
    counts = labelled.groupBy("sample_id", "cluster_id").agg(F.count(F.lit(1)).alias("_n"))
    totals = counts.groupBy("sample_id").agg(F.sum("_n").alias("_total"))
    arms = experiments.where("tissue is not null and treatment is not null").select("sample_id", "tissue", "treatment").distinct()
    arms = arms.join(totals, "sample_id")
    sizes = arms.groupBy("tissue", "treatment").agg(F.count(F.lit(1)).alias("n_samples"))
    shares = arms.join(counts, "sample_id").groupBy("tissue", "treatment", "cluster_id").agg(F.sum(F.col("_n") / F.col("_total")).alias("_sum"))
    # Every arm has a row for every cluster, of which there are as many as saved centroids.
    every = sizes.withColumn("cluster_id", F.explode(F.array(*[F.lit(c) for c, _ in collect_centres(centroids)[None]])))
    means = every.join(shares, ["tissue", "treatment", "cluster_id"], "left").withColumn(
        "mean_fraction", F.coalesce("_sum", F.lit(0.0)) / F.col("n_samples")
    )
    same = Window.partitionBy("tissue", "cluster_id")
    return means.select(
        "tissue",
        "treatment",
        F.col("cluster_id").cast("int").alias("cluster_id"),
        "n_samples",
        "mean_fraction",
        F.max(F.when(F.col("treatment") == control, F.col("mean_fraction"))).over(same).alias("vehicle_fraction"),
    )
