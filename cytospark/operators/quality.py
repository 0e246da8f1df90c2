"""Data-quality reports over the measurement export and the experiment sheet."""

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cytospark.functions.gate import is_valid_scatter
from cytospark.functions.geometry import all_finite
from cytospark.operators.summary import researcher_sample_pairs
from cytospark.schemas import BOUNDS, CLUSTER_FEATURES


def sample_qc_summary(measurements: DataFrame, bounds=BOUNDS) -> DataFrame:
    """Per sample: rows, valid rows, rows failing the gate by reason, unusable markers.

    ``n_valid + n_scatter_null + n_out_of_range = n_rows``. ``n_bad_markers``
    counts rows with a null, NaN or infinite clustering marker, gate ignored.
    One aggregate with a map-side partial step, so a hot sample costs nothing.
    """
    valid = is_valid_scatter(bounds=bounds)
    scatter_null = F.col("fsc_a").isNull() | F.col("ssc_a").isNull()

    def n_where(cond):
        return F.sum(cond.cast("long"))

    return measurements.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        n_where(valid).alias("n_valid"),
        n_where(scatter_null).alias("n_scatter_null"),
        n_where(~valid & ~scatter_null).alias("n_out_of_range"),
        n_where(~all_finite(CLUSTER_FEATURES)).alias("n_bad_markers"),
        F.min("acquired_at").alias("first_acquired"),
        F.max("acquired_at").alias("last_acquired"),
    )


def duplicate_event_rows(measurements: DataFrame) -> DataFrame:
    """Rows ingested more than once, with their number of copies.

    Rows are copies when all columns are equal, null equal to null and NaN
    equal to NaN, which is how Spark groups.
    """
    cols = measurements.columns
    return (
        measurements.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("sample_id", "event_no", "acquired_at", "copies")
    )


def distinct_measurements(measurements: DataFrame) -> DataFrame:
    """One row per distinct measurement row (all columns equal, NaN equal to NaN).

    Distinct is a hash aggregate on every column, with map-side partial
    deduplication, so rows copied right after their original collapse before
    the shuffle.
    """
    return measurements.dropDuplicates()


def unmatched_samples(measurements: DataFrame, experiments: DataFrame) -> DataFrame:
    """Samples the totals lose: measured without an experiment, or never measured."""
    measured = measurements.select("sample_id").distinct()
    registered = experiments.select("sample_id").distinct()
    no_experiment = measured.join(registered, "sample_id", "left_anti").withColumn(
        "side", F.lit("no_experiment")
    )
    no_measurements = registered.join(measured, "sample_id", "left_anti").withColumn(
        "side", F.lit("no_measurements")
    )
    return no_experiment.unionByName(no_measurements)


def conflicting_registrations(experiments: DataFrame) -> DataFrame:
    """Samples registered more than once, with how many distinct versions they have.

    Versions compare all columns exactly, null equal to null; one version means
    the extra rows are exact copies.
    """
    versions = experiments.groupBy(*experiments.columns).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    return (
        versions.groupBy("sample_id")
        .agg(
            F.sum("_copies").alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"),
        )
        .where(F.col("n_rows") >= 2)
    )


@F.pandas_udf(T.StringType())
def canonical_name(names: pd.Series) -> pd.Series:
    """Unicode NFC, surrounding white space removed, lower case."""
    return names.map(
        lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower()
    )


def canonical_spellings(experiments: DataFrame) -> DataFrame:
    """Each distinct researcher spelling with its canonical form and occurrences."""
    return (
        researcher_sample_pairs(experiments)
        .groupBy(F.col("researcher").alias("variant"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .withColumn("canonical", canonical_name("variant"))
    )


def researcher_totals_canonical(measurements: DataFrame, experiments: DataFrame) -> DataFrame:
    """Researcher totals with spellings folded to their canonical form.

    Like the exact-string totals, every listed name adds its sample's valid
    count, but names equal up to case, Unicode composition and outer white
    space count together. ``n_spellings`` tells how many spellings were
    merged. Empty canonical names are left out.
    """
    from cytospark.operators.summary import valid_counts_per_sample

    names = canonical_spellings(experiments).where(F.col("canonical") != F.lit("")).select(
        F.col("variant").alias("researcher"), "canonical"
    )
    counts = valid_counts_per_sample(measurements)
    per_spelling = (
        researcher_sample_pairs(experiments)
        .join(counts, "sample_id", "inner")
        .groupBy("researcher")
        .agg(F.sum("n_measurements").alias("n_measurements"))
    )
    return (
        per_spelling.join(names, "researcher", "inner")
        .groupBy(F.col("canonical").alias("researcher"))
        .agg(
            F.sum("n_measurements").alias("n_measurements"),
            F.count(F.lit(1)).alias("n_spellings"),
        )
    )


def researcher_name_variants(experiments: DataFrame) -> DataFrame:
    """Researcher spellings that differ only in case, Unicode form or outer spaces.

    Spellings are counted first, so the canonical form is computed once per
    distinct spelling, never per occurrence.
    """
    spellings = canonical_spellings(experiments).where(F.col("canonical") != F.lit(""))
    shared = (
        spellings.groupBy("canonical")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("canonical")
    )
    return spellings.join(shared, "canonical", "inner").select(
        "canonical", "variant", "occurrences"
    )


def late_arrivals(measurements: DataFrame, uploads: DataFrame, delay_seconds: int = 3600) -> DataFrame:
    """Events uploaded after events of the same instrument acquired more than ``delay_seconds`` later.

    ``uploads`` tells when each acquisition run (a sample's events of one day) arrived and from
    which instrument; events without a run there have not arrived. Each run is compared with the
    newest event among the instrument's earlier uploads, ``newest_seen``. That newest event comes
    from a running maximum over upload days and one within each day, so it needs the runs only, and
    no task holds more than an instrument's runs of one day or its list of days.
    """
    run = ["sample_id", "acquired_on"]
    events = measurements.select("sample_id", "event_no", "acquired_at", F.to_date("acquired_at").alias("acquired_on"))
    newest = events.groupBy(*run).agg(F.max("acquired_at").alias("newest"))
    runs = uploads.join(newest, run).withColumn("upload_day", F.to_date("uploaded_at"))

    day = ["instrument", "upload_day"]
    earlier_days = Window.partitionBy("instrument").orderBy("upload_day").rowsBetween(Window.unboundedPreceding, -1)
    days = runs.groupBy(*day).agg(F.max("newest").alias("newest"))
    days = days.select(*day, F.max("newest").over(earlier_days).alias("before_day"))
    # Runs uploaded at the same moment are not before each other.
    micros = F.timestamp_diff("MICROSECOND", F.col("upload_day").cast("timestamp_ntz"), F.col("uploaded_at"))
    earlier = Window.partitionBy(*day).orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_at", micros).withColumn("_in_day", F.max("newest").over(earlier)).join(days, day)
    runs = runs.select(*run, "instrument", "uploaded_at", F.greatest("before_day", "_in_day").alias("newest_seen"))

    delay = F.timestamp_diff("MICROSECOND", F.col("acquired_at"), F.col("newest_seen"))
    late = events.join(runs, run).withColumn("delay_seconds", delay / F.lit(1e6))
    return late.where(F.col("delay_seconds") > delay_seconds).drop("acquired_on")
