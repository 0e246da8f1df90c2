"""The summarize job's dataflow: valid events per sample, spread over researchers.

Counting happens per sample before anything is joined, so the join and the
researcher aggregation see one row per sample instead of one per event. Every
aggregation is a hash aggregate with a map-side partial step, so a hot sample
or a researcher listed on a third of all samples costs one partial row per
task, not a skewed shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cytospark.functions.researchers import split_researchers
from cytospark.operators.gating import valid_events
from cytospark.schemas import BOUNDS


def count_per_sample(valid: DataFrame) -> DataFrame:
    """``(sample_id, n_measurements)`` for every sample with a row in ``valid``."""
    return valid.groupBy("sample_id").agg(F.count(F.lit(1)).alias("n_measurements"))


def valid_counts_per_sample(measurements: DataFrame, bounds=BOUNDS) -> DataFrame:
    return count_per_sample(valid_events(measurements, bounds))


def split_researcher_lists(experiments: DataFrame) -> DataFrame:
    """Each experiment row's researcher text with its list of names."""
    return experiments.select(
        "sample_id", "researchers", split_researchers("researchers").alias("names")
    )


def researcher_sample_pairs(experiments: DataFrame) -> DataFrame:
    """One ``(researcher, sample_id)`` row per listed name; repeats are kept."""
    return experiments.select(
        F.explode(split_researchers("researchers")).alias("researcher"), "sample_id"
    )


def sample_researcher_counts(counts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Give each researcher listed on a sample that sample's whole valid count.

    An inner join: samples on only one side disappear.
    """
    return counts.join(pairs, "sample_id", "inner").select(
        "researcher", "sample_id", "n_measurements"
    )


def sum_per_researcher(joined: DataFrame) -> DataFrame:
    return joined.groupBy("researcher").agg(
        F.sum("n_measurements").alias("n_measurements")
    )


def sort_by_total(totals: DataFrame) -> DataFrame:
    """Largest total first, then researcher name."""
    return totals.orderBy(F.desc("n_measurements"), F.asc("researcher"))


def researcher_totals(
    measurements: DataFrame, experiments: DataFrame, bounds=BOUNDS
) -> DataFrame:
    """Valid events per researcher, largest total first.

    Every listed name adds its sample's valid count, so a name listed twice on
    a sample, or a sample registered twice, counts that sample twice. Names
    compare exactly: case, spaces and Unicode form all matter.
    """
    counts = valid_counts_per_sample(measurements, bounds)
    pairs = researcher_sample_pairs(experiments)
    totals = sum_per_researcher(sample_researcher_counts(counts, pairs))
    return sort_by_total(totals.where(F.col("n_measurements") > 0))


def researcher_distinct_totals(
    measurements: DataFrame, experiments: DataFrame, bounds=BOUNDS
) -> DataFrame:
    """Researcher totals counting each sample once per researcher."""
    counts = valid_counts_per_sample(measurements, bounds)
    pairs = researcher_sample_pairs(experiments).distinct()
    return (
        pairs.join(counts, "sample_id", "inner")
        .groupBy("researcher")
        .agg(
            F.count(F.lit(1)).alias("n_samples"),
            F.sum("n_measurements").alias("n_measurements"),
        )
    )


def researcher_totals_by_month(
    measurements: DataFrame, experiments: DataFrame, bounds=BOUNDS
) -> DataFrame:
    """Valid events per researcher per calendar month of acquisition."""
    monthly = (
        valid_events(measurements, bounds)
        .groupBy("sample_id", F.trunc("acquired_at", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_measurements"))
    )
    pairs = researcher_sample_pairs(experiments)
    return (
        monthly.join(pairs, "sample_id", "inner")
        .groupBy("researcher", "month")
        .agg(F.sum("n_measurements").alias("n_measurements"))
        .where(F.col("n_measurements") > 0)
    )


def researcher_top_samples(
    measurements: DataFrame, experiments: DataFrame, n: int = 3, bounds=BOUNDS
) -> DataFrame:
    """Each researcher's ``n`` samples with the most valid events.

    Ranked by count descending, then sample id. The row-number limit lets
    Spark cut every group to ``n`` rows on the map side before the shuffle,
    so a researcher on a third of all samples ships only ``n`` rows per task.
    """
    counts = valid_counts_per_sample(measurements, bounds)
    pairs = researcher_sample_pairs(experiments).distinct()
    w = Window.partitionBy("researcher").orderBy(
        F.desc("n_measurements"), F.asc("sample_id")
    )
    return (
        pairs.join(counts, "sample_id", "inner")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("researcher", "rank", "sample_id", "n_measurements")
    )


def researcher_collaborations(measurements: DataFrame, experiments: DataFrame, bounds=BOUNDS) -> DataFrame:
    """Samples and valid events that two researchers have in common.

    Two different names share a sample when both are listed on it, in one
    registration or in several; repeats and empty names don't count. Names
    compare exactly, and the smaller one in code point order comes first. A
    sample lists a few dozen names at most, so its pairs stay few.
    """
    listed = researcher_sample_pairs(experiments).where(F.col("researcher") != "").distinct()
    counted = listed.join(valid_counts_per_sample(measurements, bounds), "sample_id")
    a = counted.withColumnRenamed("researcher", "researcher_a")
    b = listed.withColumnRenamed("researcher", "researcher_b")
    pairs = a.join(b, "sample_id").where(F.col("researcher_a") < F.col("researcher_b"))
    return pairs.groupBy("researcher_a", "researcher_b").agg(
        F.count(F.lit(1)).alias("n_samples"), F.sum("n_measurements").alias("n_measurements")
    )
