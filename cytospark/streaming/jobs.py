"""Streaming ingest, labelling and running totals over arriving measurement files.

Every job reads a folder of measurement files as a stream with the fixed
17-column schema, keeps its progress (and, for aggregations, its state) in a
checkpoint folder, and processes what is available before stopping
(``availableNow``), so running it again after a stop, or after new files
arrive, continues exactly where it left off: no input row is lost or counted
twice.

Append-only outputs go to Spark's file sink, whose commit log makes them
exactly-once. Running aggregates emit only the keys a micro-batch changed
(update mode), and each micro-batch is a partition of the output table. A
replayed batch adds the same rows to its partition once more; readers take
each key's row from its latest batch, so that changes nothing.
"""

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytospark.functions.gate import valid_scatter_filter
from cytospark.operators.bead_levels import bead_drifts, daily_bead_sums
from cytospark.operators.kmeans import collect_centres, label_column
from cytospark.operators.summary import researcher_sample_pairs
from cytospark.schemas import BOUNDS, CLUSTER_FEATURES, MEASUREMENT_SCHEMA


def read_measurement_stream(
    spark: SparkSession, input_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The Parquet files arriving in ``input_dir`` as a stream of measurement rows."""
    reader = spark.readStream.schema(MEASUREMENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(input_dir)


def wall_clock_instant(col: str):
    """A time-zone-less timestamp read as UTC, as the instant type watermarks need.

    Computed from the stored wall-clock fields, so hour boundaries stay those
    of the stored times whatever the session's time zone.
    """
    c = F.col(col)
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    micros = (
        days * F.lit(86400000000)
        + F.hour(c).cast("long") * F.lit(3600000000)
        + F.minute(c).cast("long") * F.lit(60000000)
        + (F.date_part(F.lit("SECOND"), c) * F.lit(1000000)).cast("long")
    )
    return F.timestamp_micros(micros)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    failure = query.exception()
    if failure is not None:
        raise failure


def append_to_table(stream: DataFrame, target_dir: str, checkpoint_dir: str) -> None:
    """Append a stream to a Parquet table, exactly once per input row."""
    _run(
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", target_dir)
    )


def _write_batch(target_dir: str) -> Callable[[DataFrame, int], None]:
    return lambda batch, batch_id: batch.write.mode("append").parquet(os.path.join(target_dir, f"batch_id={batch_id}"))


def update_table(stream: DataFrame, target_dir: str, checkpoint_dir: str) -> None:
    """Write a running aggregate's changed rows per micro-batch, replay-safe."""
    _run(
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_write_batch(target_dir))
    )


def read_latest(spark: SparkSession, target_dir: str, key: str, value: str) -> DataFrame:
    """Each key's value from the latest micro-batch that changed it."""
    rows = spark.read.parquet(target_dir)
    return rows.groupBy(key).agg(F.max_by(value, "batch_id").alias(value))


def ingest(spark: SparkSession, input_dir: str, target_dir: str, checkpoint_dir: str, max_files_per_trigger=None) -> None:
    """Copy arriving measurement rows into a typed Parquet table."""
    append_to_table(read_measurement_stream(spark, input_dir, max_files_per_trigger), target_dir, checkpoint_dir)


def valid_counts(spark: SparkSession, input_dir: str, target_dir: str, checkpoint_dir: str, max_files_per_trigger=None, bounds=BOUNDS) -> None:
    """Running count of valid events per sample."""
    stream = read_measurement_stream(spark, input_dir, max_files_per_trigger)
    counts = (
        stream.where(valid_scatter_filter(bounds=bounds))
        .groupBy("sample_id")
        .agg(F.count(F.lit(1)).alias("n_measurements"))
    )
    update_table(counts, target_dir, checkpoint_dir)


def read_researcher_totals(spark: SparkSession, target_dir: str, experiments: DataFrame) -> DataFrame:
    """Researcher totals as of now, from the running counts that ``valid_counts`` keeps.

    Names are joined to one count per sample and not to the stream's events, and a corrected
    experiment sheet takes effect at once.
    """
    counts = read_latest(spark, target_dir, "sample_id", "n_measurements")
    pairs = researcher_sample_pairs(experiments)
    return pairs.join(counts, "sample_id").groupBy("researcher").agg(F.sum("n_measurements").alias("n_measurements"))


def label_events(
    spark: SparkSession,
    input_dir: str,
    centroids: DataFrame,
    target_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger=None,
    bounds=BOUNDS,
) -> None:
    """Label each arriving valid event with its nearest saved centroid and append it."""
    centres = collect_centres(centroids, CLUSTER_FEATURES)
    stream = read_measurement_stream(spark, input_dir, max_files_per_trigger)
    labelled = stream.where(valid_scatter_filter(bounds=bounds)).select(
        "sample_id", "event_no", "acquired_at", label_column(CLUSTER_FEATURES, centres).alias("cluster_id")
    )
    append_to_table(labelled, target_dir, checkpoint_dir)


def hourly_counts_with_watermark(
    spark: SparkSession,
    input_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    delay: str = "1 hour",
    max_files_per_trigger=None,
    bounds=BOUNDS,
) -> None:
    """Hourly valid-event counts per sample, final once the watermark passes.

    A window is written once, when the latest acquisition time seen exceeds
    its end by ``delay``; rows arriving after their window was finalised are
    dropped, so the output is append-only.
    """
    stream = read_measurement_stream(spark, input_dir, max_files_per_trigger)
    # Hours since 1970 give the stored wall-clock hour back, whatever the session's time zone.
    hours = F.floor(F.unix_seconds("_w.start") / 3600).cast("int")
    hour_start = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hours)
    counts = (
        stream.where(valid_scatter_filter(bounds=bounds))
        .withColumn("_event_time", wall_clock_instant("acquired_at"))
        .withWatermark("_event_time", delay)
        .groupBy(
            "sample_id",
            F.window("_event_time", "1 hour").alias("_w"),
        )
        .agg(F.count(F.lit(1)).alias("n_events"))
        .select("sample_id", hour_start.alias("window_start"), "n_events")
    )
    append_to_table(counts, target_dir, checkpoint_dir)


def bead_alarms(spark: SparkSession, input_dir: str, target_dir: str, checkpoint_dir: str, max_files_per_trigger=None) -> None:
    """Watch the calibration beads and raise an alarm when a marker's level has moved for good.

    The stream keeps sums for each day, so rows may come in any order and however late. Each
    micro-batch writes the drifts as they stand then: new ones are raised while the stream runs,
    and one that late rows refute is gone from the next batch on.
    """
    write = _write_batch(target_dir)
    _run(
        daily_bead_sums(read_measurement_stream(spark, input_dir, max_files_per_trigger))
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda sums, batch_id: write(bead_drifts(sums), batch_id))
    )


def read_bead_alarms(spark: SparkSession, target_dir: str) -> DataFrame:
    """The alarms that ``bead_alarms`` upholds: ``marker, started_on, alarm_on, ended_on, direction``."""
    return read_latest(spark, target_dir, "marker", "drifts").select("marker", F.inline("drifts"))
