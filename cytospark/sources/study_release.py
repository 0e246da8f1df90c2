"""Packing studies for publication: each study's events and sample sheet in a folder of its own.

``<path>/studies/folder=<name>/packed_at=<time>/part=events`` and ``part=samples`` hold a study's files,
``<path>/manifest`` a row for each time that a study was packed. Packing a study again adds a folder
beside its old one and leaves other studies alone; readers take the latest.
"""

import os
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cytospark.functions.gate import valid_scatter_filter
from cytospark.schemas import BOUNDS

_COUNTS = ["n_samples", "n_missing", "n_events", "first_acquired", "last_acquired"]


def study_folder(study: Column) -> Column:
    """A folder name that is readable, safe for any study name and different for each."""
    return F.concat(F.regexp_replace(F.substring(study, 1, 40), "[^A-Za-z0-9-]", "_"), F.lit("-"), F.substring(F.md5(study), 1, 12))


def pack_studies(measurements: DataFrame, experiments: DataFrame, path: str, studies: Sequence[str] | None = None, bounds=BOUNDS) -> None:
    """Pack all studies of the ``experiments`` sheet, or the given ones, under ``path``.

    A study's events are those of its samples that pass the scatter gate; of rows equal in all columns
    one is packed. A sample of several studies is in each. Rows without a study are left out, and rows
    without a sample id stand in the sample sheet only. A given study that has no rows is packed empty.
    """
    spark = measurements.sparkSession
    packed_at = datetime.now(UTC).strftime("%Y%m%dT%H%M%S.%f")
    sheet = experiments.where("study is not null").distinct()
    names = sheet.select("study").distinct()
    if studies is not None:
        names = spark.createDataFrame([(s,) for s in set(studies)], "study string")
        sheet = sheet.join(names, "study", "left_semi")
    samples = sheet.where("sample_id is not null").select("study", "sample_id").distinct()
    events = measurements.where(valid_scatter_filter(bounds=bounds)).join(samples, "sample_id", "left_semi").distinct()
    events = events.join(samples, "sample_id").select(study_folder(F.col("study")).alias("folder"), *measurements.columns)
    _write(events, path, "events", packed_at)
    _write(sheet.withColumn("folder", study_folder(F.col("study"))), path, "samples", packed_at)
    # Counted from what is in the folders now.
    packed = _files(spark, path, "events", events).where(F.col("packed_at") == packed_at)
    found = packed.groupBy("folder", "sample_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("acquired_at").alias("first"), F.max("acquired_at").alias("last")
    )
    expected = names.join(samples, "study", "left").withColumn("folder", study_folder(F.col("study")))
    manifest = expected.join(found, ["folder", "sample_id"], "left").groupBy("study", "folder").agg(
        F.count("sample_id").alias("n_samples"),
        F.count_if(F.col("sample_id").isNotNull() & F.col("n").isNull()).alias("n_missing"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_events"),
        F.min("first").alias("first_acquired"),
        F.max("last").alias("last_acquired"),
    )
    # The manifest comes last: a study whose packing failed is not seen.
    manifest.withColumn("packed_at", F.lit(packed_at)).write.mode("append").parquet(os.path.join(path, "manifest"))


def _write(rows: DataFrame, path: str, part: str, packed_at: str) -> None:
    rows = rows.hint("rebalance", "folder").withColumns({"packed_at": F.lit(packed_at), "part": F.lit(part)})
    rows.write.mode("append").partitionBy("folder", "packed_at", "part").parquet(os.path.join(path, "studies"))


def _files(spark: SparkSession, path: str, part: str, like: DataFrame) -> DataFrame:
    """All packed rows of one kind; the columns of ``like`` give the schema."""
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in like.schema if f.name != "folder"]
    schema = ", ".join([*fields, "folder string", "packed_at string", "part string"])
    return spark.read.schema(schema).parquet(os.path.join(path, "studies")).where(F.col("part") == part).drop("part")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """One row per study, as last packed: samples, those without an event, events and their time span."""
    rows = spark.read.parquet(os.path.join(path, "manifest"))
    latest = rows.groupBy("study").agg(F.max_by(F.struct(*_COUNTS), "packed_at").alias("row"))
    return latest.select("study", "row.*")


def read_study(spark: SparkSession, path: str, study: str, part: str, like: DataFrame) -> DataFrame:
    """The ``events`` or ``samples`` of one study as last packed, with the columns of ``like``."""
    manifest = spark.read.parquet(os.path.join(path, "manifest")).where(F.col("study") == study)
    last = manifest.agg(F.max_by(F.struct("folder", "packed_at"), "packed_at")).first()[0]
    if last is None:
        raise ValueError(f"{study} has not been packed in {path}")
    rows = _files(spark, path, part, like)
    return rows.where((F.col("folder") == last["folder"]) & (F.col("packed_at") == last["packed_at"])).select(*like.columns)
