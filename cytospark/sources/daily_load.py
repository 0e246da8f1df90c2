"""Loading uploaded runs into an event table, day by day, with a ledger that adds up.

A day can be loaded again, after a correction say. Every load adds rows under its own time, and readers
take each day from its latest load, so nothing that others may be reading is overwritten.
"""

import os
from datetime import UTC, date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytospark.functions.gate import gate_reason
from cytospark.schemas import BOUNDS, MEASUREMENT_SCHEMA
from cytospark.sources.tables import saved

_COUNTS = ["n_runs", "n_rows", "n_repeats", "n_accepted", "n_quarantined"]
_LEDGER = ", ".join([*(f"{c} long" for c in _COUNTS), "loaded_at string, load_day date"])


def load_uploads(measurements: DataFrame, uploads: DataFrame, path: str, day: date | None = None, bounds=BOUNDS) -> None:
    """Load the runs uploaded on ``day``, or on all days, into the tables under ``path``.

    An event belongs to the run of its sample and calendar day. Of rows equal in
    all columns one is loaded, with their number as ``copies``. Rows that pass
    the scatter gate go to ``events``, others to ``quarantine`` with the
    ``reason``, and ``ledger`` counts both. Loading a day again replaces what
    ``read_loaded`` and ``read_ledger`` return for it, also by nothing; loading
    all days does so for every day. Loads of one day must not overlap.
    """
    spark = measurements.sparkSession
    runs = uploads.select("sample_id", "acquired_on", F.to_date("uploaded_at").alias("load_day"))
    if day is not None:
        runs = runs.where(F.col("load_day") == F.lit(day))
    run_day = F.to_date("acquired_at")
    arrived = measurements.withColumn("acquired_on", run_day).join(runs, ["sample_id", "acquired_on"])
    rows = arrived.groupBy("load_day", *measurements.columns).agg(F.count(F.lit(1)).alias("copies"))
    rows = saved(rows.withColumn("reason", gate_reason(bounds=bounds)), "loaded-rows")
    good = F.col("reason").isNull()
    ledger = rows.groupBy("load_day").agg(
        F.countDistinct("sample_id", run_day).alias("n_runs"),
        F.sum("copies").alias("n_rows"),
        F.sum(F.col("copies") - 1).alias("n_repeats"),
        F.count_if(good).alias("n_accepted"),
        F.count_if(~good).alias("n_quarantined"),
    )
    # Days that are asked for but have no rows any more are noted with zeros.
    known = _latest_loads(spark, path).select("load_day") if day is None else spark.createDataFrame([(day,)], "load_day date")
    gone = known.join(ledger, "load_day", "left_anti").select("load_day", *(F.lit(0).cast("long").alias(c) for c in _COUNTS))
    loaded_at = datetime.now(UTC).strftime("%Y%m%dT%H%M%S.%f")
    _append(rows.where(good).drop("reason"), path, "events", loaded_at)
    _append(rows.where(~good), path, "quarantine", loaded_at)
    # The ledger comes last: a load that failed before is not seen.
    _append(ledger.unionByName(gone), path, "ledger", loaded_at)


def _append(rows: DataFrame, path: str, table: str, loaded_at: str) -> None:
    rows.hint("rebalance", "load_day").write.partitionBy("load_day").parquet(os.path.join(path, table, f"loaded_at={loaded_at}"))


def _latest_loads(spark: SparkSession, path: str) -> DataFrame:
    """The ledger's row of each day's latest load."""
    try:
        rows = spark.read.schema(_LEDGER).parquet(os.path.join(path, "ledger"))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], _LEDGER)
    latest = rows.groupBy("load_day").agg(F.max_by(F.struct("loaded_at", *_COUNTS), "loaded_at").alias("row"))
    return latest.select("load_day", "row.*")


def read_loaded(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The rows of ``events`` or ``quarantine`` as last loaded, with their ``load_day``."""
    loads = _latest_loads(spark, path).where("n_rows > 0").select("load_day", "loaded_at")
    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in MEASUREMENT_SCHEMA] + ["copies long", "loaded_at string", "load_day date"]
    if table == "quarantine":
        schema.insert(-2, "reason string")
    rows = spark.read.schema(", ".join(schema)).parquet(os.path.join(path, table))
    return rows.join(loads, ["load_day", "loaded_at"]).drop("loaded_at")


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """One row per upload day: ``n_repeats + n_accepted + n_quarantined = n_rows``."""
    return _latest_loads(spark, path).where("n_rows > 0").select("load_day", *_COUNTS)
