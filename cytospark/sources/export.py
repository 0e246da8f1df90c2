"""Day-partitioned event exports for downstream per-day reading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cytospark.schemas import MEASUREMENT_SCHEMA

DAY_SCHEMA = T.StructType(list(MEASUREMENT_SCHEMA.fields) + [T.StructField("day", T.DateType())])


def write_day_partitioned(
    events: DataFrame, path: str, files_per_day: int | None = None, mode: str = "errorifexists"
) -> None:
    """Write events under ``path/day=YYYY-MM-DD/``, one sub-folder per acquisition day.

    Rows are brought together by day first, so a day gets few files however
    many tasks hold its rows: Spark splits days that are too large for one
    writer and merges small ones. ``files_per_day`` asks for that many writers
    per day instead, picked by a hash of the row (deterministic, so a retried
    task writes the same rows). The folder must be new unless
    ``mode="overwrite"``, which replaces only the days present in the new data
    and leaves the other days in the folder as they are.
    """
    with_day = events.withColumn("day", F.to_date("acquired_at"))
    if files_per_day:
        salt = F.pmod(F.xxhash64(*events.columns), F.lit(int(files_per_day)))
        with_day = with_day.repartition("day", salt)
    else:
        with_day = with_day.hint("rebalance", "day")
    (
        with_day.write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def read_day_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read a day-partitioned export back with its fixed schema; ``day`` prunes folders."""
    return spark.read.schema(DAY_SCHEMA).parquet(path)
