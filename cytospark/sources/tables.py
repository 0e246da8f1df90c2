"""Parquet tables of a data folder, and the shared work folder for outputs."""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``data_dir``, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "measurements")


def experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "experiments")


def sample_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sample_quotas")


def uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "uploads")


def labelled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved labelled points, with the cluster id as an int."""
    df = read_table(spark, data_dir, "labelled_points")
    return df.withColumn("cluster_id", df["cluster_id"].cast("int"))


def fitted_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved centroids, with the cluster id as an int."""
    df = read_table(spark, data_dir, "fitted_centroids")
    return df.withColumn("cluster_id", df["cluster_id"].cast("int"))


def initial_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "initial_centroids")
    return df.withColumn("cluster_id", df["cluster_id"].cast("int"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is the folder named by ``spark.checkpoint.dir`` (or the context's
    checkpoint folder). A local session without one gets a fresh folder under
    the system's temporary directory; a cluster session must name one.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path and not spark.sparkContext.getCheckpointDir():
        # Set on the session after the context started: make checkpoint() use it too.
        spark.sparkContext.setCheckpointDir(path)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach"
            )
        import tempfile

        path = tempfile.mkdtemp(prefix="cytospark-")
        spark.sparkContext.setCheckpointDir(path)
    return path


def fresh_output_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared folder for one run's output."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex}")


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then start from files that every executor can read, so losing an executor
    repeats a read and not the work before it.
    """
    path = fresh_output_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
