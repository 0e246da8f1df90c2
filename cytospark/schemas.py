"""Table schemas and workload constants shared by every job."""

from pyspark.sql import types as T

# Inclusive valid range of both scatter channels (forward and side scatter area).
BOUNDS = (1, 150000)

# The three markers the clustering jobs use, in file order.
CLUSTER_FEATURES = ("ly6c", "cd11b", "sca1")

# All ten marker columns of the instrument export, in file order.
MARKERS = (
    "ly6c",
    "cd45",
    "cd11b",
    "sca1",
    "cd3",
    "cd19",
    "nk1_1",
    "f4_80",
    "ly6g",
    "live_dead",
)

# Default k-means settings and the kept fraction of the outlier trim.
DEFAULT_K = 5
DEFAULT_ROUNDS = 10
DEFAULT_KEEP = 0.9

# Instrument export: 17 columns, by position.
MEASUREMENT_SCHEMA = T.StructType(
    [
        T.StructField("sample_id", T.StringType()),
        T.StructField("fsc_a", T.IntegerType()),
        T.StructField("ssc_a", T.IntegerType()),
        T.StructField("fsc_h", T.IntegerType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in MARKERS]
    + [
        T.StructField("well", T.StringType()),
        T.StructField("event_no", T.LongType()),
        T.StructField("acquired_at", T.TimestampNTZType()),
    ]
)

# Experiment sheet: 8 columns, by position.
EXPERIMENT_SCHEMA = T.StructType(
    [
        T.StructField("sample_id", T.StringType()),
        T.StructField("study", T.StringType()),
        T.StructField("strain", T.StringType()),
        T.StructField("tissue", T.StringType()),
        T.StructField("treatment", T.StringType()),
        T.StructField("acquired_on", T.DateType()),
        T.StructField("notes", T.StringType()),
        T.StructField("researchers", T.StringType()),
    ]
)

# Labelled points and centroids as the clustering jobs save and reload them.
POINT_SCHEMA = T.StructType(
    [
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("ly6c", T.DoubleType()),
        T.StructField("cd11b", T.DoubleType()),
        T.StructField("sca1", T.DoubleType()),
    ]
)

QUOTA_SCHEMA = T.StructType(
    [
        T.StructField("sample_id", T.StringType()),
        T.StructField("last_index", T.IntegerType()),
    ]
)
