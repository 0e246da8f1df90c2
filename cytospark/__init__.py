"""cytospark: flow-cytometry analytics as plain Spark DataFrame jobs.

The library totals valid measurement events per researcher, clusters the
events with reproducible k-means, trims each cluster's outliers and clusters
again, and offers the quality, layout and statistics reports a cytometry team
runs around those jobs. Every operator takes DataFrames and returns a lazy
DataFrame built from built-in Spark expressions, so Catalyst prunes columns,
pushes filters into the Parquet scans and keeps the work in whole-stage code
generation.
"""

from cytospark.schemas import (
    BOUNDS,
    CLUSTER_FEATURES,
    MARKERS,
    MEASUREMENT_SCHEMA,
    EXPERIMENT_SCHEMA,
    POINT_SCHEMA,
)

__all__ = [
    "BOUNDS",
    "CLUSTER_FEATURES",
    "MARKERS",
    "MEASUREMENT_SCHEMA",
    "EXPERIMENT_SCHEMA",
    "POINT_SCHEMA",
]
