"""Row gates and projections over measurement events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytospark.functions.gate import gate_reason, is_valid_scatter, valid_scatter_filter
from cytospark.functions.geometry import all_finite
from cytospark.schemas import BOUNDS, CLUSTER_FEATURES


def valid_events(measurements: DataFrame, bounds=BOUNDS) -> DataFrame:
    """Rows whose forward and side scatter areas are both non-null and in ``bounds``.

    Markers are not checked; every column is kept and repeats stay.
    """
    return measurements.where(valid_scatter_filter(bounds=bounds))


def cell_events(measurements: DataFrame, bead_well: str = "QC", bounds=BOUNDS) -> DataFrame:
    """Valid events of samples, without those of the calibration beads."""
    return valid_events(measurements, bounds).where(~F.col("well").eqNullSafe(bead_well))


def gate_rejects(measurements: DataFrame, bounds=BOUNDS) -> DataFrame:
    """The rows the gate drops, each with the first check it failed."""
    return measurements.where(~is_valid_scatter(bounds=bounds)).select(
        "sample_id",
        "fsc_a",
        "ssc_a",
        "event_no",
        "acquired_at",
        gate_reason(bounds=bounds).alias("reason"),
    )


def marker_points(
    valid: DataFrame, features: Sequence[str] = CLUSTER_FEATURES
) -> DataFrame:
    """Pack the clustering markers of each event into one ``point`` struct.

    Everything else, the sample id included, is dropped: points have no identity.
    """
    return valid.select(F.struct(*features).alias("point"))


def flatten_points(df: DataFrame) -> DataFrame:
    """Unpack ``(cluster_id, point)`` rows into flat marker columns."""
    return df.select("cluster_id", "point.*")


def finite_points(
    valid: DataFrame, features: Sequence[str] = CLUSTER_FEATURES
) -> DataFrame:
    """The clustering markers of events whose markers are all finite numbers."""
    return valid.where(all_finite(features)).select(*features)
