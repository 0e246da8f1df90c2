"""The scatter range gate: which events the instrument measured usefully."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cytospark.schemas import BOUNDS


def _in_range(c: Column, bounds) -> Column:
    lo, hi = bounds
    return (c >= F.lit(lo)) & (c <= F.lit(hi))


def valid_scatter_filter(fsc: str = "fsc_a", ssc: str = "ssc_a", bounds=BOUNDS) -> Column:
    """The gate as a filter: both channels inside ``bounds``; null channels fail.

    A plain conjunction of range comparisons, so Spark pushes it into the
    Parquet scan and skips row groups whose statistics lie outside the range.
    """
    return _in_range(F.col(fsc), bounds) & _in_range(F.col(ssc), bounds)


def is_valid_scatter(fsc: str = "fsc_a", ssc: str = "ssc_a", bounds=BOUNDS) -> Column:
    """True when both scatter channels are non-null and inside ``bounds``, ends included.

    Never null, so it can be negated safely to select the rejected rows.
    """
    f, s = F.col(fsc), F.col(ssc)
    return F.coalesce(_in_range(f, bounds) & _in_range(s, bounds), F.lit(False))


def gate_reason(fsc: str = "fsc_a", ssc: str = "ssc_a", bounds=BOUNDS) -> Column:
    """The first failing gate check, or null for a valid row.

    Checks run in the order ``fsc_a_null``, ``fsc_a_range``, ``ssc_a_null``,
    ``ssc_a_range``.
    """
    f, s = F.col(fsc), F.col(ssc)
    return (
        F.when(f.isNull(), F.lit(f"{fsc}_null"))
        .when(~_in_range(f, bounds), F.lit(f"{fsc}_range"))
        .when(s.isNull(), F.lit(f"{ssc}_null"))
        .when(~_in_range(s, bounds), F.lit(f"{ssc}_range"))
    )
