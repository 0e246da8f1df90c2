"""Physical data layout: grouping rows together, range and modulo placement."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort_within_groups(
    df: DataFrame, key: str, order: Sequence[Column | str]
) -> DataFrame:
    """Lay rows out so that each ``key`` group is contiguous and ordered by ``order``.

    A global sort on ``(key, *order)`` range-partitions on the whole sort key,
    so a very large group is split across several tasks instead of one, and
    reading the partitions in order keeps every group contiguous.
    """
    return df.orderBy(F.col(key), *[F.col(c) if isinstance(c, str) else c for c in order])


def partition_by_range(
    df: DataFrame, n: int, col: str, descending: bool = True, label: str = "partition_id"
) -> DataFrame:
    """Range-partition into ``n`` partitions on ``col`` and record each row's partition.

    All rows with one value share a partition; with ``descending`` every value
    in a partition is greater than every value in a later one. Rows are not
    sorted inside a partition.
    """
    key = F.desc(col) if descending else F.asc(col)
    return df.repartitionByRange(int(n), key).withColumn(label, F.spark_partition_id())


def partition_by_modulo(
    df: DataFrame, n: int, key: str, label: str = "partition_id"
) -> DataFrame:
    """Send each row to partition ``key mod n`` (non-negative remainder).

    Placement is by the computed id itself, not by a hash of it.
    """
    pid = F.pmod(F.col(key).cast("int"), F.lit(int(n)))
    return df.withColumn(label, pid).repartitionById(int(n), F.col(label))
