"""Per-group rankings: the smallest rows of every group, fixed or by quota.

A filter ``row_number() <= constant`` lets Spark insert a partial group limit
before the shuffle, so every task forwards at most that many rows per group
and a hot group (the bead sample holds a tenth of all events) never lands
whole in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cytospark.operators.gating import valid_events
from cytospark.schemas import BOUNDS
from cytospark.sources.tables import saved


def _order(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in cols]


def bottom_n_per_group(
    df: DataFrame, key: str, order: Sequence[Column | str], n: int, rank: str = "rank"
) -> DataFrame:
    """The ``n`` first rows of every ``key`` group under ``order``, with their rank.

    A group with fewer rows keeps them all.
    """
    if int(n) < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    w = Window.partitionBy(key).orderBy(*_order(order))
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= int(n))


def lowest_scatter_events(measurements: DataFrame, n: int = 2, bounds=BOUNDS) -> DataFrame:
    """Per sample, the ``n`` valid events with the smallest forward scatter.

    Ties go to the smaller event number, then the earlier acquisition time.
    """
    ranked = bottom_n_per_group(
        valid_events(measurements, bounds),
        "sample_id",
        ["fsc_a", "event_no", "acquired_at"],
        n,
    )
    return ranked.select("sample_id", "rank", "fsc_a", "event_no", "acquired_at")


def sample_quota(quotas: DataFrame, key: str = "sample_id") -> DataFrame:
    """One quota per sample: the largest non-null ``last_index`` listed for it."""
    return (
        quotas.where(F.col("last_index").isNotNull())
        .groupBy(key)
        .agg(F.max("last_index").alias("last_index"))
    )


def quota_per_group(
    df: DataFrame,
    quotas: DataFrame,
    key: str = "sample_id",
    order: Sequence[str] = ("event_no", "acquired_at"),
    block: int = 10_000,
) -> DataFrame:
    """Keep the first ``last_index + 1`` rows of every group, quota taken by key.

    Groups without a quota keep nothing and a negative quota keeps none; a
    group with fewer rows keeps them all. Rows tied on every ``order`` column
    are interchangeable.

    The first ``order`` column, a whole number, cuts every group into blocks
    of ``block`` consecutive values. Rows are counted per block, and a running
    sum over this small table finds the block that holds each group's cut.
    Blocks before it are kept as they stream by, and only the rows of that
    one block are ranked, so a group of any size never meets in one task.
    """
    first = F.col(order[0])
    # Nulls sort last, so they form the last block.
    numbered = df.withColumn("_block", F.coalesce(F.floor(first / block), F.lit(2**63 - 1)))
    wanted = sample_quota(quotas, key).where(F.col("last_index") >= 0)
    before = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        numbered.groupBy(key, "_block")
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(wanted, key)
        .withColumn("_left", F.col("last_index").cast("long") + 1 - F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .where(F.col("_left") > 0)
        .select(key, "_block", "_n", "_left")
    )
    whole = numbered.join(blocks.where(F.col("_n") <= F.col("_left")), [key, "_block"], "left_semi")
    cut = numbered.join(blocks.where(F.col("_n") > F.col("_left")), [key, "_block"])
    within = Window.partitionBy(key, "_block").orderBy(*_order(order))
    cut = cut.withColumn("_rn", F.row_number().over(within)).where(F.col("_rn") <= F.col("_left"))
    return whole.select(*df.columns).unionByName(cut.select(*df.columns))


def _in_order(df: DataFrame, groups: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """``df`` sorted over all tasks and saved, with each row's ``_task`` and its place ``_nth`` in it."""
    keys = [*groups, *order]
    lay = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    nth = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    return saved(lay.select("*", F.spark_partition_id().alias("_task"), nth.alias("_nth")), "sorted")


def _with_shifts(lay: DataFrame, groups: Sequence[str], shifts: DataFrame, names: Sequence[str]) -> DataFrame:
    """Join what the tasks before add up to in a row's group: columns ``names`` of ``shifts``."""
    keys = ["_task", *groups]
    shifts = shifts.select(*(F.col(c).alias(f"_key{i}") for i, c in enumerate(keys)), *names)
    return lay.join(shifts, [lay[c].eqNullSafe(shifts[f"_key{i}"]) for i, c in enumerate(keys)])


def numbered(df: DataFrame, groups: Sequence[str], order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Number the rows of every group from 0 in the given order, in a further column ``name``.

    Rows are sorted over all tasks and counted where they lie; only one count for each group and
    task is added up, so a group of any size is numbered in parallel. Rows that are equal in all
    these columns share a task: add columns to ``order`` where many are. The sorted rows are saved
    in the shared folder.
    """
    lay = _in_order(df, groups, order)
    before = Window.partitionBy(*groups).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    counts = lay.groupBy("_task", *groups).agg(F.count("*").alias("_rows"), F.min("_nth").alias("_first"))
    shift = F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")
    out = _with_shifts(lay, groups, counts.withColumn("_shift", shift), ["_shift"])
    return out.select(*(lay[c] for c in df.columns), (F.col("_nth") + F.col("_shift")).alias(name))


def running_totals(df: DataFrame, groups: Sequence[str], order: Sequence[Column | str], amounts: Sequence[str]) -> DataFrame:
    """For each of ``amounts`` its sum up to and with each row of a group, as ``upto_<amount>``.

    Works in parallel within groups, like ``numbered``.
    """
    lay = _in_order(df, groups, order)
    before = Window.partitionBy(*groups).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    sums = lay.groupBy("_task", *groups).agg(*(F.sum(a).alias(f"_sum_{a}") for a in amounts))
    earlier = {f"_before_{a}": F.coalesce(F.sum(f"_sum_{a}").over(before), F.lit(0)) for a in amounts}
    out = _with_shifts(lay, groups, sums.withColumns(earlier), list(earlier))
    here = Window.partitionBy(*(lay[c] for c in ("_task", *groups))).orderBy(lay["_nth"]).rowsBetween(Window.unboundedPreceding, 0)
    return out.select(*(lay[c] for c in df.columns), *((F.sum(lay[a]).over(here) + F.col(f"_before_{a}")).alias(f"upto_{a}") for a in amounts))
