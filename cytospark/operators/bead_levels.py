"""Daily levels of the calibration beads, and drifts that last."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cytospark.functions.gate import valid_scatter_filter
from cytospark.functions.geometry import is_finite
from cytospark.schemas import BOUNDS, MARKERS

#: Values up to here are summed as decimals, so that their order makes no difference.
EXACT_BELOW = 1e12


def daily_bead_sums(measurements: DataFrame, markers: Sequence[str] = MARKERS, bead_well: str = "QC", bounds=BOUNDS) -> DataFrame:
    """One row per day with beads: ``day``, and for each marker a struct of sums and the number of finite values.

    Also works on a stream, whose state is then one row per day.
    """
    beads = measurements.where((F.col("well") == bead_well) & valid_scatter_filter(bounds=bounds) & F.col("acquired_at").isNotNull())

    def sums(marker: str):
        value = F.when(is_finite(F.col(marker)), F.col(marker))
        small = F.abs(value) < EXACT_BELOW
        parts = F.sum(F.when(small, value).cast("decimal(28,15)")), F.sum(F.when(~small, value)), F.count(value)
        return F.struct(*(p.alias(name) for p, name in zip(parts, ("exact", "large", "n"), strict=True))).alias(marker)

    return beads.groupBy(F.to_date("acquired_at").alias("day")).agg(*map(sums, markers))


def bead_drifts(sums: DataFrame, markers: Sequence[str] = MARKERS, base_days: int = 30, run_days: int = 8) -> DataFrame:
    """Lasting drifts of each marker from its first ``base_days`` daily means, given ``daily_bead_sums``.

    A drift is an unbroken run of at least ``run_days`` later days that all lie above the base, or all
    below. Returns ``marker`` and its ``drifts``, an array that is empty for a steady marker. Days
    without a finite value are skipped. The windows hold one row per day, however many events a day has.
    """
    marker = F.explode(F.array(*(F.struct(F.lit(m).alias("marker"), F.col(m).alias("of")) for m in markers))).alias("m")
    total = F.coalesce(F.col("m.of.exact").cast("double"), F.lit(0.0)) + F.coalesce("m.of.large", F.lit(0.0))
    levels = sums.select("day", marker).where("m.of.n > 0").select("m.marker", "day", (total / F.col("m.of.n")).alias("level"))
    by_day = Window.partitionBy("marker").orderBy("day")
    levels = levels.withColumn("nth", F.row_number().over(by_day))
    all_days = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = levels.withColumn("base", F.avg(F.when(F.col("nth") <= base_days, F.col("level"))).over(all_days))
    side = F.when(F.col("level") > F.col("base"), "above").when(F.col("level") < F.col("base"), "below")
    levels = levels.withColumn("direction", F.when(F.col("nth") > base_days, side))
    # Within a run, a day's place among all days and that among days of its side grow together.
    run = F.col("nth") - F.row_number().over(Window.partitionBy("marker", "direction").orderBy("day"))
    runs = levels.withColumn("run", run).groupBy("marker", "direction", "run").agg(F.sort_array(F.collect_list("day")).alias("days"))
    drift = F.struct(
        F.get("days", F.lit(0)).alias("started_on"),
        F.get("days", F.lit(run_days - 1)).alias("alarm_on"),
        F.array_max("days").alias("ended_on"),
        "direction",
    )
    lasting = F.col("direction").isNotNull() & (F.size("days") >= run_days)
    return runs.groupBy("marker").agg(F.sort_array(F.collect_list(F.when(lasting, drift))).alias("drifts"))
