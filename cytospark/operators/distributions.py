"""Whole distributions of marker values: normalised between days, compared between treatments, cut in two."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cytospark.functions.geometry import all_finite, is_finite
from cytospark.operators.gating import cell_events
from cytospark.operators.ranking import running_totals
from cytospark.schemas import BOUNDS, CLUSTER_FEATURES, MARKERS
from cytospark.sources.tables import saved

#: Ranks that are looked up together.
RANK_BLOCK = 1 << 16


def _marker_values(cells: DataFrame, keys: Sequence[str], markers: Sequence[str]) -> DataFrame:
    """A row ``marker, value`` for each finite marker value, beside ``keys``."""
    pairs = F.array(*(F.struct(F.lit(m).alias("marker"), F.col(m).alias("value")) for m in markers))
    return cells.select(*keys, F.inline(pairs)).where(is_finite("value"))


def _ceil_share(part: str, whole: str, of: str) -> str:
    """``ceil(part / whole * of)`` in whole numbers."""
    return f"(cast({part} as decimal(19,0)) * cast({of} as decimal(18,0)) + {whole} - 1) div {whole}"


def values_at_ranks(values: DataFrame, ranks: DataFrame) -> DataFrame:
    """Add to ``ranks`` (``marker``, ``rank`` from 1, more columns) the ``new`` value of that rank.

    ``values`` has ``marker, value, n, upto_n``: each distinct value, how often it occurs and how many
    values are no larger. Both sides are dealt into blocks of ranks, a frequent value into each that it
    reaches; within a block, every rank takes the last value that starts before it.
    """
    first, last = F.col("upto_n") - F.col("n"), F.col("upto_n") - 1
    block = lambda c: F.floor(c / RANK_BLOCK)
    starts = values.select("marker", F.col("value").alias("new"), first.alias("at"), F.explode(F.sequence(block(first), block(last))).alias("block"))
    starts = starts.withColumn("at", F.greatest("at", F.col("block") * RANK_BLOCK))
    others = [c for c in ranks.columns if c != "marker"]
    wanted = ranks.select("marker", F.struct(*others).alias("row"), (F.col("rank") - 1).alias("at"), block(F.col("rank") - 1).alias("block"))
    order = Window.partitionBy("marker", "block").orderBy("at", F.col("row").isNotNull())
    both = starts.unionByName(wanted, allowMissingColumns=True)
    return both.withColumn("new", F.last("new", ignorenulls=True).over(order)).where("row is not null").select("marker", "row.*", "new")


def quantile_normalised_markers(measurements: DataFrame, markers: Sequence[str] = CLUSTER_FEATURES, bounds=BOUNDS) -> DataFrame:
    """Cell events with marker values that follow one distribution on all days.

    A value that ``r`` of the ``n`` values of its day don't exceed becomes the value of the same
    relative rank among all days' values. Null, NaN and infinite markers stay as they are. Values are
    counted first; ranks come from sums over all tasks, so neither a day nor a marker is ever sorted in one.
    """
    cells = cell_events(measurements, bounds=bounds).select("sample_id", "event_no", "acquired_at", *markers)
    day = F.to_date("acquired_at").alias("day")
    counts = _marker_values(cells, [day], markers).groupBy("marker", "day", "value").agg(F.count("*").alias("n"))
    counts = saved(counts, "marker-values")
    pooled = running_totals(counts.groupBy("marker", "value").agg(F.sum("n").alias("n")), ["marker"], ["value"], ["n"])
    per_day = running_totals(counts, ["marker", "day"], ["value"], ["n"])
    sizes = counts.groupBy("marker", "day").agg(F.sum("n").alias("n_day"))
    totals = counts.groupBy("marker").agg(F.sum("n").alias("n_all"))
    ranks = per_day.join(sizes, ["marker", "day"]).join(totals, "marker")
    ranks = ranks.select("marker", "day", "value", F.expr(_ceil_share("upto_n", "n_day", "n_all")).cast("long").alias("rank"))
    new = saved(values_at_ranks(pooled, ranks), "normalised-values")
    out = cells.withColumn("day", day)
    for m in markers:
        of_marker = new.where(F.col("marker") == m).select("day", F.col("value").alias(m), F.col("new").alias(f"new_{m}"))
        out = out.join(of_marker, ["day", m], "left")
    return out.select("sample_id", "event_no", "acquired_at", *(F.coalesce(f"new_{m}", m).alias(m) for m in markers))


def treatment_shift_test(
    measurements: DataFrame, experiments: DataFrame, markers: Sequence[str] = MARKERS, vehicle: str = "vehicle", bounds=BOUNDS
) -> DataFrame:
    """The largest gap between a marker's distribution under a treatment and under the vehicle.

    This is the Kolmogorov-Smirnov distance of both arms of a tissue. A sample listed under several
    tissues or treatments counts in each.
    """
    arms = experiments.where("tissue is not null and treatment is not null").select("sample_id", "tissue", "treatment").distinct()
    cells = cell_events(measurements, bounds=bounds).select("sample_id", *markers).join(arms, "sample_id")
    counts = _marker_values(cells, ["tissue", "treatment"], markers).groupBy("tissue", "treatment", "marker", "value")
    counts = saved(counts.agg(F.count("*").alias("n")), "arm-values")
    treated, control = (counts.where(c) for c in (F.col("treatment") != vehicle, F.col("treatment") == vehicle))
    sizes = treated.groupBy("tissue", "treatment", "marker").agg(F.sum("n").alias("n_treated"))
    sizes = sizes.join(control.groupBy("tissue", "marker").agg(F.sum("n").alias("n_vehicle")), ["tissue", "marker"])
    keys = ["tissue", "treatment", "marker"]
    control = control.drop("treatment").join(sizes.select(*keys), ["tissue", "marker"])
    zero = F.lit(0).cast("long")
    both = treated.select(*keys, "value", F.col("n").alias("treated"), zero.alias("control"))
    both = both.unionByName(control.select(*keys, "value", zero.alias("treated"), F.col("n").alias("control")))
    both = both.groupBy(*keys, "value").agg(F.sum("treated").alias("treated"), F.sum("control").alias("control"))
    shares = running_totals(both, keys, ["value"], ["treated", "control"]).join(sizes, keys)
    gap = F.abs(F.col("upto_treated") / F.col("n_treated") - F.col("upto_control") / F.col("n_vehicle"))
    return shares.groupBy(*keys, "n_treated", "n_vehicle").agg(F.max(gap).alias("gap"))


def marker_cuts(cells: DataFrame, markers: Sequence[str] = MARKERS, step: float = 0.25) -> DataFrame:
    """The cut that best parts each marker's values in two groups: ``marker`` and ``cut``.

    Among multiples of ``step``, it is the one whose sides lie closest around their own means, which is
    where both means are furthest apart for their sizes. Only sums per bin are compared. A marker whose
    values share a bin has no cut.
    """
    bins = _marker_values(cells, [], markers).groupBy("marker", F.floor(F.col("value") / step).alias("bin"))
    bins = bins.agg(F.count("*").alias("n"), F.sum("value").alias("total"))
    low, whole = Window.partitionBy("marker").orderBy("bin"), Window.partitionBy("marker")
    sides = bins.select(
        "marker",
        ((F.col("bin") + 1) * step).alias("cut"),
        F.sum("n").over(low).alias("n_low"),
        F.sum("total").over(low).alias("low"),
        F.sum("n").over(whole).alias("n_all"),
        F.sum("total").over(whole).alias("all"),
    ).where("n_low < n_all")
    n_high, high = F.col("n_all") - F.col("n_low"), F.col("all") - F.col("low")
    apart = F.col("n_low") / F.col("n_all") * n_high * F.pow(F.col("low") / F.col("n_low") - high / n_high, F.lit(2))
    return sides.groupBy("marker").agg(F.max_by("cut", F.struct(apart, -F.col("cut"))).alias("cut"))


def sample_phenotype_counts(cells: DataFrame, cuts: DataFrame, markers: Sequence[str] = MARKERS) -> DataFrame:
    """Each sample's events by the markers they are positive for, and their ``fraction`` of the sample.

    An event is positive for a marker from its cut on. Events with an unusable marker are left out.
    """
    cut = {r["marker"]: r["cut"] for r in cuts.collect()}  # one row for each marker
    positive = [F.when(F.col(m) >= cut[m], F.lit(m)) for m in markers if m in cut]
    counts = cells.where(all_finite(markers)).groupBy("sample_id", F.concat_ws(" ", *positive).alias("phenotype"))
    counts = counts.agg(F.count("*").alias("n_events"))
    return counts.withColumn("fraction", F.col("n_events") / F.sum("n_events").over(Window.partitionBy("sample_id")))
