"""How samples ran through the instruments: sessions, unsteady stretches, overlapping runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cytospark.functions.gate import is_valid_scatter
from cytospark.functions.geometry import is_finite
from cytospark.operators.gating import cell_events
from cytospark.schemas import BOUNDS, CLUSTER_FEATURES


def hour_number(time: Column) -> Column:
    """Hours from 1970 to a stored time, whatever the session's time zone."""
    return F.datediff(F.to_date(time), F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.hour(time)


def ten_seconds(time: Column) -> Column:
    """The number of the ten-second stretch that holds a time; stretches start with the full minute."""
    return (hour_number(time) * 60 + F.minute(time)) * 6 + F.floor(F.second(time) / 10)


def acquisition_sessions(measurements: DataFrame, bounds=BOUNDS) -> DataFrame:
    """Each sample's events in sessions, which end where acquisition paused for over ten seconds.

    Within a ten-second stretch there can be no such pause. Events are therefore counted by stretch
    first, and only stretches are put in order, of which a sample has few however many events it has.
    """
    stretches = measurements.groupBy("sample_id", ten_seconds(F.col("acquired_at")).alias("stretch")).agg(
        F.min("acquired_at").alias("first"),
        F.max("acquired_at").alias("last"),
        F.count("*").alias("n_rows"),
        F.count_if(is_valid_scatter(bounds=bounds)).alias("n_valid"),
    )
    order = Window.partitionBy("sample_id").orderBy("stretch")
    paused = F.col("first") > F.lag("last").over(order) + F.expr("INTERVAL 10 SECONDS")
    stretches = stretches.withColumn("starts", F.coalesce(paused, F.lit(True)).cast("long"))
    sessions = stretches.withColumn("session_no", F.sum("starts").over(order)).groupBy("sample_id", "session_no")
    return sessions.agg(
        F.min("first").alias("started_at"),
        F.max("last").alias("ended_at"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_valid").alias("n_valid"),
    )


def steady_and_unsteady_events(
    measurements: DataFrame, markers: Sequence[str] = CLUSTER_FEATURES, spreads: float = 5.0, bounds=BOUNDS
) -> tuple[DataFrame, DataFrame]:
    """Cell events of steady stretches of acquisition, and those where a clog or bubble moved the signal.

    A ten-second stretch is unsteady if the median of one of its ``markers`` is further from the
    sample's usual level than ``spreads`` times the usual distance. Level and distance are medians over
    stretches, so a short disturbance doesn't move them.
    """
    cells = cell_events(measurements, bounds=bounds)
    stretch = ten_seconds(F.col("acquired_at")).alias("stretch")
    medians = [F.median(F.when(is_finite(F.col(m)), F.col(m))).alias(m) for m in markers]
    stretches = cells.groupBy("sample_id", stretch).agg(*medians)
    levels = stretches.groupBy("sample_id").agg(*(F.median(m).alias(f"level_{m}") for m in markers))
    off = {f"off_{m}": F.abs(F.col(m) - F.col(f"level_{m}")) for m in markers}
    stretches = stretches.join(levels, "sample_id").select("sample_id", "stretch", *(c.alias(n) for n, c in off.items()))
    usual = stretches.groupBy("sample_id").agg(*(F.median(c).alias(f"usual_{c}") for c in off))
    far = F.greatest(*(F.coalesce(F.col(c) > spreads * F.col(f"usual_{c}"), F.lit(False)) for c in off))
    unsteady = stretches.join(usual, "sample_id").where(far).select("sample_id", "stretch")
    cells = cells.withColumn("stretch", stretch)
    return tuple(cells.join(unsteady, ["sample_id", "stretch"], how).select(*measurements.columns) for how in ("left_anti", "left_semi"))


def overlapping_runs(measurements: DataFrame, uploads: DataFrame) -> DataFrame:
    """Runs of different samples on one instrument that overlap, or lie less than an hour apart.

    A run is a sample's events of a day. Every run is put into each hour that it touches, with an hour
    after its end, and meets the runs that start in these hours; so each pair is found once.
    """
    day = F.to_date("acquired_at").alias("acquired_on")
    times = measurements.groupBy("sample_id", day).agg(F.min("acquired_at").alias("start"), F.max("acquired_at").alias("end"))
    runs = uploads.select("sample_id", "acquired_on", "instrument").distinct().join(times, ["sample_id", "acquired_on"])
    start, until = hour_number(F.col("start")), hour_number(F.col("end") + F.expr("INTERVAL 1 HOUR"))
    first = runs.select("instrument", F.struct("start", "sample_id", "acquired_on", "end").alias("a"), F.explode(F.sequence(start, until)).alias("hour"))
    second = runs.select("instrument", F.struct("start", "sample_id", "acquired_on").alias("b"), start.alias("hour"))
    earlier = F.struct("a.start", "a.sample_id") < F.struct("b.start", "b.sample_id")
    near = F.col("b.start") < F.col("a.end") + F.expr("INTERVAL 1 HOUR")
    return (
        first.join(second, ["instrument", "hour"])
        .where((F.col("a.sample_id") != F.col("b.sample_id")) & earlier & near)
        .select(
            "instrument",
            F.col("a.sample_id").alias("first_sample"),
            F.col("a.acquired_on").alias("first_day"),
            F.col("b.sample_id").alias("second_sample"),
            F.col("b.acquired_on").alias("second_day"),
            (F.col("b.start") <= F.col("a.end")).alias("overlaps"),
        )
    )
