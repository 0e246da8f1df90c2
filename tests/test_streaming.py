"""Streaming jobs over files arriving in two waves, with a stop and restart between."""

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of
from conftest import data_dir
from cytospark.operators import stats, summary
from cytospark.sources import tables
from cytospark.streaming import jobs


@pytest.fixture()
def waves(spark, scratch):
    """The odd measurements cut in three files, fed in as two waves and then nothing."""
    m = tables.measurements(spark, data_dir("odd"))
    cut = m.withColumn("_chunk", (F.abs(F.hash("sample_id", "event_no")) % 3))
    input_dir = os.path.join(scratch, "input")

    def feed(run):
        for wave in ([0], [1, 2], []):
            for c in wave:
                cut.where(F.col("_chunk") == c).drop("_chunk").write.mode("append").parquet(input_dir)
            run(input_dir)

    return m, feed, scratch


def test_ingest_is_exactly_once_across_restarts(spark, waves):
    m, feed, scratch = waves
    target, ck = os.path.join(scratch, "t"), os.path.join(scratch, "ck")
    feed(lambda d: jobs.ingest(spark, d, target, ck, max_files_per_trigger=1))
    assert_same_rows(rows_of(spark.read.parquet(target)), rows_of(m))


def test_running_counts_equal_batch_counts(spark, waves):
    m, feed, scratch = waves
    target, ck = os.path.join(scratch, "t"), os.path.join(scratch, "ck")
    feed(lambda d: jobs.valid_counts(spark, d, target, ck, max_files_per_trigger=1))
    got = jobs.read_latest(spark, target, "sample_id", "n_measurements")
    assert_same_rows(rows_of(got), rows_of(summary.valid_counts_per_sample(m)))


def test_running_researcher_totals_equal_batch_totals(spark, waves):
    m, feed, scratch = waves
    e = tables.experiments(spark, data_dir("odd"))
    target, ck = os.path.join(scratch, "t"), os.path.join(scratch, "ck")
    feed(lambda d: jobs.valid_counts(spark, d, target, ck, max_files_per_trigger=1))
    got = jobs.read_researcher_totals(spark, target, e)
    assert_same_rows(rows_of(got), rows_of(summary.researcher_totals(m, e)))


def test_stream_labels_equal_batch_labels(spark, waves):
    m, feed, scratch = waves
    c = tables.fitted_centroids(spark, data_dir("odd"))
    target, ck = os.path.join(scratch, "t"), os.path.join(scratch, "ck")
    feed(lambda d: jobs.label_events(spark, d, c, target, ck))
    assert_same_rows(rows_of(spark.read.parquet(target)), rows_of(stats.nearest_centroid_labels(m, c)))


def test_watermarked_hourly_counts_never_exceed_batch_counts(spark, waves):
    m, feed, scratch = waves
    target, ck = os.path.join(scratch, "t"), os.path.join(scratch, "ck")
    feed(lambda d: jobs.hourly_counts_with_watermark(spark, d, target, ck))
    got = {(r[0], r[1]): r[2] for r in spark.read.parquet(target).collect()}
    want = {(r[0], r[1]): r[2] for r in stats.hourly_event_counts(m).collect()}
    assert got and all(k in want and n <= want[k] for k, n in got.items())


def test_late_rows_are_dropped_and_finished_hours_exact(spark, scratch):
    """Three files in turn; the second moves the watermark past the hour that the third comes back to."""
    import datetime

    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        target, ck, source = (os.path.join(scratch, x) for x in ("t", "ck", "in"))
        # 02:30 on this day doesn't exist in Los Angeles.
        hours = [[(2, 30), (2, 40), (3, 5)], [(9, 0)], [(2, 50), (9, 10)], [(14, 0)]]
        for times in hours:
            rows = [("s", 5, 5, i, datetime.datetime(2025, 3, 9, h, m)) for i, (h, m) in enumerate(times)]
            df = spark.createDataFrame(rows, "sample_id string, fsc_a int, ssc_a int, event_no long, acquired_at timestamp_ntz")
            df.coalesce(1).write.mode("append").parquet(source)
            jobs.hourly_counts_with_watermark(spark, source, target, ck)
        got = sorted((r["window_start"].hour, r["n_events"]) for r in spark.read.parquet(target).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [(2, 2), (3, 1), (9, 2)]


def test_wall_clock_instant_keeps_the_stored_hour(spark):
    import datetime

    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([(datetime.datetime(2025, 3, 4, 5, 6, 7, 123456),)], "t timestamp_ntz")
        got = df.select(F.unix_micros(jobs.wall_clock_instant("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    want = int((datetime.datetime(2025, 3, 4, 5, 6, 7, 123456) - datetime.datetime(1970, 1, 1)).total_seconds() * 1e6)
    assert got == want


def test_bead_alarms_are_raised_and_corrected(spark, scratch):
    """Made-up bead levels: steady for 30 days, then 9 high ones. Late rows then turn the fifth of them low."""
    import datetime

    target, ck, source = (os.path.join(scratch, x) for x in ("t", "ck", "in"))
    first = datetime.datetime(2025, 1, 1, 12)

    def arrive(levels, well="QC"):
        rows = [(5, 5, well, float(v), first + datetime.timedelta(days=d)) for d, v in levels]
        df = spark.createDataFrame(rows, "fsc_a int, ssc_a int, well string, cd3 double, acquired_at timestamp_ntz")
        df.coalesce(1).write.mode("append").parquet(source)
        jobs.bead_alarms(spark, source, target, ck)
        got = jobs.read_bead_alarms(spark, target).collect()
        return sorted((r.marker, *((day - first.date()).days for day in r[1:4]), r.direction) for r in got)

    assert arrive([(d, 2 + d % 2) for d in range(0, 60, 2)]) == []
    assert arrive([(d, 9) for d in range(70, 79)] + [(79, float("nan"))]) == [("cd3", 70, 77, 78, "above")]
    assert arrive([(74, -900), (90, 1)]) == []
    assert arrive([(d, 0) for d in range(91, 99)]) == [("cd3", 90, 97, 98, "below")]
    assert arrive([(94, 50)], well="A1") == [("cd3", 90, 97, 98, "below")]


def test_bead_drifts_match_a_plain_loop(spark):
    """All days of the table, with a short base and short runs so that there are drifts to find."""
    from collections import defaultdict
    from math import fsum, isfinite

    from cytospark.operators.bead_levels import bead_drifts, daily_bead_sums
    from cytospark.schemas import MARKERS

    m = tables.measurements(spark, data_dir("sf0.01"))
    got = bead_drifts(daily_bead_sums(m), base_days=5, run_days=2).select("marker", F.inline("drifts"))
    values = defaultdict(list)
    for r in m.where("well = 'QC' and fsc_a between 1 and 150000 and ssc_a between 1 and 150000").collect():
        for c in MARKERS:
            if r[c] is not None and isfinite(r[c]):
                values[c, r.acquired_at.date()].append(r[c])
    expected = []
    for c in MARKERS:
        levels = [(d, fsum(v) / len(v)) for (marker, d), v in sorted(values.items()) if marker == c]
        base = fsum(v for _, v in levels[:5]) / 5
        run, side = [], None
        for d, v in [*levels[5:], (None, base)]:
            now = "above" if v > base else "below" if v < base else None
            if now != side:
                if side and len(run) >= 2:
                    expected.append((c, run[0], run[1], run[-1], side))
                run, side = [], now
            run.append(d)
    assert expected and sorted(map(tuple, got.collect())) == sorted(expected)
