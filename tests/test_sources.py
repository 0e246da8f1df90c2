"""Delimited text readers and writers."""

import os
import struct

import pytest
from pyspark.sql import functions as F

from cytospark.sources.csv import (
    MEASUREMENT_CLUSTER_MASK,
    read_experiments_csv,
    read_measurements_csv,
    read_points_csv,
    scan_text_lines,
    write_csv,
    write_sorted_tsv,
)

HEADER = ",".join(f"h{i}" for i in range(17))


def write_text(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write("\n".join(lines) + "\n")
    return folder


def read_lines(folder):
    parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
    out = []
    for p in parts:
        with open(os.path.join(folder, p)) as f:
            out += f.read().splitlines()
    return out


def test_masked_measurement_read(spark, scratch):
    # Export lines in this file are made up for the test.
    path = write_text(scratch, "m.csv", [HEADER, "S1,10,20,x,1.5,x,2.5,3.5,x,x,x,x,x,x,x,x,x"])
    got = read_measurements_csv(spark, path, mask=MEASUREMENT_CLUSTER_MASK).collect()
    assert [tuple(r) for r in got] == [("S1", 10, 20, 1.5, 2.5, 3.5)]


def test_full_measurement_read_types_and_special_values(spark, scratch):
    line = "S1,10,20,30,NaN,Infinity,-Infinity,1.0,2,3,4,5,6,7,C07,12,2025-03-04 05:06:07.123456"
    path = write_text(scratch, "m.csv", [HEADER, line, "S2,,5,,,,,,,,,,,,QC,0,2025-03-04 05:06:07.000000"])
    rows = {r["sample_id"]: r for r in read_measurements_csv(spark, path).collect()}
    r = rows["S1"]
    assert r["fsc_h"] == 30 and r["ly6c"] != r["ly6c"] and r["cd45"] == float("inf") and r["cd11b"] == float("-inf")
    assert r["acquired_at"].microsecond == 123456 and r["event_no"] == 12
    assert rows["S2"]["fsc_a"] is None and rows["S2"]["ly6c"] is None


def test_malformed_number_fails_the_read(spark, scratch):
    # A deliberately malformed export line, made up for the test.
    path = write_text(scratch, "m.csv", [HEADER, "S1,1.5,20,x,1.5,x,2.5,3.5,x,x,x,x,x,x,x,x,x"])
    with pytest.raises(Exception):
        read_measurements_csv(spark, path, mask=MEASUREMENT_CLUSTER_MASK).collect()


def test_experiment_read_keeps_spaces_and_reads_empty_as_empty(spark, scratch):
    path = write_text(scratch, "e.csv", ["a,b,c,d,e,f,g,h", "S1,x,x,x,x,x,x,Ann; Bo", 'S2,x,x,x,x,x,x,\t"Cy" ', "S3,,,,,,,"])
    got = sorted(tuple(r) for r in read_experiments_csv(spark, path).collect())
    assert got == [("S1", "Ann; Bo"), ("S2", '\t"Cy" '), ("S3", "")]


def test_points_round_trip_is_bit_exact_and_overwrites(spark, scratch):
    rows = [(1, 0.0001, 8 / 3, 2.0), (-1, float("nan"), float("inf"), -0.0), (2, 1e-310, 1.7976931348623157e308, 0.1)]
    df = spark.createDataFrame(rows, "cluster_id int, ly6c double, cd11b double, sca1 double")
    out = os.path.join(scratch, "points")
    write_csv(df, out, single_file=True)
    write_csv(df, out, single_file=True, mode="overwrite")
    assert len([p for p in os.listdir(out) if p.startswith("part-")]) == 1
    back = read_points_csv(spark, out).collect()

    def bits(r):
        return (r[0],) + tuple(struct.pack(">d", v) for v in r[1:])

    assert sorted(bits(r) for r in back) == sorted(bits(r) for r in rows)


def test_sorted_tsv_report(spark, scratch):
    df = spark.createDataFrame([("Ann", 2), ("Bo", 3), ("Cy", 2)], "researcher string, n_measurements long")
    out = os.path.join(scratch, "report")
    write_sorted_tsv(df, out, [F.desc("n_measurements"), F.asc("researcher")])
    assert read_lines(out) == ["Bo\t3", "Ann\t2", "Cy\t2"]


def test_text_line_scan(spark, scratch):
    # Raw lines, some deliberately unparsable, made up for the test.
    lines = [HEADER, "S1,10,20,x", "S2,0,20", "S3,+5,7", "S4,1.5,3", "S5,,3", "S6,150000,1", "S1,10,20,x"]
    path = write_text(scratch, "raw.txt", lines)
    got = sorted(tuple(r) for r in scan_text_lines(spark, path).collect())
    assert got == [("S1", 10.0, 20.0), ("S1", 10.0, 20.0), ("S3", 5.0, 7.0), ("S6", 150000.0, 1.0)]


def test_day_partitioned_rewrite_replaces_only_present_days(spark, scratch):
    import datetime

    from cytospark.sources.export import read_day_partitioned, write_day_partitioned
    from cytospark.schemas import MEASUREMENT_SCHEMA

    def row(sample, day, fsc):
        t = datetime.datetime(2025, 1, day, 10, 0, 0)
        return (sample, fsc, 5, 1, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, "A01", 0, t)

    out = os.path.join(scratch, "by-day")
    first = spark.createDataFrame([row("S1", 1, 10), row("S1", 2, 20), row("S2", 3, 30)], MEASUREMENT_SCHEMA)
    write_day_partitioned(first, out)
    assert sorted(p for p in os.listdir(out) if p.startswith("day=")) == ["day=2025-01-01", "day=2025-01-02", "day=2025-01-03"]
    second = spark.createDataFrame([row("S9", 2, 99)], MEASUREMENT_SCHEMA)
    with pytest.raises(Exception):
        write_day_partitioned(second, out)
    write_day_partitioned(second, out, mode="overwrite")
    got = sorted((r["sample_id"], r["fsc_a"], str(r["day"])) for r in read_day_partitioned(spark, out).collect())
    assert got == [("S1", 10, "2025-01-01"), ("S2", 30, "2025-01-03"), ("S9", 99, "2025-01-02")]


def test_day_partitioned_export_with_writers_per_day(spark, scratch):
    from cytospark.sources.export import read_day_partitioned, write_day_partitioned
    from conftest import data_dir
    from cytospark.sources import tables
    from compare import assert_same_rows, rows_of

    out = os.path.join(scratch, "by-day-salted")
    m = tables.measurements(spark, data_dir("sf0.001"))
    write_day_partitioned(m, out, files_per_day=2)
    back = read_day_partitioned(spark, out).drop("day")
    assert_same_rows(rows_of(back), rows_of(m))
    day = sorted(p for p in os.listdir(out) if p.startswith("day="))[0]
    assert len([f for f in os.listdir(os.path.join(out, day)) if f.endswith(".parquet")]) <= 2


def test_totals_table_merges_each_batch_once(spark, scratch):
    from cytospark.sources.totals_table import TotalsTable

    schema = "researcher string, n_measurements long"
    table = TotalsTable(spark, os.path.join(scratch, "totals"))
    assert table.read().collect() == []
    table.merge("2026/01", spark.createDataFrame([("Ann", 2), ("Bo", 3), (None, 1)], schema))
    for _ in range(2):
        table.merge("02", spark.createDataFrame([("Bo", 1), ("Cy", 4)], schema))
    table.merge("2", spark.createDataFrame([("Cy", 10)], schema))
    table.merge("none", spark.createDataFrame([], schema))
    assert {tuple(r) for r in table.read().collect()} == {("Ann", 2), ("Bo", 4), ("Cy", 14), (None, 1)}


def test_a_corrected_day_leaves_only_its_new_rows(spark, scratch):
    from datetime import date, datetime

    from cytospark.schemas import MEASUREMENT_SCHEMA
    from cytospark.sources.daily_load import load_uploads, read_ledger, read_loaded

    def events(*rows):
        values = [{"sample_id": s, "fsc_a": fsc, "ssc_a": 5, "event_no": i, "acquired_at": datetime(2025, 1, day)} for i, (s, fsc, day) in enumerate(rows)]
        return spark.createDataFrame([[v.get(c) for c in MEASUREMENT_SCHEMA.names] for v in values], MEASUREMENT_SCHEMA)

    runs = [("A", date(2025, 1, 1), datetime(2025, 1, 2)), ("B", date(2025, 1, 1), datetime(2025, 1, 3))]
    uploads = spark.createDataFrame(runs, "sample_id string, acquired_on date, uploaded_at timestamp_ntz")
    out = os.path.join(scratch, "load")

    def loaded():
        tables = [sorted((r["load_day"].day, r["sample_id"]) for r in read_loaded(spark, out, t).collect()) for t in ("events", "quarantine")]
        return [*tables, sorted((r["load_day"].day, *r[1:]) for r in read_ledger(spark, out).collect())]

    load_uploads(events(("A", 0, 1), ("A", 7, 1), ("B", 7, 1)), uploads, out)
    assert loaded() == [[(2, "A"), (3, "B")], [(2, "A")], [(2, 1, 2, 0, 1, 1), (3, 1, 1, 0, 1, 0)]]
    load_uploads(events(("A", 9, 1)), uploads, out, day=date(2025, 1, 2))
    assert loaded() == [[(2, "A"), (3, "B")], [], [(2, 1, 1, 0, 1, 0), (3, 1, 1, 0, 1, 0)]]
    load_uploads(events(("B", 9, 1)), uploads, out, day=date(2025, 1, 2))
    assert loaded() == [[(3, "B")], [], [(3, 1, 1, 0, 1, 0)]]
    load_uploads(events(("A", 9, 1)), uploads, out)
    assert loaded() == [[(2, "A")], [], [(2, 1, 1, 0, 1, 0)]]


def test_a_study_is_packed_again_and_others_stay(spark, scratch):
    from cytospark.schemas import EXPERIMENT_SCHEMA, MEASUREMENT_SCHEMA
    from cytospark.sources.study_release import pack_studies, read_manifest, read_study

    def measured(*rows):
        fields = [f.name for f in MEASUREMENT_SCHEMA]
        values = [{"sample_id": s, "fsc_a": fsc, "ssc_a": 9, "event_no": n} for s, fsc, n in rows]
        return spark.createDataFrame([tuple(v.get(c) for c in fields) for v in values], MEASUREMENT_SCHEMA)

    def sheet(*rows):
        return spark.createDataFrame([(s, study, *[None] * (len(EXPERIMENT_SCHEMA) - 2)) for s, study in rows], EXPERIMENT_SCHEMA)

    def manifest():
        return {r.study: tuple(r)[1:4] for r in read_manifest(spark, scratch).collect()}

    def files():
        return {os.path.join(d, f) for d, _, names in os.walk(scratch) for f in names if f.endswith(".parquet")}

    m = measured(("a", 5, 1), ("a", 5, 1), ("a", 0, 2), ("b", 5, 1), (None, 5, 1), ("x", 5, 1))
    e = sheet(("a", "A/1"), ("a", "A/1"), ("b", "A/1"), ("b", "A_1"), ("c", "A_1"), ("b", ""), (None, "none"), ("x", None))
    pack_studies(m, e, scratch)
    before, old = manifest(), files()
    assert before == {"A/1": (2, 0, 2), "A_1": (2, 1, 1), "": (1, 0, 1), "none": (0, 0, 0)}
    assert read_study(spark, scratch, "none", "samples", e).count() == 1
    pack_studies(measured(("a", 5, 1), ("a", 5, 3), ("b", 5, 1), ("b", 5, 2)), e, scratch, ["A/1"])
    assert manifest() == before | {"A/1": (2, 0, 4)}
    assert old < files()
    assert len({f.split("folder=")[1].split("/")[0] for f in files() - old if "folder=" in f}) == 1
    for study, n in (("A/1", 4), ("A_1", 1), ("", 1)):
        events = read_study(spark, scratch, study, "events", m)
        assert events.count() == n and events.columns == m.columns
    with pytest.raises(ValueError, match="not been packed"):
        read_study(spark, scratch, "B", "events", m)
