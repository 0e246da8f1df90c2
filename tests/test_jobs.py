"""The three jobs end to end, through files, chained as a team runs them."""

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of
from conftest import data_dir
from cytospark.operators import kmeans
from cytospark.plans import jobs, queries
from cytospark.sources import tables
from cytospark.sources.csv import read_csv_by_position, read_points_csv
from pyspark.sql import types as T

EXPORT = dict(header=True, quote="", nullValue="", emptyValue="", ignoreLeadingWhiteSpace=False,
              ignoreTrailingWhiteSpace=False, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS")


def lines(folder):
    out = []
    for p in sorted(x for x in os.listdir(folder) if x.startswith("part-")):
        with open(os.path.join(folder, p)) as f:
            out += f.read().splitlines()
    return out


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("exports"))
    d = data_dir("sf0.001")
    m = os.path.join(base, "measurements")
    tables.measurements(spark, d).write.options(**EXPORT).csv(m)
    e = os.path.join(base, "experiments")
    exp = tables.experiments(spark, d)
    clean = F.lit(True)
    for c in exp.columns:
        clean = clean & F.coalesce(~F.col(c).cast("string").rlike('[,"\r\n]'), F.lit(True))
    exp.where(clean).write.options(**EXPORT).csv(e)
    return base, m, e, exp.where(clean)


def test_summarize_job_writes_both_outputs(spark, exports):
    base, m, e, exp = exports
    totals_out, report_out = os.path.join(base, "totals"), os.path.join(base, "totals_report")
    jobs.summarize(spark, m, e, totals_out, report_out)
    want = queries.summary.researcher_totals(tables.measurements(spark, data_dir("sf0.001")), exp)
    schema = T.StructType([T.StructField("researcher", T.StringType()), T.StructField("n_measurements", T.LongType())])
    got = read_csv_by_position(spark, totals_out, schema, header=False, empty_string_as_null=False)
    assert_same_rows(rows_of(got), rows_of(want))
    report = [tuple(l.split("\t")) for l in lines(report_out)]
    assert [(r, int(n)) for r, n in report] == [tuple(r) for r in want.collect()]


def test_cluster_then_recluster_jobs_through_files(spark, exports):
    base, m, _, _ = exports
    d = data_dir("sf0.001")
    init = kmeans.starting_centroids(tables.initial_centroids(spark, d), "k5_a")
    out = {k: os.path.join(base, k) for k in ("report", "sorted", "points", "centroids", "r_report", "r_sorted")}
    first = jobs.cluster(spark, m, out["report"], out["sorted"], out["points"], out["centroids"], init=init)
    assert_same_rows(rows_of(first.report), rows_of(queries.cluster_report(spark, d)))
    saved = read_points_csv(spark, out["points"])
    assert saved.count() == queries.valid_events(spark, d).count()
    sorted_ids = [int(l.split("\t")[0]) for l in lines(out["sorted"])]
    assert sorted_ids == sorted(sorted_ids)
    second = jobs.recluster(spark, out["points"], out["centroids"], out["r_report"], out["r_sorted"], init=init)
    direct = jobs.recluster_report(saved, read_points_csv(spark, out["centroids"]), init)
    assert_same_rows(rows_of(second.report), rows_of(direct.report))
    assert sum(r["n_measurements"] for r in second.report.collect()) <= saved.where("cluster_id != -1").count()


def test_seeded_cluster_job_and_text_order(spark, exports):
    base, m, _, _ = exports
    out = [os.path.join(base, f"seeded_{k}") for k in range(4)]
    res = jobs.cluster(spark, m, *out, k=12, rounds=2, legacy_order=True)
    ids = [int(l.split("\t")[0]) for l in lines(out[1])]
    assert ids == sorted(ids, key=str)
    assert len(res.fit.centres[None]) <= 12


def test_job_arguments_are_checked(spark, exports):
    base, m, _, _ = exports
    with pytest.raises(ValueError):
        jobs.cluster(spark, m, *[os.path.join(base, f"bad{k}") for k in range(4)], k=0)


def test_command_line_entry_point(spark, exports):
    base, m, e, _ = exports
    totals_out, report_out = os.path.join(base, "cli_totals"), os.path.join(base, "cli_report")
    jobs.main(["summarize", m, e, totals_out, report_out])
    report = [tuple(l.split("\t")) for l in lines(report_out)]
    counts = [int(n) for _, n in report]
    assert report and counts == sorted(counts, reverse=True)
    with pytest.raises(SystemExit):
        jobs.main(["cluster", m])


def raw(folder):
    """All bytes of a text output, part files in name order."""
    parts = sorted(x for x in os.listdir(folder) if x.startswith("part-"))
    return b"".join(open(os.path.join(folder, p), "rb").read() for p in parts)


def test_jobs_run_again_only_when_asked(spark, scratch):
    """Names with a quote and a tab stand in the files as they are. They are made up for the test."""
    m, e = os.path.join(scratch, "m.csv"), os.path.join(scratch, "e.csv")
    with open(m, "w") as f:
        f.write("h\n" + "".join(f"s{i % 2},{5 + i},9,1,{i}.5,1,{i}.25,1,0.5{',1' * 5},A1,{i},2025-02-03 04:05:06\n" for i in range(9)))
    with open(e, "w") as f:
        f.write('h\ns0,a,b,c,d,2025-02-03,n,"An;B\tC\ns1,a,b,c,d,2025-02-03,n,B\tC\n')
    out = [os.path.join(scratch, x) for x in "abcdef"]
    runs = [
        lambda **o: jobs.summarize(spark, m, e, out[0], out[1], **o),
        lambda **o: jobs.cluster(spark, m, *out[2:], k=2, rounds=2, **o),
    ]
    for run in runs:
        run()
        before = {p: raw(p) for p in out if os.path.exists(p)}
        with pytest.raises(FileExistsError):
            run()
        run(overwrite=True)
        assert {p: raw(p) for p in before} == before
    assert raw(out[1]) == b'B\tC\t9\n"An\t5\n'
    assert sorted(raw(out[0]).splitlines()) == [b'"An,5', b"B\tC,9"]
    again = [os.path.join(scratch, x) for x in "gh"]
    for overwrite in (False, True):
        jobs.recluster(spark, out[4], out[5], *again, k=2, rounds=2, overwrite=overwrite)
    with pytest.raises(ValueError):
        jobs.summarize(spark, m, e, out[0], out[0], overwrite=True)
