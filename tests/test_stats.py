"""Statistics and quality reports against brute-force versions over the test tables."""

import itertools
import math
import os
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from conftest import data_dir
from cytospark.operators import stats
from cytospark.plans import queries
from cytospark.sources import tables

FOLDERS = ["sf0.001", "odd"]


def valid_pdf(spark, d):
    m = tables.measurements(spark, d).toPandas()
    ok = m.fsc_a.between(1, 150000) & m.ssc_a.between(1, 150000)
    return m[ok.fillna(False).astype(bool)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_marker_quantiles_rank_tolerance(spark, folder):
    d = data_dir(folder)
    v = valid_pdf(spark, d)
    got = queries.approx_marker_quantiles(spark, d).collect()
    assert got
    for r in got:
        vals = np.sort(v.loc[v.sample_id == r["sample_id"], r["marker"]].to_numpy(dtype=float))
        vals = vals[np.isfinite(vals)]
        n = len(vals)
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            allowed = {vals[i - 1] for i in range(1, n + 1) if abs(i - target) <= 0.01 * n}
            assert r[col] in allowed


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_samples_exact_below_100(spark, folder):
    d = data_dir(folder)
    pairs = queries.researcher_sample_pairs(spark, d).collect()
    exact = defaultdict(set)
    for r in pairs:
        exact[r["researcher"]].add(r["sample_id"])
    got = {r["researcher"]: r["n_samples"] for r in queries.approx_distinct_samples_per_researcher(spark, d).collect()}
    assert set(got) == set(exact)
    for k, s in exact.items():
        if len(s) < 100:
            assert got[k] == len(s)
        else:
            assert abs(got[k] - len(s)) <= 0.05 * len(s)


@pytest.mark.parametrize("folder", FOLDERS)
def test_name_variants_brute_force(spark, folder):
    d = data_dir(folder)
    tokens = [r["researcher"] for r in queries.researcher_sample_pairs(spark, d).collect()]
    occ = Counter(tokens)
    canon = {t: unicodedata.normalize("NFC", t).strip().lower() for t in occ}
    groups = Counter(c for c in canon.values())
    want = Counter((canon[t], t, n) for t, n in occ.items() if canon[t] != "" and groups[canon[t]] > 1)
    got = Counter(tuple(r) for r in queries.researcher_name_variants(spark, d).collect())
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_compositions_sum_to_one(spark, folder):
    d = data_dir(folder)
    per = defaultdict(float)
    for r in queries.cluster_composition_per_researcher(spark, d).collect():
        per[r["researcher"]] += r["fraction"]
    assert per and all(abs(v - 1.0) < 1e-9 for v in per.values())


@pytest.mark.parametrize("folder", FOLDERS)
def test_qc_summary_law(spark, folder):
    for r in queries.sample_qc_summary(spark, data_dir(folder)).collect():
        assert r["n_valid"] + r["n_scatter_null"] + r["n_out_of_range"] == r["n_rows"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_cluster_marker_stats_against_pandas(spark, folder):
    d = data_dir(folder)
    labels = queries.nearest_centroid_labels(spark, d).toPandas()
    v = valid_pdf(spark, d).reset_index(drop=True)
    v["cluster_id"] = tables.measurements(spark, d).where(
        "fsc_a between 1 and 150000 and ssc_a between 1 and 150000"
    ).toPandas().pipe(lambda _: labels["cluster_id"].to_numpy())
    v = v[v.cluster_id != -1]
    got = {(r["cluster_id"], r["marker"]): r for r in queries.cluster_marker_stats(spark, d).collect()}
    for (cid, marker), r in got.items():
        x = v.loc[v.cluster_id == cid, marker].to_numpy(dtype=float)
        x = x[np.isfinite(x)]
        assert r["n"] == len(x)
        if len(x):
            assert math.isclose(r["mean"], x.mean(), rel_tol=1e-9, abs_tol=1e-12)
            assert r["min"] == x.min() and r["max"] == x.max()
        if len(x) >= 2:
            assert math.isclose(r["stddev"], x.std(ddof=1), rel_tol=1e-7, abs_tol=1e-12)
        else:
            assert r["stddev"] is None


def test_stats_of_duplicates_partition_the_table(spark):
    d = data_dir("odd")
    m = tables.measurements(spark, d)
    dup = queries.duplicate_event_rows(spark, d).collect()
    distinct = queries.distinct_measurements(spark, d).count()
    assert sum(r["copies"] for r in dup) - len(dup) == m.count() - distinct
    rejects = queries.gate_rejects(spark, d).count()
    assert rejects + queries.valid_events(spark, d).count() == m.count()


def late_by_brute_force(events, uploads, delay=3600):
    runs = {(u["sample_id"], u["acquired_on"]): (u["instrument"], u["uploaded_at"]) for u in uploads}
    arrived = sorted((runs[k][1], runs[k][0], e) for e in events if (k := (e["sample_id"], e["acquired_at"].date())) in runs)
    newest, late, i = {}, Counter(), 0
    for at, moment in itertools.groupby(arrived, key=lambda a: a[0]):
        moment = list(moment)
        for _, instrument, e in moment:
            seen = newest.get(instrument)
            if seen and (seen - e["acquired_at"]).total_seconds() > delay:
                late[(e["sample_id"], e["event_no"], e["acquired_at"], seen)] += 1
        for _, instrument, e in moment:
            newest[instrument] = max(newest.get(instrument, e["acquired_at"]), e["acquired_at"])
    return late


@pytest.mark.parametrize("files", [1, 12])
def test_late_arrivals_brute_force(spark, scratch, files):
    from cytospark.operators import quality

    d = data_dir("odd")
    uploads = tables.uploads(spark, d)
    path = os.path.join(scratch, "events")
    tables.measurements(spark, d).repartition(files).write.parquet(path)
    events = spark.read.parquet(path)
    want = late_by_brute_force(events.select("sample_id", "event_no", "acquired_at").collect(), uploads.collect())
    got = quality.late_arrivals(events, uploads).select("sample_id", "event_no", "acquired_at", "newest_seen")
    assert Counter(tuple(r) for r in got.collect()) == want and want


def test_empty_sample_ids_are_counted(spark):
    e = spark.createDataFrame([("", "Ada"), ("s1", "Ada"), ("s1", "Ada")], "sample_id string, researchers string")
    assert [tuple(r) for r in stats.approx_distinct_samples_per_researcher(e).collect()] == [("Ada", 2)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_canonical_totals_brute_force(spark, folder):
    d = data_dir(folder)
    counts = {r["sample_id"]: r["n_measurements"] for r in queries.valid_counts_per_sample(spark, d).collect()}
    totals, spellings = Counter(), defaultdict(set)
    for r in queries.researcher_sample_pairs(spark, d).collect():
        c = unicodedata.normalize("NFC", r["researcher"]).strip().lower()
        if c and r["sample_id"] in counts:
            totals[c] += counts[r["sample_id"]]
            spellings[c].add(r["researcher"])
    got = {r["researcher"]: (r["n_measurements"], r["n_spellings"]) for r in queries.researcher_totals_canonical(spark, d).collect()}
    assert got == {c: (n, len(spellings[c])) for c, n in totals.items()}


def test_bead_drift_shares_sum_to_one(spark):
    d = data_dir("odd")
    per_day = defaultdict(float)
    rows = queries.bead_cluster_drift(spark, d).collect()
    for r in rows:
        per_day[r["day"]] += r["fraction"]
    assert rows and all(abs(v - 1.0) < 1e-9 for v in per_day.values())
    n = sum(r["n_events"] for r in rows)
    assert n == sum(r["n_events"] for r in queries.daily_bead_summary(spark, d).collect())
