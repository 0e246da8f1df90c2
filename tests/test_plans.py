"""Physical plans: pruned scans, no Python in the hot path, no shuffle where none is needed."""

import pytest

from conftest import data_dir
from cytospark.plans import queries


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summarize_reads_only_the_needed_columns(spark):
    p = plan(queries.researcher_totals(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<sample_id:string,fsc_a:int,ssc_a:int>" in p
    assert "ReadSchema: struct<sample_id:string,researchers:string>" in p
    assert "Python" not in p and "ArrowEval" not in p


def test_gate_is_pushed_into_the_scan(spark):
    p = plan(queries.valid_counts_per_sample(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(fsc_a), IsNotNull(ssc_a)" in p or "GreaterThanOrEqual(fsc_a,1)" in p


def test_labelling_needs_no_shuffle(spark):
    p = plan(queries.nearest_centroid_labels(spark, data_dir("sf0.001")))
    assert "Exchange" not in p and "Join" not in p


def test_centroids_are_broadcast(spark):
    p = plan(queries.points_with_centroids(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p


@pytest.mark.parametrize("name", ["lowest_scatter_events", "researcher_top_samples", "nearest_events_to_centroid"])
def test_top_n_is_limited_before_the_shuffle(spark, name):
    df = getattr(queries, name)(spark, data_dir("sf0.001"))
    p = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in p


@pytest.mark.parametrize(
    "name",
    ["researcher_totals", "cluster_marker_stats", "marker_histogram", "approx_marker_quantiles", "sample_qc_summary", "trim_outliers"],
)
def test_no_python_evaluation(spark, name):
    p = plan(getattr(queries, name)(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
