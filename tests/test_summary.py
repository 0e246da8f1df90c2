"""The summarize job's dataflow on hand-worked rows."""

from cytospark.operators import summary
from cytospark.schemas import EXPERIMENT_SCHEMA


def measurements(spark, rows):
    return spark.createDataFrame(rows, "sample_id string, fsc_a int, ssc_a int")


def experiments(spark, rows):
    full = [(s, None, None, None, None, None, None, r) for s, r in rows]
    return spark.createDataFrame(full, EXPERIMENT_SCHEMA)


def test_researcher_totals_hand_worked(spark):
    # Samples and researcher names are made up for the test.
    m = measurements(
        spark,
        [
            ("S1", 1, 1), ("S1", 150000, 150000), ("S1", 0, 500), ("S1", 500, 150001),
            ("S2", 10, 10), ("S2", 150001, 10), ("S2", 10, 0),
            ("S3", -5, 10),
            ("S4", 20, 20),
        ],
    )
    e = experiments(spark, [("S1", "Ann; Bo"), ("S2", "Bo;Cy;Cy;"), ("S3", "Di"), ("S5", "Ed")])
    got = [tuple(r) for r in summary.researcher_totals(m, e).collect()]
    assert got == [("Bo", 3), ("Ann", 2), ("Cy", 2)]


def test_repeated_registration_counts_twice_and_distinct_totals_once(spark):
    m = measurements(spark, [("S1", 5, 5)] * 3)
    e = experiments(spark, [("S1", "Ann; Ann"), ("S1", "Ann")])
    assert summary.researcher_totals(m, e).collect()[0]["n_measurements"] == 9
    row = summary.researcher_distinct_totals(m, e).collect()[0]
    assert (row["researcher"], row["n_samples"], row["n_measurements"]) == ("Ann", 1, 3)


def test_top_samples_rank_by_count_then_id(spark):
    m = measurements(spark, [("A", 5, 5)] * 3 + [("B", 5, 5)] * 3 + [("C", 5, 5)] * 2 + [("D", 5, 5)] * 5)
    e = experiments(spark, [(s, "X") for s in "ABCD"])
    got = [(r["rank"], r["sample_id"]) for r in summary.researcher_top_samples(m, e).orderBy("rank").collect()]
    assert got == [(1, "D"), (2, "A"), (3, "B")]
