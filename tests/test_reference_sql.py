"""Every query with a DuckDB statement returns the same rows as that statement."""

import pytest

from compare import assert_same_rows, duck, rows_of
from conftest import data_dir
from cytospark.plans import queries
from cytospark.plans.reference_sql import REFERENCE_SQL


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, name, folder):
    d = data_dir(folder)
    cols, want = duck(REFERENCE_SQL[name], d)
    df = getattr(queries, name)(spark, d)
    assert df.columns == cols
    assert_same_rows(rows_of(df), want)
