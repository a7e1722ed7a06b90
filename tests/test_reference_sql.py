"""Every report that has reference SQL returns exactly that SQL's rows at sf0.01 and on
the odd tables (nulls, repeated rows, repeated keys)."""

import pytest

from shelfwise.operators.sql import reference_sql, reference_sql_names
from shelfwise.plans import jobs
from shelfwise.streaming import jobs as live
from tests.compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("name", reference_sql_names())
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_reference_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    job = getattr(jobs, name, None) or getattr(live, name)
    df = job(spark, root)
    expected = duckdb_rows(root, reference_sql(name))
    assert_same_rows(df.collect(), expected)
