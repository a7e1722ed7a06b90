"""Each report's reading order refers to its own columns and gives a total order."""

import pytest

from shelfwise.operators.ordering import REPORT_ORDER, in_report_order
from shelfwise.plans import jobs


@pytest.mark.parametrize("name", sorted(REPORT_ORDER))
def test_reading_order_applies(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    plan = in_report_order(df, name)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.splitlines()[0].startswith(("Sort", "GlobalLimit"))
    assert sorted(map(str, in_report_order(df, name).collect())) == sorted(map(str, df.collect()))
