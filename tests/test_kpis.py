"""The daily metrics against the reports they are named after, run once per date."""

import random
from datetime import date, timedelta
from decimal import Decimal

import pytest
from shelfwise.operators import kpis
from shelfwise.plans.report_runs import kpi_history_run
from shelfwise.sources.tables import StoreTables
from tests.helpers import AS_OF, d, frame, stock_rows


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up facts around the edges of the windows: sparse, with nulls, repeats and split deliveries."""
    rng = random.Random(5)
    sku, day = lambda: rng.choice("ABCDX"), lambda: d(-rng.randint(0, 125))
    units = lambda top: rng.choice([None, 0, *range(1, top)])
    made = {
        "shelf_counts": [(sku(), day(), units(4), None) for _ in range(60)],
        "till_sales": [(sku(), day(), units(9), Decimal(rng.randint(1, 9)), "ST1") for _ in range(25)],
        "stock_snapshots": [(sku(), d(-n), rng.choice([None, 0, 0, 3])) for n in range(126) for _ in range(2)],
        "period_counts": [(s, d(-n), rng.randint(0, 9), units(9)) for s in "ABX" for n in (2, 20, 33, 60)],
        "purchase_orders": [
            (rng.randint(1, 6), k, "S", sku(), d(-130), day(), 5, rng.choice([None, 4, 5, 5, 5, 6]), Decimal(1)) for k in range(40)
        ],
        "stock_returns": [(sku(), day(), rng.randint(1, 3), "ST1", None) for _ in range(30)],
    }
    stock = frame(spark, "stock_file", stock_rows([(s, 2, 1.5 + k) for k, s in enumerate("ABCD")]))
    return stock, {name: frame(spark, name, rows).cache() for name, rows in made.items()}


ORDER = ("shelf_counts", "till_sales", "stock_snapshots", "period_counts", "purchase_orders", "stock_returns")


def test_dates_without_data_have_a_row(spark, tables):
    stock, t = tables
    rows = kpis.daily_kpi_history(stock, *[t[name].limit(0) for name in ORDER], as_of=AS_OF, history=1).collect()
    assert sorted(map(tuple, rows)) == [(d(n), None, None, None, None, None, 0, None) for n in (-1, 0)]


def test_a_run_replaces_only_its_dates(spark, sf001, scratch_dir):
    t, last = StoreTables(spark, sf001), date(2026, 6, 15)
    first = {r.kpi_date: r for r in kpi_history_run(spark, t, scratch_dir, last, history=3).collect()}
    again = {r.kpi_date: r for r in kpi_history_run(spark, t, scratch_dir, last - timedelta(2), history=3).collect()}
    assert all(first[day] == row for day, row in again.items() if day in first)
    stored = spark.read.parquet(f"{scratch_dir}/daily_kpi_history")
    assert sorted(r.kpi_date for r in stored.collect()) == [last - timedelta(n) for n in range(5, -1, -1)]
