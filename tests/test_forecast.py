"""The demand forecast on sales made up for the test, and its error on the store's own past."""

from datetime import date

import pytest

from shelfwise.operators import forecast
from shelfwise.plans import report_runs
from shelfwise.sources.tables import StoreTables
from tests.helpers import AS_OF, d, frame, stock_rows


@pytest.fixture
def store(spark):
    """A sells 2 on weekdays and 6 at weekends, B 1 unit every day, but 100 once; C sold long ago, D never."""
    stock = frame(spark, "stock_file", stock_rows([(s, 1, 1) for s in "ABCD"]))
    sold = [("A", d(-n), 6 if d(-n).weekday() >= 5 else 2, None, "ST1") for n in range(91)]
    sold += [("B", d(-n), 100 if n == 40 else 1, None, "ST1") for n in range(91)]
    sold += [("C", d(-91), 500, None, "ST1"), ("A", d(1), 10_000, None, "ST1"), ("X", d(-1), 9, None, "ST1"), ("A", d(0), None, None, "ST1")]
    return stock, frame(spark, "till_sales", sold)


def test_forecast_follows_the_week_and_spreads_bulk_sales(spark, store):
    rows = forecast.demand_forecast(*store, as_of=AS_OF).collect()
    assert {(r.sku_id, r.forecast_date) for r in rows} == {(s, d(n)) for s in "ABC" for n in range(1, 15)}
    units = {(r.sku_id, r.forecast_date): r.forecast_units for r in rows}
    assert all(units["C", d(n)] == 0 for n in range(1, 15))
    for sku in "AB":  # the pattern repeats each week, with busier weekends
        assert all(units[sku, d(n)] == units[sku, d(n + 7)] for n in range(1, 8))
        assert min(units[sku, x] for _, x in units if x.weekday() >= 5) > max(units[sku, x] for _, x in units if x.weekday() < 5)
    # 13 weeks of 22 + 7 units, and the 99 more: shared out by usual sales, not all given to B.
    total = 13 * 22 + 91 + 99
    assert sum(units.values()) == pytest.approx(total * 14 / 91)
    assert sum(v for (sku, _), v in units.items() if sku == "B") == pytest.approx(total * 91 / (13 * 22 + 91) * 14 / 91)


def test_static_average_and_error(spark, store):
    static = {r.sku_id: r.forecast_units for r in forecast.static_forecast(*store, as_of=AS_OF).collect()}
    assert static == {"A": 13 * 22 / 91, "B": 190 / 91, "C": 0.0}
    errors = {r.model: r for r in forecast.demand_forecast_error(*store, as_of=AS_OF, days=76).collect()}
    assert {r.actual_units for r in errors.values()} == {2 * 22 + 14}
    assert errors["seasonal"].absolute_error < errors["static average"].absolute_error
    assert forecast.demand_forecast(store[0], store[1].limit(0), as_of=AS_OF).count() == 0


@pytest.mark.parametrize("as_of", [date(2026, 6, 19), date(2026, 4, 1), date(2025, 12, 20)])
def test_forecast_beats_the_static_average_on_held_out_days(spark, sf001, as_of):
    t = StoreTables(spark, sf001)
    errors = {r.model: r for r in forecast.demand_forecast_error(t.stock, t.till_sales, as_of=as_of).collect()}
    assert errors["seasonal"].absolute_error <= 0.98 * errors["static average"].absolute_error
    assert abs(errors["seasonal"].bias_pct) <= 20


def test_run_stores_the_forecast_beside_its_error(spark, sf001, scratch_dir):
    made = report_runs.forecast_run(spark, StoreTables(spark, sf001), scratch_dir, date(2026, 6, 15))
    assert made.count() > 0 and made.where("forecast_units is null or forecast_units < 0").isEmpty()
    assert spark.read.parquet(f"{scratch_dir}/demand_forecast_error").count() == 2
