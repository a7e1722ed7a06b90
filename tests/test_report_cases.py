"""Hand-computed cases: band edges, NULL paths and the semantics each report keeps."""

from datetime import date
from decimal import Decimal

import pytest

from shelfwise.operators import replenishment, stockouts, suppliers, turnover
from shelfwise.sources.checks import stock_data_checks
from tests.helpers import AS_OF, d, frame, stock_rows

# Book and counted quantities of one aisle, in the per-SKU report's order.
COUNT_CASES = [
    ("S1", 10, None), ("S2", 80, 23), ("S3", 22, 16), ("S4", 60, 55),
    ("S5", 15, 18), ("S6", 32, 30), ("S7", 48, 48), ("S8", 0, 0),
]


@pytest.fixture
def counted(spark):
    stock = frame(spark, "stock_file", stock_rows([(s, q, 2.00) for s, q, _ in COUNT_CASES]))
    counts = frame(
        spark,
        "shelf_counts",
        [(s, AS_OF, c, "C1") for s, _, c in COUNT_CASES if c is not None],
    )
    return stock, counts


def _turnover_inputs(spark, sales, snaps, sale_cost=2.0):
    stock = frame(spark, "stock_file", stock_rows([("T", 1, 2.00)]))
    till = frame(spark, "till_sales", [("T", d(-1), q, Decimal(str(sale_cost)), "ST001") for q in sales])
    snapshots = frame(spark, "stock_snapshots", [("T", d(-i), q) for i, q in enumerate(snaps)])
    return stock, till, snapshots


@pytest.mark.parametrize(
    "sales,snaps,cost,fanout,expected",
    [
        ([10, 20], [10, 20, 30], 2.0, False, (30, 40.0, 1.5, 243, "Slow Mover")),
        ([10, 20], [10, 20, 30], 2.0, True, (90, 40.0, 4.5, 81, "Normal")),
        ([10, 20], [10, 20, 30], 3.0, False, (30, 40.0, 2.25, 162, "Slow Mover")),
        ([5], [0, 0], 2.0, False, (5, 0.0, None, None, "No Movement")),
        ([999], [1000], 2.0, False, (999, 2000.0, 1.0, 365, "Slow Mover")),
    ],
)
def test_sku_turnover_cases(spark, sales, snaps, cost, fanout, expected):
    stock, till, snapshots = _turnover_inputs(spark, sales, snaps, cost)
    row = turnover.sku_turnover(stock, till, snapshots, as_of=AS_OF, fanout=fanout).collect()[0]
    assert tuple(row)[3:] == expected


def test_four_band_uses_unrounded_ratio(spark):
    stock, till, snapshots = _turnover_inputs(spark, [999], [1000])
    row = turnover.sku_turnover_four_band(stock, till, snapshots, as_of=AS_OF).collect()[0]
    assert (row.turnover_rate, row.stock_classification) == (0.999, "Dead Stock")
    stock, till, snapshots = _turnover_inputs(spark, [5], [0, 0])
    row = turnover.sku_turnover_four_band(stock, till, snapshots, as_of=AS_OF).collect()[0]
    assert (row.turnover_rate, row.stock_classification) == (None, "Dead Stock")


def test_fanout_equals_the_literal_three_way_join(spark):
    stock, till, snapshots = _turnover_inputs(spark, [10, 20, 7], [10, 20, 30, None])
    got = turnover.sku_turnover(stock, till, snapshots, as_of=AS_OF, fanout=True).collect()[0]
    joined = till.join(snapshots, "sku_id").join(stock.select("sku_id"), "sku_id")
    units = joined.groupBy().sum("quantity_sold").collect()[0][0]
    assert got.total_units_sold == units


def test_dead_stock_cases(spark):
    stock = frame(
        spark,
        "stock_file",
        [r[:7] + (date(2026, 4, 10),) + r[8:] if r[0] == "N" else r
         for r in stock_rows([("L", 5, 1.0), ("M", 5, 1.0), ("N", 5, 1.0)])],
    )
    till = frame(
        spark,
        "till_sales",
        [("L", date(2026, 1, 15), 1, None, "ST1"), ("M", date(2026, 1, 14), 1, None, "ST1")],
    )
    snaps = frame(spark, "stock_snapshots", [(s, AS_OF, 3) for s in "LMN"])
    rows = {r.sku_id: r for r in turnover.dead_stock(stock, till, snaps, as_of=AS_OF).collect()}
    assert set(rows) == {"M", "N"}
    assert rows["M"].days_since_last_sale == 91
    assert (rows["N"].last_sale_date, rows["N"].days_since_last_sale) == (date(2026, 4, 10), 5)


@pytest.mark.parametrize("stock_qty,status", [(5, "REORDER NOW"), (6, "Reorder Soon"), (9, "Sufficient Stock")])
def test_reorder_points_cases(spark, stock_qty, status):
    stock = frame(spark, "stock_file", stock_rows([("R", 0, 1.0)]))
    till = frame(spark, "till_sales", [("R", d(-3), 100, None, "ST1")])
    snaps = frame(spark, "stock_snapshots", [("R", AS_OF, stock_qty)])
    row = replenishment.reorder_points(stock, till, snaps, as_of=AS_OF).collect()[0]
    assert (row.avg_daily_sales, row.reorder_point, row.reorder_status) == (1.11, 6, status)


def test_supplier_offsetting_deliveries_are_not_listed(spark):
    po = frame(
        spark,
        "purchase_orders",
        [(1, 1, "Acme", "A", d(-9), d(-2), 10, 8, Decimal("1.00")),
         (1, 2, "Acme", "B", d(-9), d(-2), 10, 12, Decimal("1.00"))],
    )
    assert suppliers.supplier_delivery_variance(po, as_of=AS_OF).count() == 0
    fill = suppliers.supplier_fill_rate(po, as_of=AS_OF).collect()[0]
    assert (fill.orders, fill.fulfilled_orders, fill.fill_rate_pct) == (1, 0, 0.0)


def test_reorder_alert_cases(spark):
    stock = frame(spark, "stock_file", stock_rows([("L", 10, 4.99), ("C", 76, 1.0), ("N", 4, 2.0)]))
    feed = frame(
        spark,
        "daily_sales",
        [("L", d(-i), q, "ST1") for i, q in enumerate([3, 3, 4, 3])]
        + [("C", d(-1), 25, "ST1"), ("N", d(-1), 0, "ST1"), ("N", d(-40), 9, "ST1")],
    )
    rows = {r.sku_id: r for r in replenishment.reorder_alerts(stock, feed, as_of=AS_OF).collect()}
    low = rows["L"]
    assert (low.avg_daily_sales, low.days_of_supply, low.reorder_status) == (3.25, 3.1, "LOW")
    assert (low.suggested_reorder_qty, low.estimated_reorder_cost) == (88, 436.63)
    assert (rows["C"].days_of_supply, rows["C"].reorder_status) == (3.0, "CRITICAL")
    none = rows["N"]
    assert (none.avg_daily_sales, none.days_of_supply, none.reorder_status) == (0.0, None, "NO SALES DATA")
    assert (none.suggested_reorder_qty, none.estimated_reorder_cost) == (0, 0.0)
    order = [r.sku_id for r in replenishment.reorder_alerts(stock, feed, as_of=AS_OF).collect()]
    assert order == ["C", "N", "L"]


def test_stockout_episodes_runs(spark):
    snaps = frame(
        spark,
        "stock_snapshots",
        [("Z", d(-5), 0), ("Z", d(-4), 0), ("Z", d(-3), 4), ("Z", d(-2), 0), ("Z", d(0), 0),
         ("Z", d(0), None), ("Y", d(-1), None), ("Y", d(0), 0), ("Y", d(0), 2)],
    )
    rows = sorted(tuple(r) for r in stockouts.stockout_episodes(snaps, as_of=AS_OF).collect())
    assert rows == [
        ("Z", d(-5), d(-4), 2, False),
        ("Z", d(-2), d(-2), 1, False),
        ("Z", d(0), d(0), 1, True),
    ]


def test_stock_data_checks_report_every_rule(spark):
    stock = frame(
        spark,
        "stock_file",
        stock_rows([("A", 1, 1.0, "Games & Toys", "D"), ("A", 1, 1.0, "Games & Toys", "D"),
                    ("B", 1, 1.0, "Games & Toys", "Z"), ("C", 1, 1.0, "Personal Care", "A"),
                    ("E", 1, 1.0, "Games & Toys", None)]),
    )
    feed = frame(spark, "daily_sales", [("A", AS_OF, 1, "ST1"), ("A ", AS_OF, 1, "ST1")])
    got = {r.rule: r.violations for r in stock_data_checks(stock, feed).collect()}
    assert got == {"duplicate_sku": 1, "orphan_sale": 1, "bad_zone": 2, "zone_category_mismatch": 1}
    clean = stock_data_checks(stock.limit(0), feed.limit(0)).collect()
    assert sorted((r.rule, r.violations) for r in clean) == sorted(
        (k, 0) for k in ("duplicate_sku", "orphan_sale", "bad_zone", "zone_category_mismatch")
    )


def test_top_stockout_skus_ties(spark):
    freq = spark.createDataFrame(
        [("A", 3, 5), ("B", 3, 7), ("C", 1, 9), ("D", 3, 5), ("E", 2, 2), ("F", 1, 1), ("G", 1, 1)],
        "sku_id string, episodes long, days_out long",
    )
    assert [r.sku_id for r in stockouts.top_stockout_skus(freq).collect()] == ["B", "A", "D", "E", "C"]
