"""Reports against values worked out by hand."""

from datetime import date
from decimal import Decimal

from shelfwise.operators import book_stock, replenishment, stockouts, suppliers, turnover
from tests.helpers import AS_OF, d, frame, stock_rows


def test_category_turnover_averages_the_turnover_of_its_skus(spark):
    # A: 30 units sold over a mean stock of 10 is 3 turns; B: 10 over 20 is half a turn.
    stock = frame(spark, "stock_file", stock_rows([("A", 10, 2), ("B", 20, 4)]))
    tills = frame(spark, "till_sales", [("A", d(-1), 30, Decimal("2.00"), "ST1"), ("B", d(-2), 10, Decimal("4.00"), "ST1")])
    snaps = frame(spark, "stock_snapshots", [("A", d(-1), 10), ("B", d(-1), 15), ("B", d(0), 25)])
    row = turnover.category_turnover(stock, tills, snaps, as_of=AS_OF).first()
    assert (row.total_skus, row.avg_turnover_rate) == (2, 1.75)
    assert (row.dead_stock_sku_count, row.dead_stock_value_gbp) == (1, 100.0)


def test_dead_stock_recovery_counts_skus_without_recent_sales(spark):
    stock = frame(spark, "stock_file", stock_rows([("A", 1, 10), ("B", 1, 10), ("C", 1, 10)]))
    tills = frame(spark, "till_sales", [("A", d(-90), 1, None, "ST1"), ("B", d(-91), 1, None, "ST1")])
    snaps = frame(spark, "stock_snapshots", [("A", d(0), 5), ("B", d(0), 5), ("C", d(0), 1)])
    row = turnover.dead_stock_recovery(stock, tills, snaps, as_of=AS_OF).first()
    assert (row.dead_skus, row.capital_gbp, row.recover_low_gbp, row.recover_high_gbp) == (2, 60.0, 18.0, 24.0)


def test_lead_time_trend_compares_months(spark):
    stock = frame(spark, "stock_file", stock_rows([("A", 1, 1)]))  # lead time: 5 days

    def line(n, sku, ordered, delivered):
        return (n, 1, "Brightco", sku, ordered, delivered, 1, 1, Decimal("1.00"))

    orders = frame(spark, "purchase_orders", [
        line(1, "A", date(2026, 1, 1), date(2026, 1, 5)), line(2, "A", date(2026, 1, 1), date(2026, 1, 8)),
        line(3, "A", date(2026, 3, 1), date(2026, 3, 11)), line(4, "X", date(2026, 3, 1), date(2026, 3, 2)),
        line(5, "A", date(2026, 4, 1), None),
    ])
    rows = suppliers.supplier_lead_time_trend(orders, stock, as_of=AS_OF).orderBy("month").collect()
    assert [tuple(r)[2:] for r in rows] == [(2, 5.5, 50.0, None, None), (2, 5.5, 100.0, 0.0, 50.0)]


def test_category_without_slow_skus_holds_no_dead_stock(spark):
    stock = frame(spark, "stock_file", stock_rows([("A", 10, 2)]))
    tills = frame(spark, "till_sales", [("A", d(-1), 30, Decimal("2.00"), "ST1")])
    row = turnover.category_turnover(stock, tills, frame(spark, "stock_snapshots", [("A", d(-1), 10)]), as_of=AS_OF).first()
    assert (row.dead_stock_sku_count, row.dead_stock_value_gbp) == (0, 0.0)


def test_recovery_waits_for_stock_above_the_reorder_point(spark):
    # Lead time 5 days; A sells 90 units in 90 days: 1 a day, reorder point 5.  B never sold: point 0.
    stock = frame(spark, "stock_file", stock_rows([("A", 1, 1), ("B", 1, 1)]))
    tills = frame(spark, "till_sales", [("A", d(-50), 90, Decimal("1.00"), "ST1")])
    snaps = frame(spark, "stock_snapshots", [
        ("A", d(-20), 0), ("A", d(-19), 0), ("A", d(-18), 5), ("A", d(-16), 0), ("A", d(-15), 2), ("A", d(-15), 6),
        ("A", d(-3), 0), ("A", d(-2), 5), ("B", d(-9), 0), ("B", d(-8), None), ("B", d(-7), 1), ("B", d(0), 0),
    ])
    row = stockouts.stockout_recovery_time(stock, snaps, tills, as_of=AS_OF).first()
    # A: from -19 and from -16 to -15, never again after -3; B: from -9 to -7, still open on the last day.
    assert tuple(row) == ("Supplier A", 4, 3, 2.33, 4)


def test_stock_rolls_forward_through_movements(spark):
    stock = frame(spark, "stock_file", stock_rows([("A", 1, 2.5), ("B", 1, 1), ("C", 1, 1)]))
    snaps = frame(spark, "stock_snapshots", [
        ("A", d(-31), 99), ("A", d(-30), None), ("A", d(-29), 9), ("A", d(-29), 10), ("A", d(-1), 20), ("B", d(-3), 4), ("B", d(0), 4),
        ("C", d(0), 1),
    ])
    tills = frame(spark, "till_sales", [("A", day, 3, None, "ST1") for day in (d(-29), d(-28), d(-28), d(-1), d(0))])
    back = frame(spark, "stock_returns", [("A", d(-5), 1, "ST1", None)])
    orders = frame(spark, "purchase_orders", [(1, 1, "S", "A", d(-9), d(-4), 30, 25, Decimal("1.00")), (1, 2, "S", "A", d(-9), None, 30, None, Decimal("1.00"))])
    rows = book_stock.stock_movement_reconciliation(stock, snaps, orders, tills, back, as_of=AS_OF).orderBy("sku_id").collect()
    # A: 10 + 25 - 9 + 1 = 27 expected, 20 found.
    assert [tuple(r)[2:] for r in rows] == [
        (d(-29), d(-1), 10, 25, 9, 1, 20, -7, -17.5), (d(-3), d(0), 4, 0, 0, 0, 4, 0, 0.0),
    ]


def test_silent_skus_are_held_to_the_pace_before_their_last_sale(spark):
    stock = frame(spark, "stock_file", stock_rows([(s, 4, 2) for s in "ABCD"] + [("E", 0, 2)]))
    # Of the 90 days up to its last sale A sold on 9, so that 30 silent days miss 3 sales; the others sold on 10.
    last = {"A": -30, "B": -29, "C": -30, "D": -30, "E": -30}
    tills = frame(spark, "till_sales", [(s, d(k - n), 1, None, "ST1") for s, k in last.items() for n in [*range(8), 8, 8, 89 + (s == "A")]])
    snaps = frame(spark, "stock_snapshots", [("C", d(-30), 0), ("D", d(-29), 0)])
    rows = book_stock.phantom_stock_suspects(stock, tills, snaps, as_of=AS_OF).orderBy("sku_id").collect()
    assert [(r.sku_id, r.silent_days, r.missed_sale_days, r.stock_value_gbp) for r in rows] == [
        ("A", 30, 3.0, 8.0), ("B", 29, 3.22, 8.0), ("C", 30, 3.33, 8.0),
    ]


def test_weekend_cover_runs_demand_down_day_by_day(spark):
    # AS_OF is a Wednesday.  On each of the last 12 weeks A sold 1 unit on Thursday and 4 on Saturday.
    stock = frame(spark, "stock_file", stock_rows([("A", 1, 1), ("B", 1, 1)]))
    sold = [(s, d(n - 7 * k), units, Decimal("1.00"), "ST1") for s in "AB" for k in range(1, 13) for n, units in ((1, 1), (3, 4), (5, 50))]
    snaps = frame(spark, "stock_snapshots", [("A", d(0), 3), ("A", d(0), 2), ("B", d(0), 5)])
    rows = replenishment.weekend_cover_check(stock, frame(spark, "till_sales", sold), snaps, as_of=d(6)).collect()
    assert [tuple(r)[3:] for r in rows] == [(d(0), 3, 5.0, d(3), 2)]
