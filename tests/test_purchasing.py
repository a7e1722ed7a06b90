"""Purchasing reports against values worked out by hand."""

from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

from shelfwise.operators import purchasing
from shelfwise.plans.report_runs import purchase_order_run
from tests.helpers import AS_OF, d, frame, stock_rows


def line(number, sku, ordered, delivered, units=10):
    return (number, 1, "Another supplier", sku, ordered, delivered, units, units, Decimal("1.00"))


def sold(spark, rows):
    return frame(spark, "till_sales", [(sku, day, units, None, "ST1") for sku, day, units in rows])


def test_drafts_count_units_on_order_and_are_placed_once(spark, scratch_dir):
    # Each SKU sells 1 unit a day and takes 5 days to arrive.
    stock = frame(spark, "stock_file", stock_rows([("A", 1, 1.5), ("B", 1, 1), ("C", 1, 1)]))
    tills = sold(spark, [(sku, d(-9), 90) for sku in "ABC"])
    snaps = frame(spark, "stock_snapshots", [("A", d(0), 2), ("A", d(0), 3), ("A", d(0), None), ("B", d(0), 6), ("C", d(0), None)])
    orders = [line(1, "A", d(-10), d(1), 1), line(2, "A", d(-91), None), line(3, "A", d(-9), d(0))]
    tables = SimpleNamespace(
        stock=stock, till_sales=tills, stock_snapshots=snaps, purchase_orders=frame(spark, "purchase_orders", orders)
    )
    drafts = purchase_order_run(spark, tables, scratch_dir, AS_OF).collect()
    assert [tuple(r) for r in drafts] == [("Supplier A", "A", "Item A", 3, 1, 26, 39.0)]
    assert [f.name for f in Path(scratch_dir, f"as_of={AS_OF}").glob("order_to=*")] == ["order_to=Supplier A"]
    tables.purchase_orders = frame(spark, "purchase_orders", [*orders, line(4, "A", AS_OF, None, 26)])
    assert purchase_order_run(spark, tables, scratch_dir, AS_OF).count() == 0


def test_new_reorder_points_cover_most_runs_of_a_lead_time(spark):
    stock = frame(spark, "stock_file", stock_rows([(s, 1, 1, "Books", "D", "Aisle 1", 2) for s in "AB"]))
    snaps = frame(spark, "stock_snapshots", [("A", d(-n), 0) for n in (6, 4, 2)] + [("B", d(-n), 0) for n in (6, 2, 1)])
    # Two days in a row sold 4, 1, 1, 7 and 7 units; the mean of 2 a day gives the current point, 4.
    tills = sold(spark, [("A", d(-5), 3), ("A", d(-5), 1), ("A", d(-3), 1), ("A", d(-1), 7), ("A", d(0), None)])
    for cover, demand in ((0, 1), (60, 4), (60.1, 7), (100, 7)):
        rows = purchasing.reorder_point_uplift(stock, tills, snaps, as_of=AS_OF, days=6, cover_pct=cover).collect()
        assert [tuple(r) for r in rows] == [("A", "Books", 2, 4, demand, max(demand, 4), max(demand, 4) - 4)]
    unsold = purchasing.reorder_point_uplift(stock, tills.limit(0), snaps, as_of=AS_OF, days=6).first()
    assert tuple(unsold)[3:] == (0, 0, 0, 0)


def test_replay_orders_when_stock_reaches_the_reorder_point(spark):
    stock = frame(spark, "stock_file", stock_rows([(s, 1, 1, "Books", "D", "Aisle 1", 2) for s in "ABC"]))
    snaps = frame(spark, "stock_snapshots", [("A", d(-4), 6), ("A", d(-3), 0), ("A", d(-2), 0), ("B", d(-4), 0), ("C", d(-3), 9)])
    # 2 units a day before the replay.  In it: 3 left and 5 ordered; 2 lost and none left; 5 arrive; 4 left and 4 ordered.
    tills = sold(spark, [("A", d(-8), 5), ("A", d(-4), 3), ("A", d(-3), 3), ("A", d(-2), 5), ("A", d(0), 1)])
    rows = purchasing.reorder_policy_simulation(stock, tills, snaps, as_of=AS_OF, days=4, cover_days=4).collect()
    assert sorted(tuple(r) for r in rows) == [("A", 9, 2, 2, 1, 2), ("B", 0, 0, 0, 4, 0)]


def test_each_stockout_has_one_cause(spark):
    stock = frame(spark, "stock_file", stock_rows([(s, 1, 1) for s in "ABC"]))  # lead time: 5 days
    snaps = frame(spark, "stock_snapshots", [(s, d(-10), 0) for s in "ABCX"] + [("A", d(-9), 0)])  # a Sunday
    orders = frame(spark, "purchase_orders", [
        line(1, "A", d(-15), None), line(2, "A", d(-11), None), line(3, "B", d(-14), d(-9)), line(4, "C", d(-14), d(-10)),
        line(5, "C", d(-10), None), line(6, "C", d(-101), None),
    ])
    found = purchasing.stockout_causes(snaps, orders, stock, as_of=AS_OF)
    assert {tuple(r) for r in found.collect()} == {
        ("supplier late", 1, 33.3, 1, 2), ("ordered too late", 1, 33.3, 1, 1), ("not ordered", 1, 33.3, 1, 1)
    }
    none = purchasing.stockout_causes(snaps.limit(0), orders, stock, as_of=AS_OF).collect()
    assert {tuple(r)[1:] for r in none} == {(0, None, 0, 0)} and len(none) == 3


def test_receiving_errors_belong_to_the_delivery_before_them(spark):
    orders = frame(spark, "purchase_orders", [
        line(1, "A", d(-9), d(-5), 50), line(2, "A", d(-9), d(-5), 1), line(3, "A", d(-9), d(-2), 50), line(4, "B", d(-9), d(-2), 50),
    ])
    errors = frame(spark, "variance_causes", [
        ("A", d(-6), "receiving", 9), ("A", d(-3), "RECEIVING\t", -4), ("A", d(-3), "receiving", 1), ("A", d(-2), " Receiving", 2),
        ("A", d(-2), "theft", 5), ("C", d(-2), "receiving", 5),
    ])
    rows = purchasing.receiving_error_sources(orders, errors, as_of=AS_OF).collect()
    assert len(rows) == 14
    assert {tuple(r) for r in rows if r.deliveries} == {(5, True, 1, 1, 100.0, 5), (1, False, 2, 1, 50.0, 2)}
