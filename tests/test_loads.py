"""Loads, merges and report runs: declared schemas fail loudly, reruns are idempotent and
replace only their own dates."""

import glob
import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import replenishment, turnover
from shelfwise.plans import report_runs
from shelfwise.sources.sales_feed import daily_sales_from_tills, sales_feed_load
from shelfwise.sources.stock_file import read_stock_file, stock_file_load, stock_master_merge
from shelfwise.sources.tables import StoreTables
from tests.helpers import frame, stock_rows

HEADER = (
    "sku_id,product_name,category,location,aisle,supplier,unit_cost,date_added,lead_time_days,"
    "system_quantity,floor_space\n"
)


def test_stock_csv_round_trip_and_failfast(spark, scratch_dir):
    # Stock rows made up for the test, with padded names and empty fields.
    good = f"{scratch_dir}/good.csv"
    with open(good, "w") as f:
        f.write(HEADER)
        f.write("SKU000000007, Lamp ,Home Furnishing,F,Aisle 3,Brightco,24.99,2025-03-01,5,40,2\n")
        f.write("SKU000000008,Kettle,Home Furnishing,,Aisle 3,Brightco,12.50,2025-03-02,,0,1\n")
    rows = read_stock_file(spark, good, "csv").collect()
    assert rows[0].product_name == " Lamp " and str(rows[0].unit_cost) == "24.99"
    assert rows[1].location is None and rows[1].lead_time_days is None and rows[1].system_quantity == 0
    # A deliberately malformed row, made up for the test: the price is not a number.
    bad = f"{scratch_dir}/bad.csv"
    with open(bad, "w") as f:
        f.write(HEADER)
        f.write("SKU000000009,Mug,Home Furnishing,F,Aisle 3,Brightco,not-a-price,2025-03-01,5,40,2\n")
    with pytest.raises(Exception):
        read_stock_file(spark, bad, "csv").collect()


def test_parquet_with_a_retyped_column_fails(spark, scratch_dir):
    path = f"{scratch_dir}/stock.parquet"
    spark.createDataFrame([("SKU1", 1.5)], "sku_id string, unit_cost double").write.parquet(path)
    with pytest.raises(ValueError):
        read_stock_file(spark, path)


def test_stock_file_load_writes_three_layouts_and_reruns_cleanly(spark, sf001, scratch_dir):
    src = f"{sf001}/stock_file.parquet"
    first = stock_file_load(spark, src, scratch_dir).count()
    second = stock_file_load(spark, src, scratch_dir)
    distinct = spark.read.parquet(src).distinct().count()
    assert first == second.count() == distinct
    for name in ("products", "stock_system", "inventory"):
        assert spark.read.parquet(f"{scratch_dir}/{name}").count() == distinct
    assert second.columns[3:5] == ["zone", "aisle_location"]


def test_master_merge_upserts_and_repeats_as_no_op(spark, scratch_dir):
    target = f"{scratch_dir}/master"
    base = frame(spark, "stock_file", stock_rows([("A", 1, 1.0), ("B", 2, 1.0), ("B", 2, 1.0)]))
    merged = stock_master_merge(spark, base, target)
    assert sorted((r.sku_id, r.system_quantity) for r in merged.collect()) == [("A", 1), ("B", 2)]
    update = frame(spark, "stock_file", stock_rows([("B", 9, 1.0), ("C", 3, 1.0)]))
    merged = stock_master_merge(spark, update, target)
    assert sorted((r.sku_id, r.system_quantity) for r in merged.collect()) == [("A", 1), ("B", 9), ("C", 3)]
    versions = sorted(os.path.basename(p) for p in glob.glob(f"{target}/version=*"))
    stock_master_merge(spark, update, target)
    assert sorted(os.path.basename(p) for p in glob.glob(f"{target}/version=*")) == versions


def test_sales_feed_quarantine_and_rerun(spark, scratch_dir):
    stock = frame(spark, "stock_file", stock_rows([("A", 1, 1.0)]))
    feed = frame(
        spark,
        "daily_sales",
        [("A", date(2026, 6, 1), 3, "ST1"), ("A", date(2026, 6, 1), 3, "ST1"),
         ("A ", date(2026, 6, 1), 1, "ST1"), ("A", date(2026, 6, 2), None, "ST1"),
         ("A", date(2026, 6, 2), -1, "ST1")],
    )
    good, quarantine = f"{scratch_dir}/good", f"{scratch_dir}/quarantine"
    for _ in range(2):
        rows = sales_feed_load(spark, feed, stock, good, quarantine).collect()
        assert sorted(tuple(r) for r in rows) == [("A", date(2026, 6, 1), 3, "ST1")] * 2
    reasons = sorted(r.reason for r in spark.read.parquet(quarantine).collect())
    assert reasons == ["missing units_sold", "negative units_sold", "unknown sku_id"]
    assert spark.read.parquet(good).count() == 2


def test_daily_sales_from_tills_rerun_keeps_one_copy(spark, scratch_dir):
    till = frame(
        spark,
        "till_sales",
        [("A", date(2026, 6, 1), 2, None, "ST1"), ("A", date(2026, 6, 1), 2, None, "ST1"),
         ("A", date(2026, 6, 1), None, None, "ST2"), ("B", date(2026, 6, 2), 1, None, "ST1")],
    )
    out = f"{scratch_dir}/daily"
    daily_sales_from_tills(spark, till, out)
    rows = sorted(tuple(r) for r in daily_sales_from_tills(spark, till, out).collect())
    assert rows == [
        ("A", date(2026, 6, 1), "ST1", 4),
        ("A", date(2026, 6, 1), "ST2", None),
        ("B", date(2026, 6, 2), "ST1", 1),
    ]


def test_report_runs_replace_only_their_date(spark, sf001, scratch_dir):
    t = StoreTables(spark, sf001)
    a, b = date(2026, 6, 15), date(2026, 6, 8)
    first = {r.report: r.row_count for r in report_runs.accuracy_script_run(spark, t, scratch_dir, a).collect()}
    report_runs.accuracy_script_run(spark, t, scratch_dir, b)
    again = {r.report: r.row_count for r in report_runs.accuracy_script_run(spark, t, scratch_dir, a).collect()}
    assert first == again
    stored = spark.read.parquet(f"{scratch_dir}/sku_count_variance")
    per_date = {r.as_of: r["count"] for r in stored.groupBy("as_of").count().collect()}
    assert per_date[a] == first["sku_count_variance"]
    assert set(per_date) == {a, b}


def test_reorder_run_returns_alerts_in_priority_order(spark, sf001, scratch_dir):
    t = StoreTables(spark, sf001)
    rows = report_runs.reorder_script_run(spark, t, scratch_dir, date(2026, 6, 15)).collect()
    rank = {"CRITICAL": 1, "NO SALES DATA": 2, "LOW": 3}
    keys = [(rank[r.reorder_status], r.days_of_supply is None, r.days_of_supply or 0, r.sku_id) for r in rows]
    assert keys == sorted(keys)


def test_weekly_pack_writes_csv_with_header(spark, sf001, scratch_dir):
    t = StoreTables(spark, sf001)
    counts = {r.report: r.row_count for r in report_runs.weekly_report_pack(spark, t, scratch_dir, date(2026, 6, 15)).collect()}
    files = glob.glob(f"{scratch_dir}/as_of=2026-06-15/daily_store_accuracy/*.csv")
    assert len(files) == 1
    lines = open(files[0]).read().splitlines()
    assert lines[0].startswith("count_date,total_skus_counted")
    assert len(lines) - 1 == counts["daily_store_accuracy"]
    back = spark.read.option("header", True).csv(f"{scratch_dir}/as_of=2026-06-15/store_accuracy_today")
    assert back.count() == counts["store_accuracy_today"] == 1
    assert back.select(F.col("total_skus").cast("long")).first()[0] > 0


def test_tables_from_a_catalog_database_give_the_same_report(spark, sf001):
    from shelfwise.operators import replenishment
    from shelfwise.settings import DEFAULT_AS_OF

    folder = StoreTables(spark, sf001)
    for name in ("stock_file", "daily_sales"):
        getattr(folder, name).createOrReplaceGlobalTempView(name)
    catalog = StoreTables(spark, database="global_temp")
    a = replenishment.reorder_plan(folder.stock, folder.daily_sales, as_of=DEFAULT_AS_OF)
    b = replenishment.reorder_plan(catalog.stock, catalog.daily_sales, as_of=DEFAULT_AS_OF)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    with pytest.raises(ValueError):
        StoreTables(spark)


def test_ten_column_csv_loads_and_other_gaps_fail(spark, scratch_dir):
    # Stock rows made up for the test; the second name holds a comma, a quote and a line break.
    path = f"{scratch_dir}/ten.csv"
    header = HEADER.replace(",floor_space", "")
    with open(path, "w") as f:
        f.write(header + "SKU1,Lamp,Home,F,Aisle 3,Brightco,24.99,2025-03-01,5,40\n")
        f.write('SKU2," A, ""B""\nC ",Home,,"",Brightco,1.00,2025-03-01,,0\n')
    rows = {r.sku_id: r for r in read_stock_file(spark, path, "csv").collect()}
    assert rows["SKU1"].floor_space is None and rows["SKU1"].system_quantity == 40
    assert rows["SKU2"].product_name == ' A, "B"\nC '
    assert rows["SKU2"].location is None and rows["SKU2"].aisle == ""
    for wrong in (header.replace(",supplier", ""), header.replace("aisle", "isle"), header.replace("\n", ",colour\n")):
        bad = f"{scratch_dir}/wrong{len(wrong)}{wrong.count('aisle')}.csv"
        with open(bad, "w") as f:
            f.write(wrong)
        with pytest.raises(ValueError):
            read_stock_file(spark, bad, "csv")


def test_corrected_feed_replaces_every_date_it_holds(spark, scratch_dir):
    stock = frame(spark, "stock_file", stock_rows([("A", 1, 1.0)]))
    good, bad = f"{scratch_dir}/good", f"{scratch_dir}/bad"

    def load(*rows):
        feed = frame(spark, "daily_sales", [("A", date(2026, 6, day), units, "ST1") for day, units in rows])
        returned = sales_feed_load(spark, feed, stock, good, bad)
        pick = lambda df: sorted((r.sale_date.day, r.units_sold) for r in df.collect())
        return pick(returned), pick(spark.read.parquet(good)), [r[0] for r in pick(spark.read.parquet(bad))]

    assert load((1, 3), (2, -1), (3, 5)) == ([(1, 3), (3, 5)], [(1, 3), (3, 5)], [2])
    # The corrected feed: 1 June has only a bad row now, 2 June only a good one; 3 June isn't in it.
    assert load((1, -3), (2, 4)) == ([(2, 4)], [(2, 4), (3, 5)], [1])


def test_daily_sales_returns_only_the_dates_of_its_tills(spark, scratch_dir):
    def tills(*days):
        return spark.createDataFrame(
            [("A", date(2026, 6, day), 1, "ST1") for day in days],
            "sku_id string, sale_date date, quantity_sold int, store_id string",
        )

    daily_sales_from_tills(spark, tills(1, 2), f"{scratch_dir}/daily")
    again = daily_sales_from_tills(spark, tills(2), f"{scratch_dir}/daily")
    assert [r.sale_date.day for r in again.collect()] == [2]


def test_rows_without_a_sale_date_are_kept(spark, scratch_dir):
    stock = frame(spark, "stock_file", stock_rows([("A", 1, 1.0)]))

    def load(*rows):
        feed = frame(spark, "daily_sales", [("A", day, units, "ST1") for day, units in rows])
        return sorted((str(r.sale_date), r.units_sold) for r in sales_feed_load(spark, feed, stock, f"{scratch_dir}/g", f"{scratch_dir}/b").collect())

    day = date(2026, 6, 1)
    assert load((None, 3), (day, 4), (None, 3)) == [("2026-06-01", 4), ("None", 3), ("None", 3)]
    assert load((None, -3), (day, 4)) == [("2026-06-01", 4)]
    tills = spark.createDataFrame(
        [("A", None, 2, "ST1"), ("A", None, 3, "ST1")], "sku_id string, sale_date date, quantity_sold int, store_id string"
    )
    assert [tuple(r) for r in daily_sales_from_tills(spark, tills, f"{scratch_dir}/t").collect()] == [("A", None, "ST1", 5)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_turnover_run_reads_facts_once_and_stores_the_same_reports(spark, request, scratch_dir, folder, monkeypatch):
    root, day = request.getfixturevalue(folder), date(2026, 6, 15)
    t, scans = StoreTables(spark, root), []
    lookup = StoreTables.__getattr__
    monkeypatch.setattr(StoreTables, "__getattr__", lambda self, name: scans.append(name) or lookup(self, name))
    report_runs.turnover_script_run(spark, t, scratch_dir, day)
    assert sorted(scans) == ["stock_file", "stock_snapshots", "till_sales"]
    facts = (t.stock, t.till_sales, t.stock_snapshots)
    for make in (turnover.sku_turnover, turnover.category_turnover, turnover.dead_stock, replenishment.reorder_points):
        stored = spark.read.parquet(f"{scratch_dir}/{make.__name__}/as_of=2026-06-15")
        report = make(*facts, as_of=day)
        assert stored.columns == report.columns
        assert sorted(map(repr, stored.collect())) == sorted(map(repr, report.collect()))
