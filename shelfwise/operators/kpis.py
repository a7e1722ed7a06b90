"""The store's key metrics for each of many reporting dates, from one pass over the facts.

Every metric is that of a report with a trailing window.  Running the reports once per date would read
each fact as often as there are dates.  Instead, facts are reduced per day first, and then:

* what adds up over SKUs (losses, counts) is added to each date whose window holds its day;
* an order or a stockout counts on an unbroken range of dates, and the ranges are counted;
* what needs a SKU's own window (mean stock, whether it sold at all) is the difference of two running
  totals, one up to the reporting date and one up to the day before its window.

A date's figures depend on its own window only, so that they are the same whichever run makes them.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import days_before, in_last_days, pence, round_ratio
from shelfwise.operators.stockouts import out_days, runs_of_days

SKU_FACTS = ("cogs_p", "units", "sold_rows", "sum_q", "cnt_q", "returned")


def _on_each_date(
    rows: DataFrame, values: dict[str, Column], start: Column, end: Column, first: date, as_of: date
) -> DataFrame:
    """The sums of ``values`` over all rows whose range of days holds a date, per kpi_date.

    Rows of one range are added up before they are spread over dates; there are few different ranges.
    """
    spread = F.sequence(F.greatest(F.col("_start"), F.lit(first)), F.least(F.col("_end"), F.lit(as_of)))
    return (
        rows.groupBy(start.alias("_start"), end.alias("_end"))
        .agg(*[F.sum(value).alias(c) for c, value in values.items()])
        .where((F.col("_start") <= F.lit(as_of)) & (F.col("_end") >= F.lit(first)) & (F.col("_start") <= F.col("_end")))
        .select(F.explode(spread).alias("kpi_date"), *values)
        .groupBy("kpi_date")
        .agg(*[F.sum(c).alias(c) for c in values])
    )


def _accuracy(stock: DataFrame, shelf_counts: DataFrame, as_of: date, history: int) -> DataFrame:
    counts = shelf_counts.where(in_last_days("count_date", as_of, history))
    matches = F.col("system_quantity") == F.col("counted_quantity")
    return (
        counts.join(stock.select("sku_id", "system_quantity"), "sku_id")
        .groupBy(F.col("count_date").alias("kpi_date"))
        .agg(F.count(F.lit(1)).alias("counted"), F.count_if(matches).alias("accurate"))
    )


def _shrinkage(stock: DataFrame, period_counts: DataFrame, first: date, as_of: date, days: int) -> DataFrame:
    day = F.col("period_end_date")
    rows = period_counts.where(day.between(F.lit(days_before(first, days)), F.lit(as_of))).join(stock.select("sku_id"), "sku_id")
    sums = {"expected": F.col("expected_quantity"), "lost": F.col("expected_quantity") - F.col("actual_quantity")}
    return _on_each_date(rows, sums, day, F.date_add(day, days), first, as_of)


def _orders(purchase_orders: DataFrame, first: date, as_of: date, days: int) -> DataFrame:
    """Orders with a delivery in each date's window, and those of them with a line that came short in it."""
    day = F.col("delivery_date")
    short = ~F.coalesce(F.col("received_quantity") >= F.col("ordered_quantity"), F.lit(False))
    deliveries = (
        purchase_orders.where(day.between(F.lit(days_before(first, days)), F.lit(as_of)))
        .groupBy("supplier_name", "po_id", "delivery_date")
        .agg(F.bool_or(short).alias("short"))
    )
    # An order's delivery counts for it from its own day until its window ends, but no day twice: from where
    # the window of the delivery before has ended.
    before = Window.partitionBy("supplier_name", "po_id").orderBy("delivery_date").rowsBetween(Window.unboundedPreceding, -1)
    last, last_short = F.max(day).over(before), F.max(F.when(F.col("short"), day)).over(before)
    ranges = deliveries.withColumns({"_last": last, "_last_short": last_short})

    def counted(column: str, previous: str, rows: DataFrame) -> DataFrame:
        start = F.greatest(day, F.date_add(F.col(previous), days + 1))  # a null previous day is passed over
        return _on_each_date(rows, {column: F.lit(1)}, start, F.date_add(day, days), first, as_of)

    return counted("orders", "_last", ranges).join(
        counted("short_orders", "_last_short", ranges.where("short")), "kpi_date", "left"
    )


def _stockouts(stock_snapshots: DataFrame, first: date, as_of: date, days: int) -> DataFrame:
    window = F.col("snapshot_date").between(F.lit(days_before(first, days)), F.lit(as_of))
    runs = runs_of_days(out_days(stock_snapshots.where(window).repartition("sku_id")), "sku_id", "snapshot_date")
    return _on_each_date(runs, {"episodes": F.lit(1)}, F.col("start_date"), F.date_add("end_date", days), first, as_of)


def _per_sku(
    stock: DataFrame, till_sales: DataFrame, stock_snapshots: DataFrame, stock_returns: DataFrame,
    first: date, as_of: date, days: int,
) -> DataFrame:
    """Sums over all SKUs of what each SKU's own window gives, per date."""

    def facts(table: DataFrame, day: str, **sums: Column) -> DataFrame:
        """One row per SKU and day, with 0 for what other tables hold."""
        rows = table.where(F.col(day).between(F.lit(days_before(first, days)), F.lit(as_of)))
        found = rows.groupBy("sku_id", F.col(day).alias("day")).agg(*[v.cast("long").alias(k) for k, v in sums.items()])
        return found.select("sku_id", "day", *[F.coalesce(F.col(c), F.lit(0)).alias(c) if c in sums else F.lit(0).cast("long").alias(c) for c in SKU_FACTS])

    cost = F.col("quantity_sold").cast("long") * (F.col("unit_cost") * 100).cast("long")
    every = (
        facts(till_sales, "sale_date", cogs_p=F.sum(cost), units=F.sum("quantity_sold"), sold_rows=F.count(F.lit(1)))
        .unionByName(facts(stock_snapshots, "snapshot_date", sum_q=F.sum("quantity_on_hand"), cnt_q=F.count("quantity_on_hand")))
        .unionByName(facts(stock_returns, "return_date", returned=F.sum("quantity_returned")))
    )
    dates = [first + timedelta(n) for n in range((as_of - first).days + 1)]
    ends = F.array(*[
        F.struct(F.lit(d).alias("kpi_date"), F.lit(end).alias("day"), F.lit(sign).alias("sign"))
        for d in dates for end, sign in ((d, 1), (days_before(d, days + 1), -1))
    ])
    asked = stock.select("sku_id", "unit_cost", F.inline(ends))
    # A SKU's partition holds one row per day and table, and two per reporting date.
    so_far = Window.partitionBy("sku_id").orderBy("day", F.col("sign").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    totals = every.unionByName(asked, allowMissingColumns=True).withColumns({c: F.sum(c).over(so_far) for c in SKU_FACTS})
    windows = (
        totals.where("sign is not null")
        .groupBy("sku_id", "kpi_date", "unit_cost")
        .agg(*[F.coalesce(F.sum(F.col(c) * F.col("sign")), F.lit(0)).alias(c) for c in SKU_FACTS])
    )
    mean_stock = (pence(F.col("unit_cost")) * F.col("sum_q")).cast("decimal(26,0)") / F.col("cnt_q").cast("decimal(12,0)")
    stocked, sold = F.col("cnt_q") > 0, F.col("sold_rows") > 0
    return windows.groupBy("kpi_date").agg(
        F.sum(F.when(stocked, mean_stock)).alias("inv_p"),
        F.sum(F.when(stocked, F.col("cogs_p"))).alias("cogs_p"),
        F.sum(F.when(sold, F.col("units"))).alias("units"),
        F.sum(F.when(sold, F.col("returned"))).alias("returned"),
    )


def daily_kpi_history(
    stock: DataFrame,
    shelf_counts: DataFrame,
    till_sales: DataFrame,
    stock_snapshots: DataFrame,
    period_counts: DataFrame,
    purchase_orders: DataFrame,
    stock_returns: DataFrame,
    *,
    as_of: date,
    history: int = 30,
    days: int = 90,
    shrinkage_days: int = 30,
) -> DataFrame:
    """One row per date from ``as_of`` - ``history`` to ``as_of``: count accuracy, stock turnover, days sales
    of inventory, shrinkage rate, order fill rate, stockout episodes and returns rate.

    Each is the store-wide figure of its report for that date, with trailing windows of ``days`` (shrinkage:
    ``shrinkage_days``).  A metric without data is NULL, and stockout episodes are then 0.
    """
    first = days_before(as_of, history)
    spark = stock.sparkSession
    calendar = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(as_of))).alias("kpi_date"))
    parts = [
        _accuracy(stock, shelf_counts, as_of, history),
        _per_sku(stock, till_sales, stock_snapshots, stock_returns, first, as_of, days),
        _shrinkage(stock, period_counts, first, as_of, shrinkage_days),
        _orders(purchase_orders, first, as_of, days),
        _stockouts(stock_snapshots, first, as_of, days),
    ]
    rows = calendar
    for part in parts:  # a row per date each
        rows = rows.join(part, "kpi_date", "left")
    inv, cogs = F.col("inv_p"), F.col("cogs_p").cast("decimal(26,0)")
    filled = F.col("orders") - F.coalesce(F.col("short_orders"), F.lit(0))
    return rows.select(
        "kpi_date",
        round_ratio(F.col("accurate") * 100, F.col("counted"), 1).alias("accuracy_pct"),
        F.when(inv != 0, F.round(cogs / inv, 2)).cast("double").alias("turnover_rate"),
        F.when(cogs != 0, F.round(inv * 365 / cogs, 0)).cast("long").alias("dsi"),
        round_ratio(F.col("lost") * 100, F.col("expected"), 2).alias("shrinkage_rate_pct"),
        round_ratio(filled * 100, F.col("orders"), 2).alias("fill_rate_pct"),
        F.coalesce(F.col("episodes"), F.lit(0)).cast("long").alias("stockout_episodes"),
        round_ratio(F.col("returned") * 100, F.col("units"), 2).alias("returns_rate_pct"),
    )
