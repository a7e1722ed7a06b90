"""Report runs: run a group of reports for one reporting date and store each under it.

Each report goes to ``<out_root>/<report>/as_of=<date>/``.  Only that folder is
overwritten, so a rerun replaces its date (also when the report is now empty) and
leaves every other date alone, and ``spark.read.parquet(<out_root>/<report>)`` sees all
dates with ``as_of`` as a partition column.  Row counts come from an ``Observation`` on
the write itself, so no report is computed twice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import in_last_days, round_div
from shelfwise.operators import accuracy, forecast, kpis, purchasing, replenishment, shrinkage, suppliers, turnover
from shelfwise.operators.ordering import in_report_order
from shelfwise.sources.tables import StoreTables

Report = Callable[[StoreTables, date], DataFrame]

ACCURACY_REPORTS: dict[str, Report] = {
    "sku_count_variance": lambda t, d: accuracy.sku_count_variance(t.stock, t.shelf_counts, as_of=d),
    "daily_store_accuracy": lambda t, d: accuracy.daily_store_accuracy(t.stock, t.shelf_counts, as_of=d),
    "category_accuracy": lambda t, d: accuracy.category_accuracy(t.stock, t.shelf_counts, as_of=d),
    "weekly_accuracy_trend": lambda t, d: accuracy.weekly_accuracy_trend(t.stock, t.shelf_counts, as_of=d),
}
SHRINKAGE_REPORTS: dict[str, Report] = {
    "category_shrinkage": lambda t, d: shrinkage.category_shrinkage(t.period_counts, t.stock, as_of=d),
    "location_shrinkage": lambda t, d: shrinkage.location_shrinkage(t.stock, t.shelf_counts, as_of=d),
    "monthly_shrinkage_trend": lambda t, d: shrinkage.monthly_shrinkage_trend(
        t.period_counts, t.stock, as_of=d
    ),
    "top_shrinkage_items": lambda t, d: shrinkage.top_shrinkage_items(t.period_counts, t.stock, as_of=d),
    "supplier_delivery_variance": lambda t, d: suppliers.supplier_delivery_variance(
        t.purchase_orders, as_of=d
    ),
}
# The pack is read by people, so each report is written in its reading order.
WEEKLY_PACK_REPORTS: dict[str, Report] = {
    "store_accuracy_today": lambda t, d: accuracy.store_accuracy_today(t.stock, t.shelf_counts, as_of=d),
    "daily_store_accuracy": lambda t, d: in_report_order(
        ACCURACY_REPORTS["daily_store_accuracy"](t, d), "daily_store_accuracy"
    ),
    "category_accuracy": lambda t, d: in_report_order(
        ACCURACY_REPORTS["category_accuracy"](t, d), "category_accuracy"
    ),
    "weekly_accuracy_trend": lambda t, d: in_report_order(
        ACCURACY_REPORTS["weekly_accuracy_trend"](t, d), "weekly_accuracy_trend"
    ),
}


def dated_folder(root: str, as_of: date) -> str:
    return f"{root.rstrip('/')}/as_of={as_of.isoformat()}"


def write_for_date(df: DataFrame, folder: str, fmt: str = "parquet") -> int:
    """Overwrite ``folder`` with ``df`` and return the number of rows written."""
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(folder)
    else:
        writer.parquet(folder)
    return int(obs.get["rows"])


def _summary(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), "report string, row_count bigint")


def write_report_pack(
    reports: Mapping[str, DataFrame],
    out_root: str,
    as_of: date,
    fmt: str = "parquet",
) -> DataFrame:
    """Store each report for ``as_of`` and return (report, row_count).

    Parquet goes to ``<out_root>/<report>/as_of=<date>/``, a partition of one dataset per
    report.  CSV goes to ``<out_root>/as_of=<date>/<report>/`` in part files with a header
    each, a folder per date ready to hand out.
    """
    counts = {}
    for name, df in reports.items():
        if fmt == "csv":
            folder = f"{dated_folder(out_root, as_of)}/{name}"
            counts[name] = write_for_date(df, folder, fmt="csv")
        else:
            counts[name] = write_for_date(df, dated_folder(f"{out_root}/{name}", as_of))
    spark = next(iter(reports.values())).sparkSession
    return _summary(spark, counts)


def run_reports(
    spark: SparkSession,
    tables: StoreTables,
    reports: dict[str, Report],
    out_root: str,
    as_of: date,
    fmt: str = "parquet",
) -> DataFrame:
    """Run ``reports`` for ``as_of``, store each under that date, and return
    (report, row_count)."""
    return write_report_pack({name: make(tables, as_of) for name, make in reports.items()}, out_root, as_of, fmt)


def accuracy_script_run(spark: SparkSession, tables: StoreTables, out_root: str, as_of: date) -> DataFrame:
    return run_reports(spark, tables, ACCURACY_REPORTS, out_root, as_of)


def turnover_script_run(spark: SparkSession, tables: StoreTables, out_root: str, as_of: date) -> DataFrame:
    """The four turnover reports share one row per SKU, so that till lines and snapshots are read once."""
    per_sku = turnover.stock_and_sales_per_sku(tables.stock, tables.till_sales, tables.stock_snapshots, as_of=as_of)
    velocity = round_div(F.col("units") * 100, F.lit(90)).alias("velocity_cents")
    today = F.inline("today").alias("current_stock")
    reports = turnover.turnover_reports_from(per_sku, as_of=as_of)
    reports["reorder_points"] = replenishment.reorder_points_from(per_sku.where("sold_rows > 0").select("*", velocity, today))
    return write_report_pack(reports, out_root, as_of)


def shrinkage_script_run(spark: SparkSession, tables: StoreTables, out_root: str, as_of: date) -> DataFrame:
    return run_reports(spark, tables, SHRINKAGE_REPORTS, out_root, as_of)


def reorder_script_run(spark: SparkSession, tables: StoreTables, out_root: str, as_of: date) -> DataFrame:
    """Store the reorder alerts for ``as_of`` and return them in priority order, as stored."""
    alerts = replenishment.reorder_alerts(tables.stock, tables.daily_sales, as_of=as_of)
    folder = dated_folder(f"{out_root}/reorder_alerts", as_of)
    write_for_date(alerts, folder)
    stored = spark.read.schema(alerts.schema).parquet(folder)
    priority = (
        F.when(F.col("reorder_status") == "CRITICAL", 1)
        .when(F.col("reorder_status") == "NO SALES DATA", 2)
        .otherwise(3)
    )
    return stored.orderBy(priority, F.asc_nulls_last("days_of_supply"), "sku_id")


def weekly_report_pack(spark: SparkSession, tables: StoreTables, out_root: str, as_of: date) -> DataFrame:
    """Write the accuracy pack as CSV part files with a header each under
    ``<out_root>/as_of=<date>/<report>/``; the reports are a few rows each."""
    return run_reports(spark, tables, WEEKLY_PACK_REPORTS, out_root, as_of, fmt="csv")


def forecast_run(spark: SparkSession, tables: StoreTables, out_root: str, as_of: date, horizon: int = 14) -> DataFrame:
    """Forecast demand for the ``horizon`` days after ``as_of``.  Stores, and returns as stored, the forecast;
    beside it under ``demand_forecast_error`` goes the error of the forecast for the ``horizon`` days before."""
    stock, tills = tables.stock, tables.till_sales
    made = forecast.demand_forecast(stock, tills, as_of=as_of, horizon=horizon)
    error = forecast.demand_forecast_error(stock, tills, as_of=as_of, horizon=horizon)
    write_report_pack({"demand_forecast": made, "demand_forecast_error": error}, out_root, as_of)
    return spark.read.schema(made.schema).parquet(dated_folder(f"{out_root}/demand_forecast", as_of))


def kpi_history_run(spark: SparkSession, tables: StoreTables, out_root: str, as_of: date, history: int = 30) -> DataFrame:
    """Add the key metrics of ``as_of`` and the ``history`` days before it to the table under ``out_root``,
    partitioned by ``kpi_date``.  Dates that the table has are replaced and others left alone.  Returns the
    dates of this run as stored."""
    rows = kpis.daily_kpi_history(
        tables.stock, tables.shelf_counts, tables.till_sales, tables.stock_snapshots, tables.period_counts,
        tables.purchase_orders, tables.stock_returns, as_of=as_of, history=history,
    )
    path = f"{out_root.rstrip('/')}/daily_kpi_history"
    (
        rows.coalesce(1)  # a row per date
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("kpi_date").parquet(path)
    )
    stored = spark.read.schema(rows.schema).parquet(path)
    return stored.where(in_last_days("kpi_date", as_of, history)).select(*rows.columns)


def purchase_order_run(spark: SparkSession, tables: StoreTables, out_root: str, as_of: date) -> DataFrame:
    """Draft the purchase orders of ``as_of`` and return them as stored: a folder per supplier (``order_to``)
    under the date.  A rerun replaces all drafts of its date."""
    drafts = purchasing.purchase_order_proposals(
        tables.stock, tables.till_sales, tables.stock_snapshots, tables.purchase_orders, as_of=as_of
    )
    folder = dated_folder(out_root, as_of)
    by_supplier = drafts.withColumn("order_to", F.col("supplier")).hint("rebalance", "order_to")
    by_supplier.write.mode("overwrite").partitionBy("order_to").parquet(folder)
    return spark.read.schema(drafts.schema).parquet(folder).select(*drafts.columns)
