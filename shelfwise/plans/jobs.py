"""One job per report: ``job(spark, root)`` reads the store tables under ``root`` and
returns the report for the session's reporting date (``shelfwise.as_of``) with the
report's default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import (
    accuracy,
    book_stock,
    forecast,
    purchasing,
    replenishment,
    returns,
    sales,
    shrinkage,
    staff,
    stockouts,
    suppliers,
    summary,
    turnover,
)
from shelfwise.settings import reporting_date
from shelfwise.sources.tables import StoreTables


def _ctx(spark: SparkSession, root: str):
    return StoreTables(spark, root), reporting_date(spark)


# Count accuracy


def sku_count_variance(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return accuracy.sku_count_variance(t.stock, t.shelf_counts, as_of=d)


def sku_count_variance_brief(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return accuracy.sku_count_variance_brief(t.stock, t.shelf_counts, as_of=d)


def daily_store_accuracy(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return accuracy.daily_store_accuracy(t.stock, t.shelf_counts, as_of=d)


def store_accuracy_today(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return accuracy.store_accuracy_today(t.stock, t.shelf_counts, as_of=d)


def category_accuracy(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return accuracy.category_accuracy(t.stock, t.shelf_counts, as_of=d)


def weekly_accuracy_trend(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return accuracy.weekly_accuracy_trend(t.stock, t.shelf_counts, as_of=d)


def accuracy_before_after(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return accuracy.accuracy_before_after(t.stock, t.shelf_counts, as_of=d)


def variance_root_causes(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return accuracy.variance_root_causes(t.variance_causes, as_of=d)


def cycle_count_schedule(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return accuracy.cycle_count_schedule(t.stock, t.shelf_counts, as_of=d)


def staff_productivity(spark: SparkSession, root: str) -> DataFrame:
    t, _ = _ctx(spark, root)
    return staff.staff_productivity(t.staff_activity)


# Replenishment


def stock_coverage(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return replenishment.stock_coverage(t.stock, t.daily_sales, as_of=d)


def reorder_plan(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return replenishment.reorder_plan(t.stock, t.daily_sales, as_of=d)


def reorder_alerts(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return replenishment.reorder_alerts(t.stock, t.daily_sales, as_of=d)


def reorder_points(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return replenishment.reorder_points(t.stock, t.till_sales, t.stock_snapshots, as_of=d)


def weekend_cover_check(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return replenishment.weekend_cover_check(t.stock, t.till_sales, t.stock_snapshots, as_of=d)


# Turnover


def sku_turnover(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return turnover.sku_turnover(t.stock, t.till_sales, t.stock_snapshots, as_of=d)


def sku_turnover_fanout(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return turnover.sku_turnover(t.stock, t.till_sales, t.stock_snapshots, as_of=d, fanout=True)


def sku_turnover_four_band(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return turnover.sku_turnover_four_band(t.stock, t.till_sales, t.stock_snapshots, as_of=d)


def sku_turnover_four_band_fanout(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return turnover.sku_turnover_four_band(
        t.stock, t.till_sales, t.stock_snapshots, as_of=d, fanout=True
    )


def category_turnover(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return turnover.category_turnover(t.stock, t.till_sales, t.stock_snapshots, as_of=d)


def dead_stock(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return turnover.dead_stock(t.stock, t.till_sales, t.stock_snapshots, as_of=d)


def unit_turnover(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return turnover.unit_turnover(t.stock, t.till_sales, t.stock_snapshots, as_of=d)


def category_dsi(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return turnover.category_dsi(t.stock, t.till_sales, t.stock_snapshots, as_of=d)


def dead_stock_recovery(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return turnover.dead_stock_recovery(t.stock, t.till_sales, t.stock_snapshots, as_of=d)


def turnover_class_mix(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return turnover.turnover_class_mix(t.stock, t.till_sales, t.stock_snapshots, as_of=d)


def revenue_pareto(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return turnover.revenue_pareto(t.stock, t.till_sales, as_of=d)


# Shrinkage


def category_shrinkage(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return shrinkage.category_shrinkage(t.period_counts, t.stock, as_of=d)


def category_shrinkage_three_band(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return shrinkage.category_shrinkage_three_band(t.period_counts, t.stock, as_of=d)


def location_shrinkage(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return shrinkage.location_shrinkage(t.stock, t.shelf_counts, as_of=d)


def monthly_shrinkage_trend(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return shrinkage.monthly_shrinkage_trend(t.period_counts, t.stock, as_of=d)


def top_shrinkage_items(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return shrinkage.top_shrinkage_items(t.period_counts, t.stock, as_of=d)


def shrinkage_seasonality(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return shrinkage.shrinkage_seasonality(t.period_counts, t.stock, as_of=d)


def shrinkage_concentration(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return shrinkage.shrinkage_concentration(t.stock, t.shelf_counts, as_of=d)


def loss_prevention_actions(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return shrinkage.loss_prevention_actions(t.period_counts, t.stock, as_of=d)


# Suppliers


def supplier_delivery_variance(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return suppliers.supplier_delivery_variance(t.purchase_orders, as_of=d)


def supplier_fill_rate(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return suppliers.supplier_fill_rate(t.purchase_orders, as_of=d)


def supplier_lead_time(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return suppliers.supplier_lead_time(t.purchase_orders, t.stock, as_of=d)


def supplier_lead_time_trend(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return suppliers.supplier_lead_time_trend(t.purchase_orders, t.stock, as_of=d)


def supplier_scorecard(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return suppliers.supplier_scorecard(t.purchase_orders, t.stock, as_of=d)


def supplier_share_of_variance(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return suppliers.supplier_share_of_variance(t.purchase_orders, t.period_counts, as_of=d)


# Stockouts


def stockout_episodes(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return stockouts.stockout_episodes(t.stock_snapshots, as_of=d)


def stockout_frequency(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return stockouts.stockout_frequency(t.stock_snapshots, as_of=d)


def stockout_pattern(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return stockouts.stockout_pattern(t.stock_snapshots, as_of=d)


def stockout_lost_revenue(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return stockouts.stockout_lost_revenue(t.stock_snapshots, t.till_sales, t.stock, as_of=d)


def fast_mover_stockouts(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return stockouts.fast_mover_stockouts(t.stock, t.till_sales, t.stock_snapshots, as_of=d)


def stockout_recovery_time(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return stockouts.stockout_recovery_time(t.stock, t.stock_snapshots, t.till_sales, as_of=d)


# Book stock


def stock_movement_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return book_stock.stock_movement_reconciliation(
        t.stock, t.stock_snapshots, t.purchase_orders, t.till_sales, t.stock_returns, as_of=d
    )


def phantom_stock_suspects(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return book_stock.phantom_stock_suspects(t.stock, t.till_sales, t.stock_snapshots, as_of=d)


# Returns, sales, summaries


def returns_rate(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return returns.returns_rate(t.stock_returns, t.till_sales, t.stock, as_of=d)


def returns_seasonality(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return returns.returns_seasonality(t.stock_returns, as_of=d)


def replenishment_cadence(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return replenishment.replenishment_cadence(t.purchase_orders, t.till_sales, as_of=d)


def sales_feed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return sales.sales_feed_reconciliation(t.till_sales, t.daily_sales, as_of=d)


def approx_velocity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return sales.approx_velocity_quantiles(t.stock, t.till_sales, as_of=d)


def approx_distinct_skus_sold(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return sales.approx_distinct_skus_sold(t.till_sales, as_of=d)


def demand_forecast_error(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return forecast.demand_forecast_error(t.stock, t.till_sales, as_of=d)


# Purchasing


def purchase_order_proposals(spark: SparkSession, root: str) -> DataFrame:
    from shelfwise.plans import report_runs

    t, d = _ctx(spark, root)
    return report_runs.purchase_order_run(spark, t, _out(spark, "purchase_order_drafts", root), d)


def reorder_point_uplift(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return purchasing.reorder_point_uplift(t.stock, t.till_sales, t.stock_snapshots, as_of=d)


def reorder_policy_simulation(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return purchasing.reorder_policy_simulation(t.stock, t.till_sales, t.stock_snapshots, as_of=d)


def stockout_causes(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return purchasing.stockout_causes(t.stock_snapshots, t.purchase_orders, t.stock, as_of=d)


def receiving_error_sources(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return purchasing.receiving_error_sources(t.purchase_orders, t.variance_causes, as_of=d)


# Summaries


def category_health_summary(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return summary.category_health_summary(
        t.stock, t.shelf_counts, t.period_counts, t.till_sales, t.stock_snapshots, as_of=d
    )


def sku_risk_watchlist(spark: SparkSession, root: str) -> DataFrame:
    t, d = _ctx(spark, root)
    return summary.sku_risk_watchlist(
        t.stock, t.shelf_counts, t.stock_snapshots, t.till_sales, t.period_counts, as_of=d
    )


# Loads, checks and report runs.  Output goes under the session's output folder
# (``shelfwise.output.dir``, by default a ``shelfwise`` folder in the warehouse).


def _out(spark: SparkSession, name: str, root: str) -> str:
    """``<output>/<name>/<source>``: each table folder keeps its own outputs, so loads from
    different sources never mix and a rerun from one source is idempotent."""
    import hashlib
    import os

    from shelfwise.settings import output_root

    source = root.rstrip("/")
    key = f"{os.path.basename(source)}-{hashlib.sha1(source.encode()).hexdigest()[:8]}"
    return f"{output_root(spark)}/{name}/{key}"


def stock_file_load(spark: SparkSession, root: str) -> DataFrame:
    from shelfwise.sources.stock_file import stock_file_load as load

    return load(spark, f"{root.rstrip('/')}/stock_file.parquet", _out(spark, "stock", root))


def stock_master_merge(spark: SparkSession, root: str) -> DataFrame:
    from shelfwise.sources.stock_file import stock_master_merge as merge

    t, _ = _ctx(spark, root)
    return merge(spark, t.stock_file, _out(spark, "stock_master", root))


def stock_data_checks(spark: SparkSession, root: str) -> DataFrame:
    from shelfwise.sources.checks import stock_data_checks as checks

    t, _ = _ctx(spark, root)
    return checks(t.stock_file, t.daily_sales)


def sales_feed_load(spark: SparkSession, root: str) -> DataFrame:
    from shelfwise.sources.sales_feed import sales_feed_load as load

    t, _ = _ctx(spark, root)
    return load(
        spark, t.daily_sales, t.stock, _out(spark, "daily_sales", root), _out(spark, "daily_sales_quarantine", root)
    )


def daily_sales_from_tills(spark: SparkSession, root: str) -> DataFrame:
    from shelfwise.sources.sales_feed import daily_sales_from_tills as build

    t, _ = _ctx(spark, root)
    return build(spark, t.till_sales, _out(spark, "daily_sales_from_tills", root))


def accuracy_script_run(spark: SparkSession, root: str) -> DataFrame:
    from shelfwise.plans import report_runs

    t, d = _ctx(spark, root)
    return report_runs.accuracy_script_run(spark, t, _out(spark, "reports", root), d)


def turnover_script_run(spark: SparkSession, root: str) -> DataFrame:
    from shelfwise.plans import report_runs

    t, d = _ctx(spark, root)
    return report_runs.turnover_script_run(spark, t, _out(spark, "reports", root), d)


def shrinkage_script_run(spark: SparkSession, root: str) -> DataFrame:
    from shelfwise.plans import report_runs

    t, d = _ctx(spark, root)
    return report_runs.shrinkage_script_run(spark, t, _out(spark, "reports", root), d)


def reorder_script_run(spark: SparkSession, root: str) -> DataFrame:
    from shelfwise.plans import report_runs

    t, d = _ctx(spark, root)
    return report_runs.reorder_script_run(spark, t, _out(spark, "reports", root), d)


def weekly_report_pack(spark: SparkSession, root: str) -> DataFrame:
    from shelfwise.plans import report_runs

    t, d = _ctx(spark, root)
    return report_runs.weekly_report_pack(spark, t, _out(spark, "weekly_pack", root), d)


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    from shelfwise.plans import report_runs

    t, d = _ctx(spark, root)
    return report_runs.forecast_run(spark, t, _out(spark, "reports", root), d)


def daily_kpi_history(spark: SparkSession, root: str) -> DataFrame:
    from shelfwise.plans import report_runs

    t, d = _ctx(spark, root)
    return report_runs.kpi_history_run(spark, t, _out(spark, "kpis", root), d)
