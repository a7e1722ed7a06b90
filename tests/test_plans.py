"""Plan properties of every batch report: date filters reach the Parquet scan, and no
report evaluates Python or builds a cartesian product."""

import pytest

from shelfwise.plans import jobs

REPORTS = [
    "sku_count_variance", "daily_store_accuracy", "category_accuracy", "weekly_accuracy_trend",
    "accuracy_before_after", "variance_root_causes", "staff_productivity", "reorder_points",
    "stock_coverage", "reorder_plan", "reorder_alerts", "replenishment_cadence",
    "supplier_fill_rate", "supplier_lead_time", "returns_rate", "returns_seasonality",
    "category_shrinkage", "location_shrinkage", "monthly_shrinkage_trend", "top_shrinkage_items",
    "supplier_delivery_variance", "shrinkage_seasonality", "loss_prevention_actions",
    "supplier_share_of_variance", "stockout_episodes", "stockout_frequency", "stockout_pattern",
    "stockout_lost_revenue", "fast_mover_stockouts", "supplier_scorecard",
    "category_health_summary", "sku_risk_watchlist", "approx_velocity_quantiles",
    "approx_distinct_skus_sold", "sales_feed_reconciliation", "sku_turnover",
    "sku_turnover_four_band", "category_turnover", "dead_stock", "unit_turnover", "category_dsi",
    "dead_stock_recovery", "turnover_class_mix", "demand_forecast_error", "stockout_recovery_time",
    "stock_movement_reconciliation", "phantom_stock_suspects", "weekend_cover_check",
    "reorder_point_uplift", "reorder_policy_simulation", "stockout_causes", "receiving_error_sources",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_and_no_cartesian_product(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct"):
        assert node not in text


@pytest.mark.parametrize(
    "name,column",
    [
        ("reorder_alerts", "sale_date"),
        ("sku_turnover", "sale_date"),
        ("category_shrinkage", "period_end_date"),
        ("daily_store_accuracy", "count_date"),
        ("supplier_delivery_variance", "delivery_date"),
        ("stockout_episodes", "snapshot_date"),
        ("stock_movement_reconciliation", "return_date"),
    ],
)
def test_date_window_is_pushed_to_the_scan(spark, sf001, name, column):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "PushedFilters" in line]
    pushed = [line.split("PushedFilters:")[1] for line in scans]
    assert any(f"GreaterThanOrEqual({column}" in p or f"EqualTo({column}" in p for p in pushed), pushed


def test_projection_reads_only_needed_columns(spark, sf001):
    text = plan_text(jobs.reorder_alerts(spark, sf001))
    feed_scans = [line for line in text.splitlines() if "daily_sales.parquet" in line]
    assert feed_scans and all("store_id" not in line.split("ReadSchema:")[1] for line in feed_scans)


@pytest.mark.parametrize("name", ["category_health_summary", "dead_stock_recovery"])
def test_only_recent_till_lines_are_read(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    till_scans = [line for line in text.splitlines() if "quantity_sold" in line or "till_sales" in line]
    scans = [line for line in till_scans if "FileScan parquet" in line]
    assert scans and all("GreaterThanOrEqual(sale_date" in line.split("PushedFilters:")[1] for line in scans)
