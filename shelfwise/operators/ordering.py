"""Reading order of the reports.

Reports return unordered DataFrames: a global sort is a sampling pass plus a full range
shuffle, worth paying only where the order is the result (the reorder alerts, top-k
reports).  ``in_report_order`` applies the order a report is meant to be read in, with
NULL placement stated and ties broken by the row's key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_ORDER: dict[str, Callable[[], list[Column]]] = {
    "sku_count_variance": lambda: [F.desc_nulls_first(F.abs("variance")), F.asc("sku_id")],
    "sku_count_variance_brief": lambda: [F.desc_nulls_first(F.abs("variance")), F.asc("sku_id")],
    "daily_store_accuracy": lambda: [F.desc("count_date")],
    "category_accuracy": lambda: [F.asc("category_accuracy_pct"), F.asc("category")],
    "weekly_accuracy_trend": lambda: [F.asc("week_start")],
    "sku_turnover": lambda: [F.desc_nulls_last("days_sales_inventory"), F.asc("sku_id")],
    "sku_turnover_four_band": lambda: [F.desc_nulls_first("days_sales_inventory"), F.asc("sku_id")],
    "category_turnover": lambda: [F.asc_nulls_last("avg_turnover_rate"), F.asc("category")],
    "dead_stock": lambda: [F.desc_nulls_last("days_since_last_sale"), F.asc("sku_id")],
    "reorder_points": lambda: [F.asc_nulls_last("days_of_stock_remaining"), F.asc("sku_id")],
    "category_shrinkage": lambda: [F.desc_nulls_first("shrinkage_value_gbp"), F.asc("category")],
    "category_shrinkage_three_band": lambda: [F.desc_nulls_first("shrinkage_value_gbp"), F.asc("category")],
    "location_shrinkage": lambda: [
        F.desc("loss_value_gbp"), F.asc_nulls_first("location"), F.asc_nulls_first("aisle")
    ],
    "monthly_shrinkage_trend": lambda: [F.desc("month")],
    "supplier_delivery_variance": lambda: [F.desc("shortfall_value_gbp"), F.asc("supplier_name")],
    "shrinkage_seasonality": lambda: [F.asc("quarter")],
    "shrinkage_concentration": lambda: [
        F.desc("loss_value_gbp"), F.asc_nulls_first("location"), F.asc_nulls_first("aisle")
    ],
    "returns_seasonality": lambda: [F.asc("month_of_year")],
    "replenishment_cadence": lambda: [F.asc("weekday")],
    "revenue_pareto": lambda: [F.asc("quintile")],
    "stockout_frequency": lambda: [F.desc("episodes"), F.desc("days_out"), F.asc("sku_id")],
}


def in_report_order(df: DataFrame, report: str) -> DataFrame:
    return df.orderBy(*REPORT_ORDER[report]())
