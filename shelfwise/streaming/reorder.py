"""Live reorder alerts: till event velocity against book stock and lead time.

The stream maintains daily units per SKU (``sales.sales_velocity``).  The alert view
takes the last ``lookback_days`` complete and open days up to the newest event day,
turns them into a daily velocity, and compares the book quantity with
``velocity * lead_time_days``: at or below it is REORDER NOW, at or below
``soon_factor`` times it is Reorder Soon.  Only those two statuses are alerts.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import first_band, round_div
from shelfwise.sources.tables import distinct_stock


def reorder_alerts_view(
    daily_units: DataFrame, stock: DataFrame, *, lookback_days: int = 7, soon_factor: float = 1.5
) -> DataFrame:
    newest = daily_units.select(F.max("window_end")).scalar()
    since = newest - F.make_dt_interval(days=F.lit(lookback_days))  # exact, no time zone
    recent = (
        daily_units.where(F.col("window_start") >= since)
        .groupBy("sku_id")
        .agg(F.sum("units").alias("units_recent"))
    )
    vel = round_div(F.col("units_recent") * 100, F.lit(lookback_days))
    point100 = F.col("_vel") * F.col("lead_time_days")
    stock100 = F.col("system_quantity") * 100
    status = first_band(
        [
            (stock100 <= point100, "REORDER NOW"),
            (stock100 <= point100 * F.lit(Decimal(str(soon_factor))), "Reorder Soon"),
        ],
        "",
    )
    return (
        distinct_stock(stock)
        .select("sku_id", "product_name", "category", "system_quantity", "lead_time_days")
        .join(recent, "sku_id")
        .withColumn("_vel", vel)
        .withColumn("alert", status)
        .where(F.col("alert") != "")
        .select(
            "sku_id",
            "product_name",
            "category",
            "system_quantity",
            "lead_time_days",
            "units_recent",
            (F.col("_vel") / 100.0).alias("daily_velocity"),
            round_div(point100, F.lit(100)).alias("reorder_point"),
            "alert",
            newest.alias("as_of_ts"),
        )
    )
