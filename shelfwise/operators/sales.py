"""Sales analytics over till lines and the daily sales feed: reconciliation of the two
sources, velocity percentiles per category and range breadth per store."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import in_last_days, on_or_before, week_start


def sales_feed_reconciliation(
    till_sales: DataFrame, daily_sales: DataFrame, *, as_of: date, days: int = 30
) -> DataFrame:
    """SKU-days of the last ``days`` where the feed's units differ from the till lines'.

    Both sides are summed per (SKU, day) over all stores before a full outer join, so
    the join sees one row per key and side.
    """
    till = (
        till_sales.where(in_last_days("sale_date", as_of, days))
        .groupBy("sku_id", "sale_date")
        .agg(F.sum("quantity_sold").alias("till_units"))
    )
    feed = (
        daily_sales.where(in_last_days("sale_date", as_of, days))
        .groupBy("sku_id", "sale_date")
        .agg(F.sum("units_sold").alias("feed_units"))
    )
    zero = F.lit(0).cast("long")
    return (
        till.join(feed, ["sku_id", "sale_date"], "full")
        .select(
            "sku_id",
            "sale_date",
            F.coalesce(F.col("till_units"), zero).alias("till_units"),
            F.coalesce(F.col("feed_units"), zero).alias("feed_units"),
        )
        .where(F.col("till_units") != F.col("feed_units"))
        .withColumn("difference", F.col("till_units") - F.col("feed_units"))
    )


def approx_velocity_quantiles(
    stock: DataFrame,
    till_sales: DataFrame,
    *,
    as_of: date,
    days: int = 90,
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of SKU daily velocity per category.

    ``percentile_approx`` keeps a bounded sketch per category and merges partial
    sketches, so a category with most SKUs is still summarised in bounded memory;
    rank error is at most ``n / accuracy``.
    """
    units = (
        till_sales.where(in_last_days("sale_date", as_of, days))
        .groupBy("sku_id")
        .agg(F.sum("quantity_sold").alias("_units"))
    )
    per_sku = stock.select("sku_id", "category").join(units, "sku_id").select(
        "category", (F.col("_units") / float(days)).alias("v")
    )
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    return per_sku.groupBy("category").agg(
        F.count(F.lit(1)).alias("skus"), q.alias("_q")
    ).select(
        "category",
        "skus",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_distinct_skus_sold(till_sales: DataFrame, *, as_of: date, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct SKUs sold per store and Monday-based week (HyperLogLog++),
    a measure of range breadth; ``rsd`` is the relative standard deviation."""
    return (
        till_sales.where(on_or_before("sale_date", as_of))
        .groupBy("store_id", week_start("sale_date").alias("week_start"))
        .agg(F.approx_count_distinct("sku_id", rsd).alias("distinct_skus"))
    )
