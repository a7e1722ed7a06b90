"""Does the stock on the books agree with what happened to it?

Two checks that point staff to a shelf: stock that changed without a recorded movement, and stock that
is on the books but stopped selling.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import in_last_days, on_or_before, round_ratio


def known_stock(stock_snapshots: DataFrame) -> DataFrame:
    """One row per SKU and day with a known quantity (``units``, the largest where there are several)."""
    return (
        stock_snapshots.where(F.col("quantity_on_hand").isNotNull())
        .groupBy("sku_id", "snapshot_date")
        .agg(F.max("quantity_on_hand").alias("units"))
    )


def stock_movement_reconciliation(
    stock: DataFrame,
    stock_snapshots: DataFrame,
    purchase_orders: DataFrame,
    till_sales: DataFrame,
    stock_returns: DataFrame,
    *,
    as_of: date,
    days: int = 30,
) -> DataFrame:
    """Each SKU's stock rolled forward from its first to its last known day of the last ``days``.

    Deliveries, sales and returns after the first day explain part of the change; ``unexplained_units`` is
    the rest, negative where stock went missing.  Quantities are those at close of day.  Movements are
    reduced per SKU and day before they meet the SKU's own range of days.
    """
    day_and_units = F.struct("snapshot_date", "units")
    ranges = (
        known_stock(stock_snapshots.where(in_last_days("snapshot_date", as_of, days)))
        .groupBy("sku_id")
        .agg(F.min(day_and_units).alias("_open"), F.max(day_and_units).alias("_close"))
        .where("_open.snapshot_date < _close.snapshot_date")
    )
    kinds = {
        "received_units": (purchase_orders, "delivery_date", "received_quantity"),
        "sold_units": (till_sales, "sale_date", "quantity_sold"),
        "returned_units": (stock_returns, "return_date", "quantity_returned"),
    }
    moved = None
    for kind, (table, day, quantity) in kinds.items():
        rows = (
            table.where(in_last_days(day, as_of, days))
            .groupBy("sku_id", F.col(day).alias("day"))
            .agg(F.sum(quantity).alias(kind))
        )
        moved = rows if moved is None else moved.unionByName(rows, allowMissingColumns=True)
    inside = (F.col("day") > F.col("_open.snapshot_date")) & (F.col("day") <= F.col("_close.snapshot_date"))
    zero = F.lit(0).cast("long")
    opening, closing = F.col("_open.units").cast("long"), F.col("_close.units").cast("long")
    received, sold, returned = (F.col(kind) for kind in kinds)
    return (
        ranges.join(moved, "sku_id", "left")
        .groupBy("sku_id", "_open", "_close")
        .agg(*[F.coalesce(F.sum(F.when(inside, F.col(kind))), zero).alias(kind) for kind in kinds])
        .join(stock.select("sku_id", "category", "unit_cost"), "sku_id")
        .withColumn("unexplained_units", closing - (opening + received - sold + returned))
        .select(
            "sku_id", "category",
            F.col("_open.snapshot_date").alias("first_date"),
            F.col("_close.snapshot_date").alias("last_date"),
            opening.alias("opening_units"), *kinds, closing.alias("closing_units"), "unexplained_units",
            (F.col("unexplained_units") * F.col("unit_cost")).cast("double").alias("unexplained_value_gbp"),
        )
    )


def phantom_stock_suspects(
    stock: DataFrame,
    till_sales: DataFrame,
    stock_snapshots: DataFrame,
    *,
    as_of: date,
    days: int = 90,
    min_missed: int = 3,
) -> DataFrame:
    """SKUs with book stock that have been silent for at least ``min_missed`` of their usual selling days.

    A SKU's pace is the share of days with a sale in the ``days`` up to its own last sale, so a SKU that
    stopped long ago is still held to the pace it had.  A day at zero stock since then explains the silence.
    """
    selling_days = till_sales.where(on_or_before("sale_date", as_of)).select("sku_id", "sale_date").distinct()
    last = F.max("sale_date").over(Window.partitionBy("sku_id"))  # one row per day and SKU
    pace = (
        selling_days.withColumn("last_sale_date", last)
        .where(F.col("sale_date") > F.date_sub("last_sale_date", days))
        .groupBy("sku_id", "last_sale_date")
        .agg(F.count(F.lit(1)).alias("_selling_days"))
    )
    ran_out = (
        stock_snapshots.where(on_or_before("snapshot_date", as_of) & (F.col("quantity_on_hand") == 0))
        .groupBy("sku_id")
        .agg(F.max("snapshot_date").alias("_ran_out"))
    )
    silent = F.datediff(F.lit(as_of), F.col("last_sale_date"))
    missed = F.col("_selling_days") * F.col("silent_days")
    return (
        stock.where(F.col("system_quantity") > 0)
        .join(pace.withColumn("silent_days", silent).where(missed >= min_missed * days), "sku_id")
        .join(ran_out, "sku_id", "left")
        .where(F.col("_ran_out").isNull() | (F.col("_ran_out") <= F.col("last_sale_date")))
        .select(
            "sku_id", "product_name", "category", "location", "aisle", "system_quantity",
            (F.col("system_quantity") * F.col("unit_cost")).cast("double").alias("stock_value_gbp"),
            "last_sale_date", "silent_days", round_ratio(missed, F.lit(days), 2).alias("missed_sale_days"),
        )
    )
