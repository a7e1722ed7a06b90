"""Supplier performance: delivery shortfalls, fill rate, lead times and a scorecard.

Supplier names are used exactly as written, so an upper-cased or padded name
is a supplier of its own.  Order-level questions group by (supplier, order)
first and by supplier second; both steps aggregate map-side, so a supplier
holding a large share of the order lines does not overload one task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.functions import in_last_days, on_or_before, round_ratio

def _shortfall():
    """Ordered minus received units."""
    return F.col("ordered_quantity") - F.col("received_quantity")


def _delivered(purchase_orders: DataFrame, as_of: date, days: int) -> DataFrame:
    return purchase_orders.where(in_last_days("delivery_date", as_of, days))


def _shortfall_per_supplier(purchase_orders: DataFrame, as_of: date, days: int) -> DataFrame:
    per_order = (
        _delivered(purchase_orders, as_of, days)
        .groupBy("supplier_name", "po_id")
        .agg(
            F.sum("ordered_quantity").alias("o"),
            F.sum("received_quantity").alias("r"),
            F.sum(_shortfall()).alias("s"),
            F.sum(_shortfall() * F.col("unit_cost")).alias("v"),
        )
    )
    return per_order.groupBy("supplier_name").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("o").alias("total_ordered"),
        F.sum("r").alias("total_received"),
        F.sum("s").alias("total_shortfall"),
        F.sum("v").alias("_value"),
    )


def supplier_delivery_variance(purchase_orders: DataFrame, *, as_of: date, days: int = 90) -> DataFrame:
    """Suppliers whose deliveries in the last ``days`` fell short overall, with units,
    shortfall rate and value; over-deliveries offset shortfalls."""
    return (
        _shortfall_per_supplier(purchase_orders, as_of, days)
        .where(F.col("total_shortfall") > 0)
        .select(
            "supplier_name",
            "total_orders",
            "total_ordered",
            "total_received",
            "total_shortfall",
            round_ratio(F.col("total_shortfall") * 100, F.col("total_ordered"), 2).alias(
                "supplier_shortfall_pct"
            ),
            F.round(F.col("_value"), 2).cast("double").alias("shortfall_value_gbp"),
        )
    )


def _fill_per_supplier(purchase_orders: DataFrame, as_of: date, days: int) -> DataFrame:
    in_full = F.coalesce(F.col("received_quantity") >= F.col("ordered_quantity"), F.lit(False))
    per_order = (
        _delivered(purchase_orders, as_of, days)
        .groupBy("supplier_name", "po_id")
        .agg(F.bool_and(in_full).alias("fulfilled"))
    )
    return per_order.groupBy("supplier_name").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("fulfilled").alias("fulfilled_orders")
    )


def supplier_fill_rate(purchase_orders: DataFrame, *, as_of: date, days: int = 90) -> DataFrame:
    """Per supplier, the share of orders whose every delivered line arrived in full."""
    return _fill_per_supplier(purchase_orders, as_of, days).select(
        "supplier_name",
        "orders",
        "fulfilled_orders",
        round_ratio(F.col("fulfilled_orders") * 100, F.col("orders"), 2).alias("fill_rate_pct"),
    )


def _lead_per_supplier(purchase_orders: DataFrame, stock: DataFrame, as_of: date, days: int) -> DataFrame:
    d = F.datediff("delivery_date", "order_date")
    # Lines are first reduced to (supplier, SKU, days) with a count, so the join to the
    # stock file and the median work on a few rows per supplier and SKU.
    per_key = (
        _delivered(purchase_orders, as_of, days)
        .groupBy("supplier_name", "sku_id", d.alias("d"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    lead = stock.select("sku_id", "lead_time_days")
    rows = per_key.join(lead, "sku_id", "left")
    known = F.col("lead_time_days").isNotNull()
    return rows.groupBy("supplier_name").agg(
        F.sum("n").alias("lines"),
        F.sum(F.col("d") * F.col("n")).alias("_d_sum"),
        F.percentile(F.col("d"), 0.5, F.col("n")).alias("median_days"),
        F.max("d").alias("max_days"),
        F.sum(F.when(known & (F.col("d") > F.col("lead_time_days")), F.col("n")).otherwise(0)).alias(
            "_late"
        ),
        F.sum(F.when(known, F.col("n")).otherwise(0)).alias("_known"),
    )


def supplier_lead_time(
    purchase_orders: DataFrame, stock: DataFrame, *, as_of: date, days: int = 90
) -> DataFrame:
    """Per supplier: mean, median and longest order-to-delivery days, and the share of lines
    slower than the SKU's stated lead time."""
    return _lead_per_supplier(purchase_orders, stock, as_of, days).select(
        "supplier_name",
        "lines",
        round_ratio(F.col("_d_sum"), F.col("lines"), 2).alias("mean_days"),
        F.col("median_days").cast("double").alias("median_days"),
        F.col("max_days").cast("int").alias("max_days"),
        round_ratio(F.col("_late") * 100, F.col("_known"), 2).alias("late_share_pct"),
    )


def supplier_lead_time_trend(purchase_orders: DataFrame, stock: DataFrame, *, as_of: date) -> DataFrame:
    """Per supplier and month of delivery: mean days from order to delivery and the share of lines
    slower than the SKU's stated lead time, with the change from the supplier's month before."""
    delivered = purchase_orders.where(on_or_before("delivery_date", as_of)).groupBy(
        "supplier_name", F.trunc("delivery_date", "month").alias("month"), "sku_id",
        F.datediff("delivery_date", "order_date").alias("d"),
    ).agg(F.count(F.lit(1)).alias("n"))
    lead, n = F.col("lead_time_days"), F.col("n")
    months = (
        delivered.join(stock.select("sku_id", "lead_time_days"), "sku_id", "left")
        .groupBy("supplier_name", "month")
        .agg(
            F.sum("n").alias("lines"),
            F.sum(n * F.col("d")).alias("_days"),
            F.sum(F.when(lead.isNotNull(), n).otherwise(0)).alias("_known"),
            F.sum(F.when(F.col("d") > lead, n).otherwise(0)).alias("_late"),
        )
        .select(
            "supplier_name", "month", "lines",
            round_ratio(F.col("_days"), F.col("lines"), 2).alias("mean_days"),
            round_ratio(F.col("_late") * 100, F.col("_known"), 2).alias("late_share_pct"),
        )
    )
    before = Window.partitionBy("supplier_name").orderBy("month")
    return months.select(
        "*",
        F.round(F.col("mean_days") - F.lag("mean_days").over(before), 2).alias("change_days"),
        F.round(F.col("late_share_pct") - F.lag("late_share_pct").over(before), 2).alias("change_late_pct"),
    )


def supplier_scorecard(
    purchase_orders: DataFrame, stock: DataFrame, *, as_of: date, days: int = 90
) -> DataFrame:
    """One row per supplier with fill rate, net shortfall rate, mean lead time and late share;
    suppliers without a net shortfall stay in."""
    fill = _fill_per_supplier(purchase_orders, as_of, days)
    short = _shortfall_per_supplier(purchase_orders, as_of, days).select(
        "supplier_name", "total_shortfall", "total_ordered"
    )
    lead = _lead_per_supplier(purchase_orders, stock, as_of, days).select(
        "supplier_name", "lines", "_d_sum", "_late", "_known"
    )
    return (
        fill.join(short, "supplier_name")
        .join(lead, "supplier_name")
        .select(
            "supplier_name",
            "orders",
            round_ratio(F.col("fulfilled_orders") * 100, F.col("orders"), 2).alias("fill_rate_pct"),
            round_ratio(F.col("total_shortfall") * 100, F.col("total_ordered"), 2).alias(
                "shortfall_pct"
            ),
            round_ratio(F.col("_d_sum"), F.col("lines"), 2).alias("mean_days"),
            round_ratio(F.col("_late") * 100, F.col("_known"), 2).alias("late_share_pct"),
        )
    )


def supplier_share_of_variance(
    purchase_orders: DataFrame, period_counts: DataFrame, *, as_of: date, days: int = 90
) -> DataFrame:
    """Each short-delivering supplier's shortfall as a share of the net book-versus-physical
    loss of the same window; the two largest shortfalls are flagged."""
    suppliers = supplier_delivery_variance(purchase_orders, as_of=as_of, days=days).select(
        "supplier_name", "total_shortfall"
    )
    net_loss = (
        period_counts.where(in_last_days("period_end_date", as_of, days))
        .select(F.sum(F.col("expected_quantity") - F.col("actual_quantity")))
        .scalar()
    )
    # The top two come from a distributed top-k, not from a window over all suppliers.
    top2 = (
        suppliers.orderBy(F.desc("total_shortfall"), "supplier_name")
        .limit(2)
        .select("supplier_name", F.lit(True).alias("is_top2"))
    )
    return suppliers.join(top2, "supplier_name", "left").select(
        "supplier_name",
        "total_shortfall",
        net_loss.alias("net_loss_units"),
        F.when(net_loss > 0, round_ratio(F.col("total_shortfall") * 100, net_loss, 2)).alias("share_pct"),
        F.coalesce(F.col("is_top2"), F.lit(False)).alias("is_top2"),
    )
