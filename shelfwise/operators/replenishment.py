"""Replenishment: days of supply, reorder plans and alerts, reorder points.

Two velocities exist on purpose.  Coverage (``stock_coverage`` and the
reports built on it) averages the daily sales feed over its *rows*, so days
without a row are ignored and stores are averaged.  ``reorder_points``
divides till units by calendar days.  Sales are aggregated per SKU before
they meet the stock table, so a hot SKU costs one row per task after the
map-side partial aggregation.
"""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import first_band, in_last_days, pence, round_div, round_ratio
from shelfwise.sources.tables import inventory as inventory_layout

COVERAGE_COLUMNS = [
    "sku_id", "product_name", "category", "aisle_location", "supplier", "units_in_stock",
    "unit_price", "avg_daily_sales", "days_of_supply",
]


def _coverage(stock: DataFrame, daily_sales: DataFrame, as_of: date, days: int) -> DataFrame:
    """Inventory rows with the feed's unit sum ``_s`` and row count ``_c`` in the window."""
    feed = (
        daily_sales.where(in_last_days("sale_date", as_of, days))
        .groupBy("sku_id")
        .agg(F.sum("units_sold").alias("_s"), F.count("units_sold").alias("_c"))
    )
    inv = inventory_layout(stock)
    joined = inv.join(feed, "sku_id", "left").select(
        "sku_id", "product_name", "category", "aisle_location", "supplier", "units_in_stock",
        "unit_price",
        F.when(F.col("_c") > 0, F.col("_s")).otherwise(F.lit(0).cast("long")).alias("_s"),
        F.when(F.col("_c") > 0, F.col("_c")).otherwise(F.lit(1).cast("long")).alias("_c"),
    )
    # a = _s / _c exactly; days of supply = stock / a to one place, NULL when a = 0.
    return joined.withColumns(
        {
            "avg_daily_sales": round_ratio(F.col("_s"), F.col("_c"), 6),
            "days_of_supply": F.when(
                F.col("_s") != 0,
                round_ratio(F.col("units_in_stock") * F.col("_c"), F.col("_s"), 1),
            ),
        }
    )


def stock_coverage(stock: DataFrame, daily_sales: DataFrame, *, as_of: date, days: int = 30) -> DataFrame:
    """Every SKU with its mean daily feed units over the last ``days`` and days of supply."""
    return _coverage(stock, daily_sales, as_of, days).select(
        *COVERAGE_COLUMNS[:6],
        F.col("unit_price").cast("double").alias("unit_price"),
        "avg_daily_sales",
        "days_of_supply",
    )


def _plan(stock: DataFrame, daily_sales: DataFrame, as_of: date, days: int, cover_days: int) -> DataFrame:
    cov = _coverage(stock, daily_sales, as_of, days)
    # need = cover_days * a - stock, floored at 0 (0 when stock is unknown), kept as need * _c.
    need_num = F.coalesce(
        F.greatest(
            F.lit(0).cast("decimal(38,0)"),
            (F.col("_s") * cover_days - F.col("units_in_stock") * F.col("_c")).cast("decimal(38,0)"),
        ),
        F.lit(0).cast("decimal(38,0)"),
    )
    status = first_band(
        [
            (F.col("days_of_supply").isNull(), "NO SALES DATA"),
            (F.col("days_of_supply") <= 3, "CRITICAL"),
            (F.col("days_of_supply") <= 7, "LOW"),
            (F.col("days_of_supply") <= 14, "MONITOR"),
        ],
        "OK",
    )
    need = F.col("_need")
    return cov.withColumn("_need", need_num).withColumns(
        {
            "reorder_status": status,
            "suggested_reorder_qty": round_div(need, F.col("_c")),
            "estimated_reorder_cost": round_ratio(need * pence(F.col("unit_price")), F.col("_c") * 100, 2),
        }
    )


def reorder_plan(
    stock: DataFrame, daily_sales: DataFrame, *, as_of: date, days: int = 30, cover_days: int = 30
) -> DataFrame:
    """Coverage plus reorder status and the quantity and cost to restore ``cover_days`` of cover."""
    return _plan(stock, daily_sales, as_of, days, cover_days).select(
        *COVERAGE_COLUMNS[:6],
        F.col("unit_price").cast("double").alias("unit_price"),
        "avg_daily_sales",
        "days_of_supply",
        "reorder_status",
        "suggested_reorder_qty",
        "estimated_reorder_cost",
    )


ALERT_STATUSES = ("CRITICAL", "NO SALES DATA", "LOW")


def reorder_alerts(
    stock: DataFrame, daily_sales: DataFrame, *, as_of: date, days: int = 30, cover_days: int = 30
) -> DataFrame:
    """SKUs needing action now, most urgent first: critical, no sales data, then low."""
    plan = _plan(stock, daily_sales, as_of, days, cover_days)
    priority = (
        F.when(F.col("reorder_status") == "CRITICAL", 1)
        .when(F.col("reorder_status") == "NO SALES DATA", 2)
        .otherwise(3)
    )
    return (
        plan.where(F.col("reorder_status").isin(*ALERT_STATUSES))
        .select(
            "sku_id", "product_name", "category", "aisle_location", "supplier", "units_in_stock",
            round_ratio(F.col("_s"), F.col("_c"), 2).alias("avg_daily_sales"),
            "days_of_supply", "reorder_status", "suggested_reorder_qty", "estimated_reorder_cost",
            priority.alias("_priority"),
        )
        .orderBy("_priority", F.asc_nulls_last("days_of_supply"), "sku_id")
        .drop("_priority")
    )


def till_velocity_cents(till_sales: DataFrame, *, as_of: date, days: int) -> DataFrame:
    """Per SKU, units sold in the last ``days`` divided by ``days``, in hundredths (rounded)."""
    return (
        till_sales.where(in_last_days("sale_date", as_of, days))
        .groupBy("sku_id")
        .agg(F.sum("quantity_sold").alias("_units"))
        .select("sku_id", round_div(F.col("_units") * 100, F.lit(days)).alias("velocity_cents"))
    )


def reorder_points(
    stock: DataFrame,
    till_sales: DataFrame,
    stock_snapshots: DataFrame,
    *,
    as_of: date,
    days: int = 90,
    soon_factor: float = 1.5,
) -> DataFrame:
    """Reorder point and days of stock left per selling SKU, from till velocity and lead time.

    Velocity ``u`` is rounded to 2 places first; the status compares stock
    with the unrounded product ``u * lead_time_days``.
    """
    velocity = till_velocity_cents(till_sales, as_of=as_of, days=days)
    today = stock_snapshots.where(F.col("snapshot_date") == F.lit(as_of)).select(
        "sku_id", F.col("quantity_on_hand").alias("current_stock")
    )
    rows = stock.join(velocity, "sku_id").join(today, "sku_id")
    return reorder_points_from(rows, soon_factor=soon_factor)


def reorder_points_from(rows: DataFrame, *, soon_factor: float = 1.5) -> DataFrame:
    """The reorder points from stock rows with ``velocity_cents`` and ``current_stock``."""
    u = F.col("velocity_cents")
    lead = F.col("lead_time_days")
    stock100 = F.col("current_stock") * 100
    point100 = u * lead
    status = first_band(
        [
            (stock100 <= point100, "REORDER NOW"),
            (stock100 <= point100 * F.lit(Decimal(str(soon_factor))), "Reorder Soon"),
        ],
        "Sufficient Stock",
    )
    return rows.select(
        "sku_id", "product_name", "category", "current_stock",
        (u.cast("double") / 100.0).alias("avg_daily_sales"),
        "lead_time_days",
        round_div(point100, F.lit(100)).alias("reorder_point"),
        F.when(u != 0, round_div(stock100, u)).alias("days_of_stock_remaining"),
        status.alias("reorder_status"),
    )


def replenishment_cadence(
    purchase_orders: DataFrame, till_sales: DataFrame, *, as_of: date, days: int = 90
) -> DataFrame:
    """Per weekday (1 Monday .. 7 Sunday): share of units received against share of units
    sold over the last ``days``, and the gap between them, to align deliveries with demand."""
    received = (
        purchase_orders.where(in_last_days("delivery_date", as_of, days))
        .groupBy((F.weekday("delivery_date") + 1).alias("weekday"))
        .agg(F.sum("received_quantity").alias("_r"))
    )
    sold = (
        till_sales.where(in_last_days("sale_date", as_of, days))
        .groupBy((F.weekday("sale_date") + 1).alias("weekday"))
        .agg(F.sum("quantity_sold").alias("_s"))
    )
    week = received.sparkSession.range(1, 8).select(F.col("id").cast("int").alias("weekday"))
    zero = F.lit(0).cast("long")
    rows = (
        week.join(received, "weekday", "left")
        .join(sold, "weekday", "left")
        .select(
            "weekday",
            F.coalesce(F.col("_r"), zero).alias("units_received"),
            F.coalesce(F.col("_s"), zero).alias("units_sold"),
        )
    )
    from pyspark.sql import Window

    every_day = Window.partitionBy()  # seven rows
    r_cents = round_div(F.col("units_received") * 10000, F.sum("units_received").over(every_day))
    s_cents = round_div(F.col("units_sold") * 10000, F.sum("units_sold").over(every_day))
    return (
        rows.withColumns({"_rc": r_cents, "_sc": s_cents})
        .select(
            "weekday",
            "units_received",
            "units_sold",
            (F.col("_rc") / 100.0).alias("received_share_pct"),
            (F.col("_sc") / 100.0).alias("sold_share_pct"),
            ((F.col("_sc") - F.col("_rc")) / 100.0).alias("gap_pct"),
        )
    )


def weekend_cover_check(
    stock: DataFrame,
    till_sales: DataFrame,
    stock_snapshots: DataFrame,
    *,
    as_of: date,
    weeks: int = 12,
) -> DataFrame:
    """Fast movers whose stock on the latest Wednesday won't last until Sunday, and the day it runs out.

    Demand of each day from Thursday to Sunday is the mean of the same weekday in the last ``weeks``.
    Figures are kept as sums over those weeks, so that comparisons are exact.
    """
    from shelfwise.operators.book_stock import known_stock
    from shelfwise.operators.turnover import sku_turnover

    check = as_of - timedelta((as_of.weekday() - 2) % 7)
    ahead = [check + timedelta(n) for n in range(1, 5)]
    fast = sku_turnover(stock, till_sales, stock_snapshots, as_of=check).where(
        F.col("stock_classification") == "Fast Mover"
    )
    on_hand = known_stock(stock_snapshots.where(F.col("snapshot_date") == F.lit(check))).select(
        "sku_id", F.col("units").alias("on_hand")
    )
    same_weekdays = {d: [d - timedelta(7 * k) for k in range(1, weeks + 1)] for d in ahead}
    until = [F.sum(F.when(F.weekday("sale_date").isin([a.weekday() for a in ahead[: n + 1]]), F.col("quantity_sold")))
             for n in range(len(ahead))]
    demand = (
        till_sales.where(
            F.col("sale_date").between(F.lit(same_weekdays[ahead[0]][-1]), F.lit(same_weekdays[ahead[-1]][0]))
        )
        .groupBy("sku_id")
        .agg(*[F.coalesce(total, F.lit(0)).alias(f"_until_{n}") for n, total in enumerate(until)])
    )
    total, held = F.col(f"_until_{len(ahead) - 1}"), F.col("on_hand") * weeks
    runs_out = F.coalesce(*[F.when(F.col(f"_until_{n}") > held, F.lit(d)) for n, d in enumerate(ahead)])
    return (
        fast.join(on_hand, "sku_id")
        .join(demand, "sku_id")
        .where(held < total)
        .select(
            "sku_id", "product_name", "category", F.lit(check).alias("check_date"), "on_hand",
            round_ratio(total, F.lit(weeks), 2).alias("expected_units"),
            runs_out.alias("runs_out_on"),
            F.ceil((total - held) / weeks).cast("long").alias("shortfall_units"),
        )
    )
