"""Stock turnover: how fast stock converts to sales, and what does not move.

Per SKU, ``cogs = sum(quantity_sold * sale unit_cost)`` and
``inv = mean(quantity_on_hand * product unit_cost)`` over the snapshot rows.
Both facts are reduced to one row per SKU before any join, which keeps a hot
SKU to one partial row per task and makes the joins SKU-sized.  ``inv`` is
carried as the exact fraction ``unit_cost_pence * sum(qty) / count(qty)``.

The ``fanout`` variants give the figures of a report that joins sales to snapshots on
the SKU alone: every sales line meets every snapshot row, so sales are multiplied by the
number of snapshot rows ``m`` while the mean inventory is unchanged.  They are kept for
comparison with figures produced that way.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import (
    first_band,
    in_last_days,
    on_or_before,
    pence,
    ratio_at_least,
    round_div,
    round_ratio,
)
from shelfwise.settings import checkpoint_root

CLASS_BANDS = [(1200, "Fast Mover"), (400, "Normal"), (100, "Slow Mover")]


def sales_per_sku(till_sales: DataFrame, *, as_of: date, days: int) -> DataFrame:
    """Units, cost of goods sold in pence and rows per SKU over till lines of the last
    ``days``.

    Costs are summed as whole pence in ``long``: exact, and it keeps the per-line product
    on the fast 64-bit path instead of wide decimals (quantity * decimal(12,2) needs 23
    digits, which Spark computes with BigDecimal).
    """
    line_pence = F.col("quantity_sold").cast("long") * (F.col("unit_cost") * 100).cast("long")
    return (
        till_sales.where(in_last_days("sale_date", as_of, days))
        .groupBy("sku_id")
        .agg(
            F.sum("quantity_sold").alias("units"),
            F.sum(line_pence).alias("cogs_p"),
            F.count(F.lit(1)).alias("_sold_rows"),
        )
    )


def snapshots_per_sku(stock_snapshots: DataFrame, window: Column) -> DataFrame:
    """Per SKU: sum and count of known quantities, all rows ``m``, and the latest known
    (date, quantity) - the largest quantity when that date has several rows."""
    q = F.col("quantity_on_hand")
    return (
        stock_snapshots.where(window)
        .groupBy("sku_id")
        .agg(
            F.sum(q).alias("sum_q"),
            F.count(q).alias("cnt_q"),
            F.count(F.lit(1)).alias("m"),
            F.max(F.when(q.isNotNull(), F.struct("snapshot_date", q.alias("qty")))).alias(
                "latest"
            ),
        )
    )


def _turnover_base(stock, till_sales, stock_snapshots, as_of, days, snapshot_window) -> DataFrame:
    prod = stock.select("sku_id", "product_name", "category", "unit_cost")
    return (
        prod.join(sales_per_sku(till_sales, as_of=as_of, days=days), "sku_id")
        .join(snapshots_per_sku(stock_snapshots, snapshot_window), "sku_id")
        .withColumns(
            {
                # Per-SKU figures are widened once aggregated, so products with snapshot
                # counts cannot overflow 64 bits.
                "cogs_p": F.col("cogs_p").cast("decimal(38,0)"),
                "inv_num": pence(F.col("unit_cost")) * F.col("sum_q"),
            }
        )
    )


def sku_turnover(
    stock: DataFrame,
    till_sales: DataFrame,
    stock_snapshots: DataFrame,
    *,
    as_of: date,
    days: int = 90,
    fanout: bool = False,
) -> DataFrame:
    """Turnover, days sales of inventory and movement class per SKU over the last ``days``.

    Classes use the turnover rounded to 2 places.
    """
    base = _turnover_base(
        stock, till_sales, stock_snapshots, as_of, days, in_last_days("snapshot_date", as_of, days)
    )
    return sku_turnover_from(base, fanout)


def sku_turnover_from(base: DataFrame, fanout: bool = False) -> DataFrame:
    """The turnover report from per-SKU rows of SKUs with sales and snapshots (see ``_turnover_base``)."""
    mult = F.col("m") if fanout else F.lit(1)
    cogs_num = F.col("cogs_p") * mult * F.col("cnt_q")  # turnover = cogs_num / inv_num
    inv_num = F.col("inv_num")
    # The rounded turnover is named once: the bands and the output refer to the column
    # instead of repeating the whole expression.
    with_t = base.withColumn("_t_cents", F.when(inv_num != 0, round_div(cogs_num * 100, inv_num)))
    t_cents = F.col("_t_cents")
    stock_class = first_band(
        [(t_cents >= bound, label) for bound, label in CLASS_BANDS] + [(t_cents > 0, "Dead Stock")],
        "No Movement",
    )
    return with_t.select(
        "sku_id",
        "product_name",
        "category",
        (F.col("units") * mult).alias("total_units_sold"),
        round_ratio(inv_num, F.col("cnt_q") * 100, 2).alias("avg_inventory_value_gbp"),
        (t_cents.cast("double") / 100.0).alias("turnover_rate"),
        F.when(inv_num != 0, round_div(inv_num * 365, F.col("cnt_q") * F.col("cogs_p") * mult)).alias(
            "days_sales_inventory"
        ),
        stock_class.alias("stock_classification"),
    )


def sku_turnover_four_band(
    stock: DataFrame,
    till_sales: DataFrame,
    stock_snapshots: DataFrame,
    *,
    as_of: date,
    days: int = 90,
    fanout: bool = False,
) -> DataFrame:
    """Turnover with sales of the last ``days`` against all snapshot history up to ``as_of``,
    classed into four bands on the unrounded ratio (below 1 or undefined: Dead Stock)."""
    base = _turnover_base(
        stock, till_sales, stock_snapshots, as_of, days, on_or_before("snapshot_date", as_of)
    )
    mult = F.col("m") if fanout else F.lit(1)
    cogs_num = F.col("cogs_p") * mult * F.col("cnt_q")
    inv_num = F.col("inv_num")
    stock_class = first_band(
        [(ratio_at_least(cogs_num, inv_num, b / 100), label) for b, label in CLASS_BANDS],
        "Dead Stock",
    )
    return (
        base.select(
            "sku_id",
            "product_name",
            "category",
            ((F.col("cogs_p") * mult) / 100.0).alias("cogs"),
            round_ratio(inv_num, F.col("cnt_q") * 100, 6).alias("avg_inventory_value"),
            round_ratio(cogs_num, inv_num, 6).alias("turnover_rate"),
            round_ratio(inv_num * 365, F.col("cnt_q") * F.col("cogs_p") * mult, 6).alias(
                "days_sales_inventory"
            ),
            stock_class.alias("stock_classification"),
        )
    )


def category_turnover(
    stock: DataFrame, till_sales: DataFrame, stock_snapshots: DataFrame, *, as_of: date, days: int = 90
) -> DataFrame:
    """Mean SKU turnover per category, and the SKUs turning less than once with their stock
    value at the latest known snapshot.  SKU turnover is first rounded to 6 places."""
    base = _turnover_base(
        stock, till_sales, stock_snapshots, as_of, days, on_or_before("snapshot_date", as_of)
    )
    return category_turnover_from(base)


def category_turnover_rows(per_sku: DataFrame, member: Column | None = None) -> DataFrame:
    """Per-SKU inputs of the category turnover figures: ``_member`` (the SKU sold in the
    window and has snapshots), ``t6`` (turnover rounded to 6 places, as an integer of
    millionths) and ``latest_value``.  ``per_sku`` holds ``category``, ``unit_cost``,
    ``cogs_p``, ``cnt_q``, ``inv_num`` and ``latest``."""
    is_member = member if member is not None else F.lit(True)
    t6 = F.when(
        is_member & (F.col("inv_num") != 0),
        round_div(F.col("cogs_p") * F.col("cnt_q") * 1_000_000, F.col("inv_num")),
    )
    return per_sku.withColumns(
        {
            "_member": is_member,
            "t6": t6,
            "latest_value": F.when(is_member, F.col("latest.qty") * F.col("unit_cost")),
        }
    )


def category_turnover_aggregates() -> list[Column]:
    """The aggregates behind the category turnover figures, over ``category_turnover_rows``."""
    dead = F.col("t6") < 1_000_000
    return [
        F.count_if("_member").alias("total_skus"),
        F.sum("t6").alias("_t_sum"),
        F.count("t6").alias("_t_n"),
        F.count_if(dead).alias("dead_stock_sku_count"),
        F.sum(F.when(dead, F.col("latest_value"))).alias("_dead_value"),
    ]


def avg_turnover_rate() -> Column:
    return round_ratio(F.col("_t_sum"), F.col("_t_n") * 1_000_000, 2).alias("avg_turnover_rate")


def category_turnover_from(per_sku: DataFrame) -> DataFrame:
    """The category turnover figures from per-SKU rows of SKUs that sold in the window and
    have snapshots (see ``category_turnover_rows``)."""
    return (
        category_turnover_rows(per_sku)
        .groupBy("category")
        .agg(*category_turnover_aggregates())
        .select(
            "category",
            "total_skus",
            avg_turnover_rate(),
            "dead_stock_sku_count",
            F.coalesce(F.col("_dead_value"), F.lit(0)).cast("double").alias("dead_stock_value_gbp"),
        )
    )


def stock_history_per_sku(
    stock: DataFrame, till_sales: DataFrame, stock_snapshots: DataFrame, *, as_of: date, days: int
) -> DataFrame:
    """One scan of each fact, per stock SKU: till units, cost in pence and rows of the last
    ``days`` (null: not sold in them); snapshot sums, counts and latest known quantity up to
    ``as_of``; and the rows in stock on ``as_of``.  Reports that need several of these read the
    facts once instead of once per report."""
    till = sales_per_sku(till_sales, as_of=as_of, days=days)
    q = F.col("quantity_on_hand")
    snaps = (
        stock_snapshots.where(on_or_before("snapshot_date", as_of))
        .groupBy("sku_id")
        .agg(
            F.sum(q).alias("sum_q"),
            F.count(q).alias("cnt_q"),
            F.count(F.lit(1)).alias("m"),
            F.max(F.when(q.isNotNull(), F.struct("snapshot_date", q.alias("qty")))).alias("latest"),
            F.count_if((F.col("snapshot_date") == F.lit(as_of)) & (q > 0)).alias("in_stock_today"),
        )
    )
    return (
        stock.select("sku_id", "category", "unit_cost")
        .join(till, "sku_id", "left")
        .join(snaps, "sku_id", "left")
        .withColumns(
            {
                "cogs_p": F.col("cogs_p").cast("decimal(38,0)"),
                "inv_num": pence(F.col("unit_cost")) * F.col("sum_q"),
            }
        )
    )


def _dead_stock_rows(stock, till_sales, stock_snapshots, as_of, days) -> DataFrame:
    last_sale = (
        till_sales.where(on_or_before("sale_date", as_of))
        .groupBy("sku_id")
        .agg(F.max("sale_date").alias("last_sale"))
    )
    in_stock = stock_snapshots.where(
        (F.col("snapshot_date") == F.lit(as_of)) & (F.col("quantity_on_hand") > 0)
    ).select("sku_id", "quantity_on_hand")
    in_stock_now = (
        stock.select("sku_id", "product_name", "category", "date_added", "unit_cost")
        .join(in_stock, "sku_id")
        .join(last_sale, "sku_id", "left")
    )
    return _unsold(in_stock_now, as_of, days)


def _unsold(in_stock: DataFrame, as_of: date, days: int) -> DataFrame:
    """Those of the products in stock whose ``last_sale`` is missing or before the last ``days``."""
    last_date = F.coalesce(F.col("last_sale"), F.col("date_added"))
    return in_stock.where(F.col("last_sale").isNull() | (F.col("last_sale") < F.date_sub(F.lit(as_of), days))).select(
        "sku_id",
        "product_name",
        "category",
        "date_added",
        F.datediff(F.lit(as_of), F.col("date_added")).alias("days_in_store"),
        "quantity_on_hand",
        (F.col("quantity_on_hand") * F.col("unit_cost")).alias("_value"),
        last_date.alias("last_sale_date"),
        F.datediff(F.lit(as_of), last_date).alias("days_since_last_sale"),
    )


DEAD_STOCK_COLUMNS = [
    "sku_id", "product_name", "category", "date_added", "days_in_store", "quantity_on_hand",
    "stock_value_gbp", "last_sale_date", "days_since_last_sale",
]


def dead_stock(
    stock: DataFrame, till_sales: DataFrame, stock_snapshots: DataFrame, *, as_of: date, days: int = 90
) -> DataFrame:
    """SKUs in stock on ``as_of`` that never sold, or last sold before ``as_of - days``.

    A SKU that never sold shows its ``date_added`` as its last sale date.
    """
    return _dead_stock_report(_dead_stock_rows(stock, till_sales, stock_snapshots, as_of, days))


def _dead_stock_report(rows: DataFrame) -> DataFrame:
    return rows.withColumn("stock_value_gbp", F.col("_value").cast("double")).select(*DEAD_STOCK_COLUMNS)


def stock_and_sales_per_sku(
    stock: DataFrame, till_sales: DataFrame, stock_snapshots: DataFrame, *, as_of: date, days: int = 90
) -> DataFrame:
    """One row per stock SKU with what the turnover reports need, from one scan of each fact.

    Sales: ``units``, ``cogs_p`` and ``sold_rows`` of the last ``days``, and ``last_sale`` up to ``as_of``.
    Snapshots: ``recent`` and ``all_time`` (sum_q, cnt_q, m) of the last ``days`` and up to ``as_of``, the
    ``latest`` known day and quantity, and ``today``, the rows dated ``as_of``.  Written to the session's
    checkpoint folder, so that the reports made from it don't read the facts again.
    """
    checkpoint_root(stock.sparkSession)
    sold = in_last_days("sale_date", as_of, days)
    line_pence = F.col("quantity_sold").cast("long") * (F.col("unit_cost") * 100).cast("long")
    sales = (
        till_sales.where(on_or_before("sale_date", as_of))
        .groupBy("sku_id")
        .agg(
            F.sum(F.when(sold, F.col("quantity_sold"))).alias("units"),
            F.sum(F.when(sold, line_pence)).alias("cogs_p"),
            F.count_if(sold).alias("sold_rows"),
            F.max("sale_date").alias("last_sale"),
        )
    )
    q, recent = F.col("quantity_on_hand"), in_last_days("snapshot_date", as_of, days)
    snapshots = (
        stock_snapshots.where(on_or_before("snapshot_date", as_of))
        .groupBy("sku_id")
        .agg(
            F.struct(F.sum(F.when(recent, q)).alias("sum_q"), F.count(F.when(recent, q)).alias("cnt_q"), F.count_if(recent).alias("m")).alias("recent"),
            F.struct(F.sum(q).alias("sum_q"), F.count(q).alias("cnt_q"), F.count(F.lit(1)).alias("m")).alias("all_time"),
            F.max(F.when(q.isNotNull(), F.struct("snapshot_date", q.alias("qty")))).alias("latest"),
            F.collect_list(F.when(F.col("snapshot_date") == F.lit(as_of), F.struct("quantity_on_hand"))).alias("today"),
        )
    )
    return stock.join(sales, "sku_id", "left").join(snapshots, "sku_id", "left").checkpoint()


def turnover_reports_from(per_sku: DataFrame, *, as_of: date, days: int = 90) -> dict[str, DataFrame]:
    """The SKU turnover, category turnover and dead stock reports from ``stock_and_sales_per_sku``."""

    def base(window: str) -> DataFrame:
        sold = per_sku.where((F.col("sold_rows") > 0) & (F.col(f"{window}.m") > 0)).withColumn("cogs_p", F.col("cogs_p").cast("decimal(38,0)"))
        rows = sold.select("sku_id", "product_name", "category", "unit_cost", "units", "cogs_p", "latest", f"{window}.*")
        return rows.withColumn("inv_num", pence(F.col("unit_cost")) * F.col("sum_q"))

    in_stock = per_sku.select("*", F.inline("today")).where("quantity_on_hand > 0")
    return {
        "sku_turnover": sku_turnover_from(base("recent")),
        "category_turnover": category_turnover_from(base("all_time")),
        "dead_stock": _dead_stock_report(_unsold(in_stock, as_of, days)),
    }


def unit_turnover(
    stock: DataFrame, till_sales: DataFrame, stock_snapshots: DataFrame, *, as_of: date, days: int = 90
) -> DataFrame:
    """Units sold over mean units on hand, per SKU that sold and was snapshotted."""
    base = _turnover_base(
        stock, till_sales, stock_snapshots, as_of, days, in_last_days("snapshot_date", as_of, days)
    )
    return base.select(
        "sku_id",
        "category",
        F.col("units").alias("units_sold"),
        round_ratio(F.col("sum_q"), F.col("cnt_q"), 2).alias("avg_units_on_hand"),
        round_ratio(F.col("units") * F.col("cnt_q"), F.col("sum_q"), 2).alias("unit_turnover"),
    )


def category_dsi(
    stock: DataFrame,
    till_sales: DataFrame,
    stock_snapshots: DataFrame,
    *,
    as_of: date,
    days: int = 90,
    limit: int = 180,
) -> DataFrame:
    """Days sales of inventory per category with unsold SKUs included, flagged for range
    review above ``limit`` days or with no sales."""
    snaps = snapshots_per_sku(stock_snapshots, in_last_days("snapshot_date", as_of, days)).where(
        F.col("cnt_q") > 0
    )
    sales = sales_per_sku(till_sales, as_of=as_of, days=days)
    # inv in pence as a decimal with 12 places: the sum of per-SKU means needs no rounding
    # before the final one.
    inv = (pence(F.col("unit_cost")) * F.col("sum_q")).cast("decimal(26,0)") / F.col("cnt_q").cast(
        "decimal(12,0)"
    )
    per_sku = (
        stock.select("sku_id", "category", "unit_cost")
        .join(snaps, "sku_id")
        .join(sales, "sku_id", "left")
        .select(
            "category",
            inv.alias("inv_p"),
            F.coalesce(F.col("cogs_p"), F.lit(0).cast("long")).alias("cogs_p"),
        )
    )
    agg = per_sku.groupBy("category").agg(
        F.count(F.lit(1)).alias("skus"),
        F.sum("inv_p").alias("_inv_p"),
        F.sum("cogs_p").alias("_cogs_p"),
    )
    dsi = F.when(
        F.col("_cogs_p") != 0,
        F.round((F.col("_inv_p") * 365) / F.col("_cogs_p").cast("decimal(26,0)"), 0).cast("long"),
    )
    return agg.select(
        "category",
        "skus",
        F.round(F.col("_inv_p") / 100, 2).cast("double").alias("inventory_value_gbp"),
        (F.col("_cogs_p") / 100.0).alias("cogs_gbp"),
        dsi.alias("dsi"),
    ).withColumn("range_review", F.coalesce(F.col("dsi") > limit, F.lit(True)))


def dead_stock_recovery(
    stock: DataFrame,
    till_sales: DataFrame,
    stock_snapshots: DataFrame,
    *,
    as_of: date,
    days: int = 90,
    low: float = 0.30,
    high: float = 0.40,
) -> DataFrame:
    """Capital tied up in dead stock per category and what a clearance could recover.

    Only the tills of the last ``days`` are read: a SKU without a line there is dead stock.
    """
    sold = till_sales.where(in_last_days("sale_date", as_of, days)).select("sku_id").distinct()
    in_stock = stock_snapshots.where(
        (F.col("snapshot_date") == F.lit(as_of)) & (F.col("quantity_on_hand") > 0)
    ).select("sku_id", "quantity_on_hand")
    rows = (
        stock.select("sku_id", "category", "unit_cost")
        .join(in_stock, "sku_id")
        .join(sold, "sku_id", "left_anti")
        .withColumn("_value", F.col("quantity_on_hand") * F.col("unit_cost"))
    )
    capital = F.col("capital")
    return (
        rows.groupBy("category")
        .agg(F.count(F.lit(1)).alias("dead_skus"), F.sum("_value").alias("capital"))
        .select(
            "category",
            "dead_skus",
            capital.cast("double").alias("capital_gbp"),
            F.round(capital * F.lit(Decimal(str(low))), 2).cast("double").alias("recover_low_gbp"),
            F.round(capital * F.lit(Decimal(str(high))), 2).cast("double").alias("recover_high_gbp"),
        )
    )


def revenue_per_sku(stock: DataFrame, till_sales: DataFrame, *, as_of: date, days: int) -> DataFrame:
    """Every SKU's retail revenue over the last ``days`` (units times stock-file price); 0 unsold.

    The price is constant per SKU, so units are summed first and priced once.
    """
    units = (
        till_sales.where(in_last_days("sale_date", as_of, days))
        .groupBy("sku_id")
        .agg(F.sum("quantity_sold").alias("_units"))
    )
    return (
        stock.select("sku_id", "category", "unit_cost", "floor_space")
        .join(units, "sku_id", "left")
        .withColumn(
            "revenue",
            F.coalesce(F.col("_units"), F.lit(0)).cast("decimal(20,0)") * F.col("unit_cost"),
        )
        .drop("_units")
    )


def turnover_class_mix(
    stock: DataFrame, till_sales: DataFrame, stock_snapshots: DataFrame, *, as_of: date, days: int = 90
) -> DataFrame:
    """Share of SKUs, floor space and revenue per turnover class; SKUs without a class or
    with no movement count as dead stock.

    One till aggregate per SKU gives both the class (through cost of goods sold) and the
    retail revenue, so till lines are scanned once.
    """
    sales = sales_per_sku(till_sales, as_of=as_of, days=days)
    snaps = snapshots_per_sku(stock_snapshots, in_last_days("snapshot_date", as_of, days))
    per_sku = (
        stock.select("sku_id", "unit_cost", "floor_space")
        .join(sales, "sku_id", "left")
        .join(snaps, "sku_id", "left")
    )
    inv_num = pence(F.col("unit_cost")) * F.col("sum_q")
    cogs_p = F.col("cogs_p").cast("decimal(38,0)")
    per_sku = per_sku.withColumn(
        "_t_cents", F.when(inv_num != 0, round_div(cogs_p * F.col("cnt_q") * 100, inv_num))
    )
    t_cents = F.col("_t_cents")
    cls = F.when(
        F.col("m").isNotNull() & F.col("_sold_rows").isNotNull(),
        first_band([(t_cents >= bound, label) for bound, label in CLASS_BANDS], "Dead Stock"),
    ).otherwise("Dead Stock")
    revenue = F.coalesce(F.col("units"), F.lit(0)).cast("decimal(20,0)") * F.col("unit_cost")
    rows = per_sku.select(cls.alias("stock_classification"), "floor_space", revenue.alias("revenue"))
    mix = rows.groupBy("stock_classification").agg(
        F.count(F.lit(1)).alias("skus"),
        F.sum("floor_space").alias("floor_space"),
        F.sum("revenue").alias("_revenue"),
    )
    # Every SKU falls in exactly one class, so the totals are sums over the (at most
    # four) class rows; a window over them avoids computing the SKUs a second time.
    everything = Window.partitionBy()
    t_n = F.sum("skus").over(everything)
    t_f = F.sum("floor_space").over(everything)
    t_r = F.sum("_revenue").over(everything)
    return mix.select(
        "stock_classification",
        "skus",
        round_ratio(F.col("skus") * 100, t_n, 2).alias("sku_share_pct"),
        "floor_space",
        round_ratio(F.col("floor_space") * 100, t_f, 2).alias("floor_share_pct"),
        F.col("_revenue").cast("double").alias("revenue_gbp"),
        round_ratio(pence(F.col("_revenue")) * 100, pence(t_r), 2).alias("revenue_share_pct"),
    )


def revenue_pareto(stock: DataFrame, till_sales: DataFrame, *, as_of: date, days: int = 90) -> DataFrame:
    """Revenue concentration: SKUs ranked by revenue (ties by ``sku_id``) cut into quintiles,
    each with its revenue share and the cumulative share of the quintiles above it."""
    from shelfwise.operators.ranking import ntile_within

    per_sku = revenue_per_sku(stock, till_sales, as_of=as_of, days=days).select("sku_id", "revenue")
    tiles = ntile_within(
        per_sku, group_cols=[], order_cols=[F.desc("revenue"), F.asc("sku_id")], buckets=5, out="quintile"
    )
    per_tile = tiles.groupBy("quintile").agg(
        F.count(F.lit(1)).alias("skus"), F.sum("revenue").alias("_revenue")
    )
    # At most five rows: the total and the running sum are windows over the quintiles.
    total = F.sum("_revenue").over(Window.partitionBy())
    running = F.sum("_revenue").over(
        Window.orderBy("quintile").rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        per_tile.withColumn("_cum", running)
        .select(
            "quintile",
            "skus",
            F.col("_revenue").cast("double").alias("revenue_gbp"),
            round_ratio(pence(F.col("_revenue")) * 100, pence(total), 2).alias("revenue_share_pct"),
            round_ratio(pence(F.col("_cum")) * 100, pence(total), 2).alias("cumulative_share_pct"),
        )
    )
