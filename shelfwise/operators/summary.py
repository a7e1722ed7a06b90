"""Cross-report views: a per-category health summary and a per-SKU risk watchlist.

Each combines the outputs of other reports, joined on the category or SKU.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import in_last_days
from shelfwise.operators import accuracy, replenishment, shrinkage, stockouts, turnover


def category_health_summary(
    stock: DataFrame,
    counts: DataFrame,
    period_counts: DataFrame,
    till_sales: DataFrame,
    stock_snapshots: DataFrame,
    *,
    as_of: date,
) -> DataFrame:
    """One row per category: SKUs, count accuracy, shrinkage rate, mean turnover, stockout
    episodes and dead-stock rows, each from its own report with default parameters."""
    cats = stock.groupBy("category").agg(F.count(F.lit(1)).alias("skus"))
    acc = accuracy.category_accuracy(stock, counts, as_of=as_of).select(
        "category", "category_accuracy_pct"
    )
    shr = shrinkage.category_shrinkage(period_counts, stock, as_of=as_of).select(
        "category", "shrinkage_rate_pct"
    )
    # Turnover and dead stock come from one aggregation over one scan of the window's till
    # lines and one of snapshots up to as_of, instead of a scan per report.
    days = 90
    history = turnover.stock_history_per_sku(
        stock, till_sales, stock_snapshots, as_of=as_of, days=days
    )
    member = (F.col("_sold_rows") > 0) & (F.col("m") > 0)
    dead_rows = F.when((F.col("in_stock_today") > 0) & F.col("_sold_rows").isNull(), F.col("in_stock_today"))
    turn_dead = (
        turnover.category_turnover_rows(history, member)
        .groupBy("category")
        .agg(*turnover.category_turnover_aggregates(), F.sum(dead_rows).alias("dead_stock_rows"))
        .select("category", turnover.avg_turnover_rate(), "dead_stock_rows")
    )
    eps = (
        stockouts.stockout_episodes(stock_snapshots, as_of=as_of, days=days)
        .groupBy("sku_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(stock.select("sku_id", "category"), "sku_id")
        .groupBy("category")
        .agg(F.sum("_n").alias("stockout_episodes"))
    )
    zero = F.lit(0).cast("long")
    return (
        cats.join(acc, "category", "left")
        .join(shr, "category", "left")
        .join(turn_dead, "category", "left")
        .join(eps, "category", "left")
        .select(
            "category",
            "skus",
            "category_accuracy_pct",
            "shrinkage_rate_pct",
            "avg_turnover_rate",
            F.coalesce("stockout_episodes", zero).alias("stockout_episodes"),
            F.coalesce("dead_stock_rows", zero).alias("dead_stock_rows"),
        )
    )


def sku_risk_watchlist(
    stock: DataFrame,
    counts: DataFrame,
    stock_snapshots: DataFrame,
    till_sales: DataFrame,
    period_counts: DataFrame,
    *,
    as_of: date,
) -> DataFrame:
    """SKUs with at least two of: a critical count variance today, repeat stockouts,
    a reorder-now status and net shrinkage over the last 90 days."""
    critical = (
        accuracy.sku_count_variance(stock, counts, as_of=as_of)
        .where(F.col("count_date").isNotNull() & (F.col("variance_flag") == "Critical Discrepancy"))
        .select("sku_id")
        .distinct()
        .withColumn("critical_count", F.lit(True))
    )
    repeat = (
        stockouts.stockout_frequency(stock_snapshots, as_of=as_of)
        .where("repeat_stockout")
        .select("sku_id", F.lit(True).alias("repeat_stockout"))
    )
    reorder = (
        replenishment.reorder_points(stock, till_sales, stock_snapshots, as_of=as_of)
        .where(F.col("reorder_status") == "REORDER NOW")
        .select("sku_id")
        .distinct()
        .withColumn("reorder_now", F.lit(True))
    )
    shrink = (
        period_counts.where(in_last_days("period_end_date", as_of, 90))
        .groupBy("sku_id")
        .agg(F.sum(F.col("expected_quantity") - F.col("actual_quantity")).alias("_loss"))
        .where(F.col("_loss") > 0)
        .select("sku_id", F.lit(True).alias("net_shrinkage"))
    )
    flags = ["critical_count", "repeat_stockout", "reorder_now", "net_shrinkage"]
    joined = stock.select("sku_id", "category")
    for part in (critical, repeat, reorder, shrink):
        joined = joined.join(part, "sku_id", "left")
    joined = joined.select(
        "sku_id", "category", *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in flags]
    )
    risk = sum((F.col(f).cast("int") for f in flags), F.lit(0))
    return joined.withColumn("risk_count", risk.cast("int")).where(F.col("risk_count") >= 2)
