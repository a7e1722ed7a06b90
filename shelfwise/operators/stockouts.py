"""Stockouts: runs of consecutive days a SKU spent at zero stock.

A SKU-day is out when the day has at least one known quantity and every known
quantity is 0.  Runs are found with gaps and islands: for out days of one SKU
in date order, ``date - row_number`` is constant along a run of consecutive
dates.  The window per SKU holds at most one row per day of the report
window, so it is bounded however busy the SKU is.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import in_last_days, pence, round_ratio


def out_days(stock_snapshots: DataFrame) -> DataFrame:
    """(sku_id, snapshot_date) pairs that are out of stock."""
    q = F.col("quantity_on_hand")
    return (
        stock_snapshots.groupBy("sku_id", "snapshot_date")
        .agg(F.count(q).alias("_known"), F.max(q).alias("_max"), F.min(q).alias("_min"))
        .where((F.col("_known") > 0) & (F.col("_max") == 0) & (F.col("_min") == 0))
        .select("sku_id", "snapshot_date")
    )


def runs_of_days(days: DataFrame, key: str, day: str) -> DataFrame:
    """Maximal runs of consecutive dates per key: key, start_date, end_date, days_out."""
    w = Window.partitionBy(key).orderBy(day)
    island = F.date_sub(F.col(day), F.row_number().over(w).cast("int"))
    return (
        days.withColumn("_island", island)
        .groupBy(key, "_island")
        .agg(F.min(day).alias("start_date"), F.max(day).alias("end_date"))
        .select(
            key,
            "start_date",
            "end_date",
            (F.datediff("end_date", "start_date") + 1).alias("days_out"),
        )
    )


def stockout_episodes(stock_snapshots: DataFrame, *, as_of: date, days: int = 90) -> DataFrame:
    """Each run of out-of-stock days per SKU in the last ``days``, clipped to the window,
    and whether it is still open on ``as_of``.

    Snapshot rows are hash-partitioned by SKU once; that partitioning serves both the
    per-day combine and the per-SKU window, so the plan has a single shuffle.  A
    snapshot table has about one row per SKU-day, so a map-side combine would save
    nothing.
    """
    window_days = out_days(
        stock_snapshots.where(in_last_days("snapshot_date", as_of, days)).repartition("sku_id")
    )
    return runs_of_days(window_days, "sku_id", "snapshot_date").withColumn(
        "is_open", F.col("end_date") == F.lit(as_of)
    )


def _per_sku(episodes: DataFrame) -> DataFrame:
    return episodes.groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("episodes"), F.sum("days_out").alias("days_out")
    )


def stockout_frequency(stock_snapshots: DataFrame, *, as_of: date, days: int = 90) -> DataFrame:
    """Per SKU with a stockout: episodes, days out, repeat (2+) and reorder-uplift (3+) flags."""
    per_sku = _per_sku(stockout_episodes(stock_snapshots, as_of=as_of, days=days))
    return per_sku.select(
        "sku_id",
        "episodes",
        "days_out",
        (F.col("episodes") >= 2).alias("repeat_stockout"),
        (F.col("episodes") >= 3).alias("reorder_uplift"),
    )


def top_stockout_skus(frequency: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` SKUs with the most episodes, then most days out, then smallest ``sku_id``."""
    return frequency.orderBy(F.desc("episodes"), F.desc("days_out"), "sku_id").limit(n)


def stockout_pattern(stock_snapshots: DataFrame, *, as_of: date, days: int = 90) -> DataFrame:
    """One row: episodes, SKUs hit, mean duration, and weekend against weekday start rates
    (starts per weekend day over starts per weekday)."""
    episodes = stockout_episodes(stock_snapshots, as_of=as_of, days=days)
    weekend = F.weekday("start_date") >= 5
    per_sku = episodes.groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("days_out").alias("d"),
        F.count_if(weekend).alias("we"),
    )
    totals = per_sku.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("episodes"),
        F.count(F.lit(1)).alias("skus_affected"),
        F.sum("d").alias("_days"),
        F.coalesce(F.sum("we"), F.lit(0)).alias("weekend_starts"),
    ).withColumn("weekday_starts", F.col("episodes") - F.col("weekend_starts"))
    return totals.select(
        "episodes",
        "skus_affected",
        round_ratio(F.col("_days"), F.col("episodes"), 2).alias("avg_duration_days"),
        "weekend_starts",
        "weekday_starts",
        round_ratio(F.col("weekend_starts") * 5, F.col("weekday_starts") * 2, 2).alias(
            "weekend_to_weekday_ratio"
        ),
    )


def stockout_lost_revenue(
    stock_snapshots: DataFrame,
    till_sales: DataFrame,
    stock: DataFrame,
    *,
    as_of: date,
    days: int = 90,
) -> DataFrame:
    """Revenue lost to stockouts per category: days out times the SKU's daily till velocity
    (rounded to 2 places) times its retail price."""
    from shelfwise.operators.replenishment import till_velocity_cents

    per_sku = _per_sku(stockout_episodes(stock_snapshots, as_of=as_of, days=days))
    velocity = till_velocity_cents(till_sales, as_of=as_of, days=days)
    # loss in 1/10000 GBP: days * velocity cents * price pence
    loss = F.col("days_out") * F.coalesce(F.col("velocity_cents"), F.lit(0)) * pence(F.col("unit_cost"))
    per_cat = (
        per_sku.join(stock.select("sku_id", "category", "unit_cost"), "sku_id")
        .join(velocity, "sku_id", "left")
        .groupBy("category")
        .agg(F.sum("episodes").alias("episodes"), F.sum(loss).alias("_loss"))
    )
    return per_cat.select(
        "category",
        "episodes",
        round_ratio(F.col("_loss"), F.lit(10000), 2).alias("lost_revenue_gbp"),
        round_ratio(F.col("_loss"), F.col("episodes") * 10000, 2).alias("per_episode_gbp"),
    )


def fast_mover_stockouts(
    stock: DataFrame,
    till_sales: DataFrame,
    stock_snapshots: DataFrame,
    *,
    as_of: date,
    days: int = 90,
) -> DataFrame:
    """Fast movers by turnover class that ran out at least once in the same window."""
    from shelfwise.operators.turnover import sku_turnover

    fast = sku_turnover(stock, till_sales, stock_snapshots, as_of=as_of, days=days).where(
        F.col("stock_classification") == "Fast Mover"
    )
    per_sku = _per_sku(stockout_episodes(stock_snapshots, as_of=as_of, days=days))
    return fast.join(per_sku, "sku_id").select(
        "sku_id", "product_name", "turnover_rate", "episodes", "days_out"
    )




def stockout_recovery_time(
    stock: DataFrame,
    stock_snapshots: DataFrame,
    till_sales: DataFrame,
    *,
    as_of: date,
    days: int = 90,
) -> DataFrame:
    """Per supplier, the days from a stockout's end until stock is above the SKU's reorder point again.

    Only stockouts that ended count.  The reorder point is daily till velocity (rounded to 2 places) times
    lead time; without sales it is 0, and SKUs without a lead time are left out.  Each snapshot day looks
    ahead for the SKU's next day above the point within one window per SKU, so that no stockout is joined
    to the days after it.
    """
    from shelfwise.operators.replenishment import till_velocity_cents

    q, day = F.col("quantity_on_hand"), F.col("snapshot_date")
    per_day = (
        stock_snapshots.where(in_last_days("snapshot_date", as_of, days))
        .groupBy("sku_id", "snapshot_date")
        .agg(F.max(q).alias("_max"), ((F.max(q) == 0) & (F.min(q) == 0)).alias("_out"))
    )
    points = (
        stock.where(F.col("lead_time_days").isNotNull())
        .join(till_velocity_cents(till_sales, as_of=as_of, days=days), "sku_id", "left")
        .select("sku_id", "supplier", (F.coalesce("velocity_cents", F.lit(0)) * F.col("lead_time_days")).alias("_point"))
    )
    by_day = Window.partitionBy("sku_id").orderBy("snapshot_date")
    later = by_day.rowsBetween(1, Window.unboundedFollowing)
    goes_on = F.lead("_out").over(by_day) & (F.lead("snapshot_date").over(by_day) == F.date_add(day, 1))
    recovered = F.min(F.when(F.col("_max") * 100 > F.col("_point"), day)).over(later)
    ended = (
        per_day.join(points, "sku_id")
        .withColumns({"_goes_on": F.coalesce(goes_on, F.lit(False)), "_recovered": recovered})
        .where(F.col("_out") & ~F.col("_goes_on") & (day < F.lit(as_of)))
        .withColumn("_days", F.datediff("_recovered", day))
    )
    return (
        ended.groupBy("supplier")
        .agg(
            F.count(F.lit(1)).alias("episodes"),
            F.count("_days").alias("recovered_episodes"),
            F.sum("_days").alias("_sum"),
            F.max("_days").alias("max_recovery_days"),
        )
        .select(
            "supplier", "episodes", "recovered_episodes",
            round_ratio(F.col("_sum"), F.col("recovered_episodes"), 2).alias("mean_recovery_days"),
            "max_recovery_days",
        )
    )
