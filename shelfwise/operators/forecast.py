"""Demand forecast: expected daily unit sales per SKU, and its error on days already past.

Each SKU has a level, its mean daily sales of the last 13 weeks, and a weekly pattern.  A slow SKU
sells too little to show a pattern of its own, so its pattern leans on the whole store's: the SKU's own
sales count as they are, beside ``POOLED_UNITS`` units that follow the store's week.

A rare bulk sale says nothing about a SKU's next weeks, so its two busiest days count as no busier
than the third.  Bulk sales do go on, only with other SKUs; the units left out are therefore spread
over all SKUs in proportion, which keeps the store's total.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import days_before, in_last_days, on_or_before, round_ratio

POOLED_UNITS = 2000
WEEK = [f"_d{k}" for k in range(7)]  # Monday to Sunday


def _daily_units(stock: DataFrame, till_sales: DataFrame, as_of: date, days: int) -> DataFrame:
    """Units per stocked SKU and day of the last ``days``; a SKU that only sold before them has one
    row without a day.  One scan serves both the sales and the question who ever sold."""
    day = F.when(in_last_days("sale_date", as_of, days), F.col("sale_date"))
    return (
        till_sales.where(on_or_before("sale_date", as_of))
        .groupBy("sku_id", day.alias("day"))
        .agg(F.greatest(F.lit(0), F.sum("quantity_sold")).alias("units"))
        .join(stock.select("sku_id"), "sku_id")
    )


def demand_forecast(
    stock: DataFrame, till_sales: DataFrame, *, as_of: date, horizon: int = 14, days: int = 90
) -> DataFrame:
    """Expected units of each SKU that ever sold, per day from ``as_of`` + 1 to ``as_of`` + ``horizon``.

    Learnt from the ``days`` + 1 dates up to ``as_of``; a SKU without sales in them is expected to sell
    nothing.  A window of whole weeks keeps every weekday equally long.
    """
    daily = _daily_units(stock, till_sales, as_of, days)
    known = F.when(F.col("day").isNotNull(), F.col("units"))
    # At most one row per day of the window stands in a SKU's partition.
    busiest = F.row_number().over(Window.partitionBy("sku_id").orderBy(F.desc_nulls_last(known), "day"))
    third = F.max(F.when(F.col("_busiest") == 3, known)).over(Window.partitionBy("sku_id"))
    usual = F.least(known, F.greatest(F.coalesce(F.col("_third"), F.lit(0)), F.lit(1)))
    weekday = F.weekday("day")
    per_sku = (
        daily.withColumn("_busiest", busiest)
        .withColumn("_third", third)
        .groupBy("sku_id")
        .agg(
            F.coalesce(F.sum(known), F.lit(0)).alias("_all"),
            *[F.coalesce(F.sum(F.when(weekday == k, usual)), F.lit(0)).alias(c) for k, c in enumerate(WEEK)],
        )
        .withColumn("_usual", sum((F.col(c) for c in WEEK[1:]), F.col(WEEK[0])))
    )
    store = per_sku.agg(F.struct(*[F.sum(c).cast("double").alias(c) for c in ("_all", "_usual", *WEEK)])).scalar()
    # One column, so that the total is worked out once and not at each place that uses it.
    per_sku = per_sku.withColumn("_store", store)
    n_days = [sum((as_of - timedelta(n)).weekday() == k for n in range(days + 1)) for k in range(7)]
    own, total = F.col("_usual"), F.col("_store._usual")

    def expected(k: int):
        """Units on a weekday: the SKU's share of its sales on it and the store's, pooled."""
        share = (F.col(WEEK[k]) + POOLED_UNITS * F.col(f"_store.{WEEK[k]}") / total) / (own + POOLED_UNITS)
        return F.when(own > 0, share * own * F.col("_store._all") / total / max(n_days[k], 1)).otherwise(F.lit(0.0))

    ahead = [as_of + timedelta(n + 1) for n in range(horizon)]
    forecast = F.array(*[
        F.struct(F.lit(d).alias("forecast_date"), F.col("_week")[d.weekday()].alias("forecast_units")) for d in ahead
    ])
    week = per_sku.select("sku_id", F.array(*[expected(k) for k in range(7)]).alias("_week"))
    return week.select("sku_id", F.inline(forecast))


def static_forecast(
    stock: DataFrame, till_sales: DataFrame, *, as_of: date, horizon: int = 14, days: int = 90
) -> DataFrame:
    """The forecast that ordering by a static average makes: mean daily units, the same for every day."""
    per_sku = (
        _daily_units(stock, till_sales, as_of, days)
        .groupBy("sku_id")
        .agg((F.coalesce(F.sum(F.when(F.col("day").isNotNull(), F.col("units"))), F.lit(0)) / (days + 1)).alias("forecast_units"))
    )
    ahead = F.array(*[F.lit(as_of + timedelta(n + 1)) for n in range(horizon)])
    return per_sku.select("sku_id", F.explode(ahead).alias("forecast_date"), "forecast_units")


def demand_forecast_error(
    stock: DataFrame, till_sales: DataFrame, *, as_of: date, horizon: int = 14, days: int = 90
) -> DataFrame:
    """How far the forecast made ``horizon`` days before ``as_of`` was from the sales since, beside the
    static average's.

    One row per model: actual_units and forecast_units over all SKUs and days, absolute_error (sum of
    the daily errors of each SKU), error_pct (of the actual units) and bias_pct.
    """
    then = days_before(as_of, horizon)
    actual = (
        till_sales.where(in_last_days("sale_date", as_of, horizon - 1))
        .groupBy("sku_id", F.col("sale_date").alias("forecast_date"))
        .agg(F.sum("quantity_sold").alias("_sold"))
    )
    made = {"seasonal": demand_forecast, "static average": static_forecast}
    rows = None
    for model, forecast in made.items():
        one = forecast(stock, till_sales, as_of=then, horizon=horizon, days=days).withColumn("model", F.lit(model))
        rows = one if rows is None else rows.unionByName(one)
    sold = F.coalesce(F.col("_sold"), F.lit(0))
    # Errors are summed as whole millionths of a unit, so that the sums don't hang on the order of rows.
    millionths = F.round(F.col("forecast_units") * 1_000_000).cast("long")
    return (
        rows.join(actual, ["sku_id", "forecast_date"], "left")
        .groupBy("model")
        .agg(
            F.sum(sold).alias("actual_units"),
            F.sum(millionths).alias("_forecast"),
            F.sum(F.abs(millionths - sold * 1_000_000)).alias("_error"),
        )
        .select(
            "model",
            "actual_units",
            round_ratio(F.col("_forecast"), F.lit(1_000_000), 2).alias("forecast_units"),
            round_ratio(F.col("_error"), F.lit(1_000_000), 2).alias("absolute_error"),
            round_ratio(F.col("_error"), F.col("actual_units") * 10_000, 2).alias("error_pct"),
            round_ratio(F.col("_forecast") - F.col("actual_units") * 1_000_000, F.col("actual_units") * 10_000, 2).alias("bias_pct"),
        )
    )
