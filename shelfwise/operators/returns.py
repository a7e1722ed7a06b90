"""Customer returns against sales, and their seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import in_last_days, on_or_before, round_ratio


def returns_rate(
    stock_returns: DataFrame,
    till_sales: DataFrame,
    stock: DataFrame,
    *,
    as_of: date,
    days: int = 90,
) -> DataFrame:
    """Per SKU sold in the last ``days``: returned units as a percentage of units sold."""
    sold = (
        till_sales.where(in_last_days("sale_date", as_of, days))
        .groupBy("sku_id")
        .agg(F.sum("quantity_sold").alias("units_sold"))
    )
    returned = (
        stock_returns.where(in_last_days("return_date", as_of, days))
        .groupBy("sku_id")
        .agg(F.sum("quantity_returned").alias("_returned"))
    )
    return (
        stock.select("sku_id", "category")
        .join(sold, "sku_id")
        .join(returned, "sku_id", "left")
        .select(
            "sku_id",
            "category",
            "units_sold",
            F.coalesce(F.col("_returned"), F.lit(0).cast("long")).alias("units_returned"),
        )
        .withColumn(
            "returns_rate_pct",
            round_ratio(F.col("units_returned") * 100, F.col("units_sold"), 2),
        )
    )


def returns_seasonality(stock_returns: DataFrame, *, as_of: date) -> DataFrame:
    """Mean returned units per month of the year over all history, and how far each month
    sits above the mean of all monthly totals."""
    monthly = (
        stock_returns.where(on_or_before("return_date", as_of))
        .groupBy(F.year("return_date").alias("y"), F.month("return_date").alias("m"))
        .agg(F.sum("quantity_returned").alias("total"))
    )
    per_month = monthly.groupBy("m").agg(F.sum("total").alias("s"), F.count(F.lit(1)).alias("n"))
    # Twelve rows at most: the overall totals come from a window over the whole table.
    everything = Window.partitionBy()
    s_all, n_all = F.sum("s").over(everything), F.sum("n").over(everything)
    return (
        per_month.withColumns({"_S": s_all, "_N": n_all})
        .select(
            F.col("m").cast("int").alias("month_of_year"),
            round_ratio(F.col("s"), F.col("n"), 2).alias("avg_monthly_units"),
            # 100 * (s/n - S/N) / (S/N) = 100 * (s*N - S*n) / (n*S)
            round_ratio(
                (F.col("s") * F.col("_N") - F.col("_S") * F.col("n")) * 100,
                F.col("n") * F.col("_S"),
                2,
            ).alias("pct_above_mean"),
        )
    )
