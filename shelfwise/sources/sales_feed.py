"""The daily sales feed: validating a delivered feed, and building the table from tills.

Both write Parquet partitioned by ``sale_date`` and replace every date that the input holds,
so a rerun leaves one copy of each and nothing of what a correction removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources import schemas

FEED_COLUMNS = ["sku_id", "sale_date", "units_sold", "store_id"]


NO_DATE = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder for rows without a date


def _of_dates(df: DataFrame, dates: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``df`` on ``dates`` (``left_anti``: on others); rows without a date are a day of their own."""
    on = dates.select(F.col("sale_date").alias("_date")).distinct()
    return df.join(on, F.col("sale_date").eqNullSafe(F.col("_date")), how)


def _write_by_date(df: DataFrame, path: str) -> None:
    # Range-partitioning on (date, SKU) gives each task a few dates, so the number of
    # files stays near the number of tasks plus dates, and a busy date still spans
    # several tasks.
    (
        df.repartitionByRange("sale_date", "sku_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("sale_date")
        .parquet(path)
    )


def _replace_dates(spark: SparkSession, rows: DataFrame, dates: DataFrame, path: str) -> None:
    """Make ``rows`` the whole content of ``dates`` in the table at ``path``: dates with rows are
    overwritten, and those that have none any more become empty."""
    _write_by_date(rows, path)
    stored = spark.read.schema(rows.schema).parquet(path).select("sale_date").distinct()
    emptied = _of_dates(_of_dates(stored, dates), rows, "left_anti")
    nothing = spark.createDataFrame([], rows.drop("sale_date").schema)
    for row in emptied.toLocalIterator():  # one entry per calendar date at most
        day = row.sale_date.isoformat() if row.sale_date else NO_DATE
        nothing.write.mode("overwrite").parquet(f"{path}/sale_date={day}")


def validate_sales_feed(daily_sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Feed rows with a ``reason`` column: NULL for a good row, else why it is bad
    (missing or negative units, or a sku_id that matches no stock SKU exactly)."""
    known = stock.select("sku_id").distinct().withColumn("_known", F.lit(True))
    units = F.col("units_sold")
    reason = (
        F.when(units.isNull(), "missing units_sold")
        .when(units < 0, "negative units_sold")
        .when(F.col("_known").isNull(), "unknown sku_id")
    )
    return daily_sales.join(known, "sku_id", "left").select(*FEED_COLUMNS, reason.alias("reason"))


def sales_feed_load(
    spark: SparkSession, daily_sales: DataFrame, stock: DataFrame, good_path: str, quarantine_path: str
) -> DataFrame:
    """Write good feed rows to ``good_path`` and bad ones, with their reason, to
    ``quarantine_path``, both by sale date.  Returns the good rows, repeats kept."""
    checked = validate_sales_feed(daily_sales, stock)
    good = checked.where(F.col("reason").isNull()).select(*FEED_COLUMNS)
    bad = checked.where(F.col("reason").isNotNull())
    _replace_dates(spark, good, daily_sales, good_path)
    _replace_dates(spark, bad, daily_sales, quarantine_path)
    stored = spark.read.schema(schemas.DAILY_SALES).parquet(good_path)
    return _of_dates(stored, daily_sales).select(*FEED_COLUMNS)


def daily_sales_from_tills(spark: SparkSession, till_sales: DataFrame, out_path: str) -> DataFrame:
    """Units per SKU, day and store summed from till lines (NULL when every line's quantity
    is NULL), written by sale date.  Returns the dates of the tills as written."""
    daily = till_sales.groupBy("sku_id", "sale_date", "store_id").agg(
        F.sum("quantity_sold").alias("units_sold")
    )
    _write_by_date(daily, out_path)
    stored = spark.read.schema("sku_id STRING, store_id STRING, units_sold BIGINT, sale_date DATE").parquet(out_path)
    return _of_dates(stored, till_sales).select("sku_id", "sale_date", "store_id", "units_sold")
