"""Live open stockouts from stock snapshots that may arrive in any order.

Each micro-batch is reduced to the count of known quantities and their maximum and minimum per SKU and
day.  These combine in any order and on reading (see ``sinks.PartialTotals``), so the day's status depends
only on the set of rows seen, and the stream keeps no state.  The open-stockout table is a batch view over the current day statuses: a
SKU is listed when its latest day is out, with the start of that run of out days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.stockouts import runs_of_days

DAY_STATUS_SCHEMA = "sku_id STRING, snapshot_date DATE, known BIGINT, max_qty INT, min_qty INT"
MERGE = {"known": "sum", "max_qty": "max", "min_qty": "min"}


def day_status(snapshots: DataFrame) -> DataFrame:
    q = F.col("quantity_on_hand")
    return snapshots.groupBy("sku_id", "snapshot_date").agg(
        F.count(q).alias("known"), F.max(q).alias("max_qty"), F.min(q).alias("min_qty")
    )


def open_stockouts(status: DataFrame) -> DataFrame:
    """sku_id, latest_date, out_since, days_out for SKUs out of stock on their latest day."""
    out = status.where(
        (F.col("known") > 0) & (F.col("max_qty") == 0) & (F.col("min_qty") == 0)
    ).select("sku_id", "snapshot_date")
    latest = status.groupBy("sku_id").agg(F.max("snapshot_date").alias("latest_date"))
    runs = runs_of_days(out, "sku_id", "snapshot_date")
    return latest.join(
        runs,
        (latest["sku_id"] == runs["sku_id"]) & (latest["latest_date"] == runs["end_date"]),
    ).select(
        latest["sku_id"],
        "latest_date",
        F.col("start_date").alias("out_since"),
        F.col("days_out").cast("int").alias("days_out"),
    )
