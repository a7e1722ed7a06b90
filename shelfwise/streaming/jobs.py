"""Runners for the live jobs.

``run_*(spark, folder, checkpoint, sink, ...)`` processes the files available now and
stops; called again with the same checkpoint and sink it resumes where it stopped and
returns the updated table.

``stream_*(spark, root)`` runs a job over the table folder ``root``.  The session setting
``shelfwise.live.run`` names the run to go on with: its checkpoint and its table stand together in one folder
under the session's output folder, so that the next call reads only files that are new in ``root``.  Without a
name each call starts anew.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfwise.settings import output_root
from shelfwise.sources.tables import StoreTables
from shelfwise.streaming import counts, reorder, sales, staff, stockouts
from shelfwise.streaming.sinks import Changelog, PartialTotals, run_until_caught_up
from shelfwise.streaming.sources import read_table_stream

VELOCITY_SCHEMA = "sku_id STRING, window_start TIMESTAMP, window_end TIMESTAMP, units BIGINT, events BIGINT"
STORE_HOURLY_SCHEMA = "store_id STRING, window_start TIMESTAMP, units BIGINT, events BIGINT"
STAFF_HOURLY_SCHEMA = (
    "staff_id STRING, window_start TIMESTAMP_NTZ, tasks BIGINT, units BIGINT, errors BIGINT"
)
COUNT_VARIANCE_SCHEMA = (
    "sku_id STRING, count_date DATE, counted_quantity INT, counted_by STRING, "
    "system_quantity INT, variance INT, variance_flag STRING"
)


def run_sales_velocity(
    spark: SparkSession,
    folder: str,
    checkpoint: str,
    sink: str,
    *,
    window: str = "1 day",
    lateness: str = "2 days",
    slide: str | None = None,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    events = read_table_stream(
        spark, folder, "sale_events", file_glob=file_glob, max_files_per_trigger=max_files_per_trigger
    )
    log = Changelog(sink)
    run_until_caught_up(
        sales.sales_velocity(events, window, lateness, slide),
        checkpoint,
        output_mode="update",
        foreach_batch=log,
    )
    return log.latest(spark, VELOCITY_SCHEMA, ["sku_id", "window_start"])


def run_store_hourly_sales(
    spark: SparkSession,
    folder: str,
    checkpoint: str,
    sink: str,
    *,
    window: str = "1 hour",
    lateness: str = "6 hours",
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    events = read_table_stream(
        spark, folder, "sale_events", file_glob=file_glob, max_files_per_trigger=max_files_per_trigger
    )
    log = Changelog(sink)
    run_until_caught_up(
        sales.store_hourly_sales(events, window, lateness), checkpoint, output_mode="update", foreach_batch=log
    )
    return log.latest(spark, STORE_HOURLY_SCHEMA, ["store_id", "window_start"])


def run_count_variance(
    spark: SparkSession,
    folder: str,
    stock: DataFrame,
    checkpoint: str,
    sink: str,
    *,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    shelf = read_table_stream(
        spark, folder, "shelf_counts", file_glob=file_glob, max_files_per_trigger=max_files_per_trigger
    )
    book = counts.book_quantities(stock)
    run_until_caught_up(counts.count_variance(shelf, book), checkpoint, output_mode="append", path=sink)
    return spark.read.schema(COUNT_VARIANCE_SCHEMA).parquet(sink)


def run_open_stockouts(
    spark: SparkSession,
    folder: str,
    checkpoint: str,
    sink: str,
    *,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    snaps = read_table_stream(
        spark, folder, "stock_snapshots", file_glob=file_glob, max_files_per_trigger=max_files_per_trigger
    )
    log = PartialTotals(sink, stockouts.day_status, stockouts.MERGE)
    run_until_caught_up(snaps, checkpoint, output_mode="append", foreach_batch=log)
    status = log.latest(spark, stockouts.DAY_STATUS_SCHEMA, ["sku_id", "snapshot_date"])
    return stockouts.open_stockouts(status)


def run_staff_hourly(
    spark: SparkSession,
    folder: str,
    checkpoint: str,
    sink: str,
    *,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    activity = read_table_stream(
        spark, folder, "staff_activity", file_glob=file_glob, max_files_per_trigger=max_files_per_trigger
    )
    log = PartialTotals(sink, staff.hourly_staff_activity, staff.MERGE)
    run_until_caught_up(activity, checkpoint, output_mode="append", foreach_batch=log)
    return log.latest(spark, STAFF_HOURLY_SCHEMA, ["staff_id", "window_start"])


def run_reorder_alerts(
    spark: SparkSession,
    folder: str,
    stock: DataFrame,
    checkpoint: str,
    sink: str,
    *,
    lookback_days: int = 7,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    daily = run_sales_velocity(
        spark, folder, checkpoint, sink, max_files_per_trigger=max_files_per_trigger, file_glob=file_glob
    )
    return reorder.reorder_alerts_view(daily, stock, lookback_days=lookback_days)


def _run_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    """Checkpoint and table of the session's run of a job."""
    run = spark.conf.get("shelfwise.live.run", None) or uuid.uuid4().hex
    folder = f"{output_root(spark)}/streams/{name}/{run}"
    return f"{folder}/checkpoint", f"{folder}/table"


def stream_sales_velocity(spark: SparkSession, root: str) -> DataFrame:
    return run_sales_velocity(spark, root, *_run_paths(spark, "sales_velocity"))


def stream_store_hourly_sales(spark: SparkSession, root: str) -> DataFrame:
    return run_store_hourly_sales(spark, root, *_run_paths(spark, "store_hourly_sales"))


def stream_count_variance(spark: SparkSession, root: str) -> DataFrame:
    stock = StoreTables(spark, root).stock
    return run_count_variance(spark, root, stock, *_run_paths(spark, "count_variance"))


def stream_open_stockouts(spark: SparkSession, root: str) -> DataFrame:
    return run_open_stockouts(spark, root, *_run_paths(spark, "open_stockouts"))


def stream_staff_productivity(spark: SparkSession, root: str) -> DataFrame:
    return run_staff_hourly(spark, root, *_run_paths(spark, "staff_hourly"))


def stream_reorder_alerts(spark: SparkSession, root: str) -> DataFrame:
    stock = StoreTables(spark, root).stock
    return run_reorder_alerts(spark, root, stock, *_run_paths(spark, "reorder_alerts"))
