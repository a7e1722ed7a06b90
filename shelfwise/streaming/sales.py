"""Live till sales: units per SKU per day and per store per hour.

Events are de-duplicated on ``event_id`` within the watermark, then counted in tumbling
event-time windows.  An event whose time is more than ``lateness`` behind the largest
event time of earlier micro-batches is dropped as late; every other event counts
exactly once.  Windows align to UTC because Spark windows count from the epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicated_events(events: DataFrame, lateness: str) -> DataFrame:
    return events.withWatermark("event_ts", lateness).dropDuplicatesWithinWatermark(["event_id"])


def windowed_units(
    events: DataFrame, key: str, window: str, lateness: str, slide: str | None = None
) -> DataFrame:
    """Units and distinct events per ``key`` and event-time window: tumbling, or sliding
    every ``slide`` when given (each event then counts in every window that covers it)."""
    win = F.window("event_ts", window, slide) if slide else F.window("event_ts", window)
    return (
        deduplicated_events(events, lateness)
        .groupBy(key, win)
        .agg(F.sum("units_sold").cast("long").alias("units"), F.count(F.lit(1)).alias("events"))
        .select(
            key,
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "units",
            "events",
        )
    )


def sales_velocity(
    events: DataFrame, window: str = "1 day", lateness: str = "2 days", slide: str | None = None
) -> DataFrame:
    """Units sold per SKU in daily (by default) event-time windows, optionally sliding."""
    return windowed_units(events, "sku_id", window, lateness, slide)


def store_hourly_sales(events: DataFrame, window: str = "1 hour", lateness: str = "6 hours") -> DataFrame:
    """Units and events per store in hourly (by default) event-time windows."""
    return windowed_units(events, "store_id", window, lateness).drop("window_end")
