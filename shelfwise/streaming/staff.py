"""Live hourly staff activity from the task log.

Hours are tumbling windows on the local timestamp as recorded (``TIMESTAMP_NTZ``), so
no time zone applies.  No row may be dropped as late, so there is no watermark; the hours of each
micro-batch are put together on reading (see ``sinks.PartialTotals``), which leaves the stream without state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


MERGE = {"tasks": "sum", "units": "sum", "errors": "sum"}


def hourly_staff_activity(activity: DataFrame) -> DataFrame:
    return (
        activity.groupBy("staff_id", F.window("event_ts", "1 hour"))
        .agg(
            F.count(F.lit(1)).alias("tasks"),
            F.sum("units").cast("long").alias("units"),
            F.count_if("is_error").alias("errors"),
        )
        .select("staff_id", F.col("window.start").alias("window_start"), "tasks", "units", "errors")
    )
