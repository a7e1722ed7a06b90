"""Store staff productivity from the task log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import round_ratio


def staff_productivity(staff_activity: DataFrame) -> DataFrame:
    """Per staff member over the whole log: tasks, units, active clock hours, units per
    active hour and error rate.  Hours are read from the local timestamp as recorded."""
    per_hour = staff_activity.groupBy(
        "staff_id", F.to_date("event_ts").alias("_day"), F.hour("event_ts").alias("_hour")
    ).agg(
        F.count(F.lit(1)).alias("tasks"),
        F.sum("units").alias("units"),
        F.count_if("is_error").alias("errors"),
    )
    per_staff = per_hour.groupBy("staff_id").agg(
        F.sum("tasks").alias("tasks"),
        F.coalesce(F.sum("units"), F.lit(0).cast("long")).alias("units"),
        F.count(F.lit(1)).alias("active_hours"),
        F.sum("errors").alias("_errors"),
    )
    return per_staff.select(
        "staff_id",
        "tasks",
        "units",
        "active_hours",
        round_ratio(F.col("units"), F.col("active_hours"), 2).alias("units_per_hour"),
        round_ratio(F.col("_errors") * 100, F.col("tasks"), 2).alias("error_rate_pct"),
    )
