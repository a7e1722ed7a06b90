"""Ranks and tiles within groups that may be very large.

A window ``partitionBy(group).orderBy(...)`` puts a whole group in one task,
and a group here can be a category holding a sixth of all SKUs, or all SKUs
at once.  Instead the rows are range-partitioned on (group, order) so a big
group spans many partitions, sorted within each partition and tagged with
``monotonically_increasing_id`` (partition id in the high bits, position in
the low bits).  A small per-(partition, group) count table gives each
partition's offset inside its group; rank = offset + position.

The tagged rows are checkpointed before they are used twice, so the range
boundaries and ids cannot change between the count and the final join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.settings import checkpoint_root


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = left["_pid"] == right["_pid"]
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    *,
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``_rank`` (0-based position in the group's order) and ``_size`` (group rows).

    ``order_cols`` must make the order total (end with a unique key) for a
    deterministic result.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.asc_nulls_first(c) for c in group_cols] + list(order_cols)
    tagged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_pid", F.shiftright("_rid", 33))
    )
    stats = tagged.groupBy("_pid", *group_cols).agg(
        F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    group_window = Window.partitionBy(*group_cols)
    stats = stats.select(
        "_pid",
        *group_cols,
        "_first",
        F.coalesce(
            F.sum("_n").over(
                group_window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_before"),
        F.sum("_n").over(group_window).alias("_size"),
    )
    s = stats.alias("s")
    t = tagged.alias("t")
    joined = t.join(s, _null_safe_on(t, s, ["_pid", *group_cols]) if group_cols else t["_pid"] == s["_pid"])
    return joined.select(
        *[t[c] for c in df.columns],
        (s["_before"] + t["_rid"] - s["_first"]).alias("_rank"),
        s["_size"].alias("_size"),
    )


def ntile_of(rank0: Column, size: Column, buckets: int) -> Column:
    """``NTILE(buckets)`` from a 0-based rank and the group size: groups differ by at most
    one row and the larger ones come first."""
    q = F.floor(size / buckets)
    rem = size - q * buckets
    big = rem * (q + 1)
    return F.when(rank0 < big, F.floor(rank0 / (q + 1)) + 1).otherwise(
        rem + F.floor((rank0 - big) / q) + 1
    )


def ntile_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    buckets: int,
    out: str = "tile",
) -> DataFrame:
    ranked = rank_within(df, group_cols, order_cols)
    return ranked.withColumn(out, ntile_of(F.col("_rank"), F.col("_size"), buckets).cast("int")).drop(
        "_rank", "_size"
    )
