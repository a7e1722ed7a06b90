"""Streams: each event counts once, late events may only drop within the stated rule,
restarts neither lose nor repeat rows, and final tables equal their batch counterparts."""

import os
from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfwise.operators.stockouts import out_days, runs_of_days
from shelfwise.streaming import jobs as live, sinks, staff
from shelfwise.streaming.jobs import (
    run_count_variance,
    run_open_stockouts,
    run_sales_velocity,
    run_staff_hourly,
    run_store_hourly_sales,
)
from tests.helpers import frame, stock_rows

UTC = timezone.utc
T0 = datetime(2026, 6, 10, 9, 0, tzinfo=UTC)

EVENT_SCHEMA = pa.schema(
    [("event_id", pa.int64()), ("sku_id", pa.string()), ("store_id", pa.string()),
     ("event_ts", pa.timestamp("us", tz="UTC")), ("units_sold", pa.int32()),
     ("received_ts", pa.timestamp("us", tz="UTC"))]
)


def write_batch(folder, name, rows, schema):
    table = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)
    pq.write_table(table, f"{folder}/{name}")


def ev(event_id, sku, hours, units, store="ST001"):
    ts = T0 + timedelta(hours=hours)
    return (event_id, sku, store, ts, units, ts + timedelta(minutes=5))


def test_velocity_counts_each_event_once_and_resumes(spark, scratch_dir):
    src, ckpt, sink = f"{scratch_dir}/src", f"{scratch_dir}/ckpt", f"{scratch_dir}/sink"
    import os

    os.makedirs(src)
    batches = [
        [ev(1, "A", 0, 2), ev(2, "A", 1, 3), ev(3, "B", 2, 1)],
        [ev(2, "A", 1, 3), ev(4, "A", 80, 5)],  # a resent event, and time moves on 80 hours
        [ev(5, "A", 3, 7), ev(6, "B", 79, 1)],  # event 5 is 77 hours behind: late beyond 2 days
    ]
    for i, rows in enumerate(batches):
        write_batch(src, f"sale_events-{i}.parquet", rows, EVENT_SCHEMA)
    got = run_sales_velocity(
        spark, src, ckpt, sink, file_glob="sale_events-*.parquet", max_files_per_trigger=1
    )
    units = {(r.sku_id, r.window_start.date()): (r.units, r.events) for r in got.collect()}
    assert units[("A", date(2026, 6, 10))] in {(5, 2), (12, 3)}  # event 5 may be dropped
    assert units[("A", date(2026, 6, 13))] == (5, 1)
    assert units[("B", date(2026, 6, 10))] == (1, 1)
    assert units[("B", date(2026, 6, 13))] == (1, 1)

    # A restart picks up only the new file; nothing is counted twice.
    write_batch(src, "sale_events-3.parquet", [ev(7, "B", 81, 4), ev(4, "A", 80, 5)], EVENT_SCHEMA)
    again = run_sales_velocity(
        spark, src, ckpt, sink, file_glob="sale_events-*.parquet", max_files_per_trigger=1
    )
    units = {(r.sku_id, r.window_start.date()): (r.units, r.events) for r in again.collect()}
    assert units[("B", date(2026, 6, 13))] == (5, 2)
    assert units[("A", date(2026, 6, 13))] == (5, 1)


def test_velocity_and_store_hours_equal_batch_on_table_data(spark, sf001, scratch_dir):
    got = run_sales_velocity(spark, sf001, f"{scratch_dir}/c1", f"{scratch_dir}/s1")
    events = spark.read.parquet(f"{sf001}/sale_events.parquet").dropDuplicates(["event_id"])
    exact = events.groupBy("sku_id", F.window("event_ts", "1 day")).agg(
        F.sum("units_sold").alias("units"), F.count(F.lit(1)).alias("events")
    ).select("sku_id", F.col("window.start").alias("ws"), "units", "events")
    assert sorted(map(tuple, got.select("sku_id", "window_start", "units", "events").collect())) == sorted(
        map(tuple, exact.collect())
    )
    hours = run_store_hourly_sales(spark, sf001, f"{scratch_dir}/c2", f"{scratch_dir}/s2")
    exact_h = events.groupBy("store_id", F.window("event_ts", "1 hour")).agg(
        F.sum("units_sold"), F.count(F.lit(1))
    )
    assert hours.count() == exact_h.count()
    assert hours.agg(F.sum("units")).first()[0] == events.agg(F.sum("units_sold")).first()[0]


SHELF_SCHEMA = pa.schema(
    [("sku_id", pa.string()), ("count_date", pa.date32()), ("counted_quantity", pa.int32()),
     ("counted_by", pa.string())]
)


def test_count_variance_appends_each_count_once_across_restarts(spark, scratch_dir):
    import os

    src = f"{scratch_dir}/src"
    os.makedirs(src)
    stock = frame(spark, "stock_file", stock_rows([("A", 10, 1.0), ("B", 4, 1.0), ("B", 4, 1.0)]))
    write_batch(src, "shelf_counts-0.parquet", [("A", date(2026, 6, 1), 7, "x"), ("Q", date(2026, 6, 1), 1, "x")], SHELF_SCHEMA)
    args = (spark, src, stock, f"{scratch_dir}/ckpt", f"{scratch_dir}/sink")
    first = run_count_variance(*args, file_glob="shelf_counts-*.parquet")
    assert [tuple(r) for r in first.collect()] == [
        ("A", date(2026, 6, 1), 7, "x", 10, 3, "Moderate Variance")
    ]
    write_batch(src, "shelf_counts-1.parquet", [("B", date(2026, 6, 2), None, None), ("A", date(2026, 6, 1), 7, "x")], SHELF_SCHEMA)
    second = run_count_variance(*args, file_glob="shelf_counts-*.parquet")
    rows = sorted(tuple(r) for r in second.collect())
    assert rows == [
        ("A", date(2026, 6, 1), 7, "x", 10, 3, "Moderate Variance"),
        ("A", date(2026, 6, 1), 7, "x", 10, 3, "Moderate Variance"),
        ("B", date(2026, 6, 2), None, None, 4, None, "Critical Discrepancy"),
    ]


SNAP_SCHEMA = pa.schema([("sku_id", pa.string()), ("snapshot_date", pa.date32()), ("quantity_on_hand", pa.int32())])


def test_open_stockouts_depend_only_on_the_set_of_rows(spark, scratch_dir):
    import os

    src = f"{scratch_dir}/src"
    os.makedirs(src)
    def d(n):
        return date(2026, 6, 1) + timedelta(days=n)

    rows = [("A", d(0), 0), ("A", d(1), 5), ("A", d(2), 0), ("A", d(3), 0), ("A", d(4), 0),
            ("B", d(0), 0), ("B", d(1), 0), ("B", d(2), None), ("B", d(3), 0),
            ("C", d(0), 0), ("C", d(1), 3)]
    # Arrival order scrambled over three files; the day that breaks A's run arrives last.
    order = [rows[4], rows[2], rows[9], rows[6], rows[8]], [rows[0], rows[5], rows[7], rows[10]], [rows[3], rows[1]]
    for i, part in enumerate(order):
        write_batch(src, f"stock_snapshots-{i}.parquet", part, SNAP_SCHEMA)
    got = run_open_stockouts(
        spark, src, f"{scratch_dir}/ckpt", f"{scratch_dir}/sink",
        file_glob="stock_snapshots-*.parquet", max_files_per_trigger=1,
    )
    assert sorted(tuple(r) for r in got.collect()) == [("A", d(4), d(2), 3), ("B", d(3), d(3), 1)]


def test_open_stockouts_on_table_data_equal_batch(spark, sf001, scratch_dir):
    got = run_open_stockouts(spark, sf001, f"{scratch_dir}/c", f"{scratch_dir}/s")
    snaps = spark.read.parquet(f"{sf001}/stock_snapshots.parquet")
    runs = runs_of_days(out_days(snaps), "sku_id", "snapshot_date")
    latest = snaps.groupBy("sku_id").agg(F.max("snapshot_date").alias("end_date"))
    expected = runs.join(latest, ["sku_id", "end_date"]).select("sku_id", "end_date", "start_date", "days_out")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_staff_hours_equal_batch(spark, sf001, scratch_dir):
    got = run_staff_hourly(spark, sf001, f"{scratch_dir}/c", f"{scratch_dir}/s")
    staff = spark.read.parquet(f"{sf001}/staff_activity.parquet")
    expected = staff.groupBy("staff_id", F.window("event_ts", "1 hour")).agg(
        F.count(F.lit(1)), F.sum("units").cast("long"), F.count_if("is_error")
    ).select("staff_id", "window.start", "count(1)", "CAST(sum(units) AS BIGINT)", "count_if(is_error)")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    assert str(got.schema["window_start"].dataType) == "TimestampNTZType()"




def test_live_reorder_alerts_equal_a_brute_force_count(spark, sf001, scratch_dir):
    from collections import defaultdict
    from decimal import ROUND_HALF_UP, Decimal

    from shelfwise.sources.tables import StoreTables
    from shelfwise.streaming.jobs import run_reorder_alerts

    stock = StoreTables(spark, sf001).stock
    got = {
        r.sku_id: (r.units_recent, r.daily_velocity, r.reorder_point, r.alert)
        for r in run_reorder_alerts(spark, sf001, stock, f"{scratch_dir}/c", f"{scratch_dir}/s").collect()
    }
    events = {}
    for r in spark.read.parquet(f"{sf001}/sale_events.parquet").collect():
        events.setdefault(r.event_id, r)
    def day(ts):
        return ts.astimezone(UTC).date()

    newest = max(day(e.event_ts) for e in events.values()) + timedelta(days=1)
    since = newest - timedelta(days=7)
    units = defaultdict(int)
    for e in events.values():
        if day(e.event_ts) >= since:
            units[e.sku_id] += e.units_sold
    expected = {}
    for s in stock.collect():
        if s.sku_id not in units:
            continue
        vel = int((Decimal(units[s.sku_id] * 100) / 7).quantize(Decimal(1), ROUND_HALF_UP))
        if s.system_quantity is None or s.lead_time_days is None:
            continue
        point100 = vel * s.lead_time_days
        if s.system_quantity * 100 <= point100:
            alert = "REORDER NOW"
        elif s.system_quantity * 100 <= Decimal("1.5") * point100:
            alert = "Reorder Soon"
        else:
            continue
        point = int((Decimal(point100) / 100).quantize(Decimal(1), ROUND_HALF_UP))
        expected[s.sku_id] = (units[s.sku_id], vel / 100, point, alert)
    assert got == expected


def test_sliding_velocity_windows_equal_batch(spark, sf001, scratch_dir):
    got = run_sales_velocity(
        spark, sf001, f"{scratch_dir}/c", f"{scratch_dir}/s", window="2 days", slide="1 day"
    )
    events = spark.read.parquet(f"{sf001}/sale_events.parquet").dropDuplicates(["event_id"])
    exact = events.groupBy("sku_id", F.window("event_ts", "2 days", "1 day")).agg(
        F.sum("units_sold").alias("units"), F.count(F.lit(1)).alias("events")
    ).select("sku_id", F.col("window.start"), "units", "events")
    assert sorted(map(tuple, got.select("sku_id", "window_start", "units", "events").collect())) == sorted(
        map(tuple, exact.collect())
    )


def test_changelog_compaction_keeps_the_latest_rows_and_prunes_old_batches(spark, scratch_dir):
    from shelfwise.streaming.sinks import Changelog

    schema = "k STRING, v BIGINT"
    log = Changelog(f"{scratch_dir}/log")
    for batch_id, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("c", 5)]]):
        log(spark.createDataFrame(rows, schema), batch_id)
    assert log.compact(spark, schema, ["k"]) == 2
    log(spark.createDataFrame([("b", 7)], schema), 3)
    assert sorted(map(tuple, log.latest(spark, schema, ["k"]).collect())) == [("a", 2), ("b", 7), ("c", 5)]
    plan = log.latest(spark, schema, ["k"])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(batch" in plan and "(batch#" in plan
    # A second compaction starts from the first snapshot.
    assert log.compact(spark, schema, ["k"]) == 3
    assert sorted(map(tuple, log.latest(spark, schema, ["k"]).collect())) == [("a", 2), ("b", 7), ("c", 5)]


@pytest.mark.parametrize("job, table, key", [
    (live.stream_staff_productivity, "staff_activity", "staff_id"),
    (live.stream_open_stockouts, "stock_snapshots", "sku_id"),
    (live.stream_sales_velocity, "sale_events", "sku_id"),
    (live.stream_store_hourly_sales, "sale_events", "store_id"),
    (live.stream_count_variance, "shelf_counts", "sku_id"),
])
def test_named_run_reads_only_new_files(spark, sf001, scratch_dir, job, table, key):
    """The table's rows land in two files; the second call goes on where the first one stopped."""
    source = spark.read.parquet(f"{sf001}/{table}.parquet")
    first = F.crc32(key) % 2 == 0
    spark.read.parquet(f"{sf001}/stock_file.parquet").write.parquet(f"{scratch_dir}/stock_file.parquet")
    landing, read = f"{scratch_dir}/{table}.parquet", []
    spark.conf.set("shelfwise.live.run", scratch_dir.rsplit("/", 1)[1])
    started = sinks.run_until_caught_up
    try:
        with pytest.MonkeyPatch.context() as patched:
            patched.setattr(live, "run_until_caught_up", lambda *a, **k: read.append(started(*a, **k)))
            for part in (first, ~first):
                source.where(part).coalesce(1).write.mode("append").parquet(landing)
                got = job(spark, scratch_dir)
    finally:
        spark.conf.unset("shelfwise.live.run")
    rows = [sum(p.numInputRows for p in query.recentProgress) for query in read]
    assert rows == [source.where(first).count(), source.where(~first).count()]
    if table == "sale_events":  # by then the second file's events are late, so that fewer count
        assert 0 < got.count() <= job(spark, sf001).count()
    else:
        assert sorted(map(repr, got.collect())) == sorted(map(repr, job(spark, sf001).collect()))


@pytest.mark.parametrize("run, table", [(live.run_staff_hourly, "staff_activity"), (live.run_open_stockouts, "stock_snapshots")])
def test_totals_without_a_watermark_keep_no_state(spark, sf001, scratch_dir, run, table):
    run(spark, sf001, f"{scratch_dir}/checkpoint", f"{scratch_dir}/sink")
    assert not os.path.exists(f"{scratch_dir}/checkpoint/state")
    log = sinks.PartialTotals(f"{scratch_dir}/sink", staff.hourly_staff_activity, staff.MERGE)
    if table == "staff_activity":
        before = log.latest(spark, live.STAFF_HOURLY_SCHEMA, ["staff_id", "window_start"]).collect()
        assert log.compact(spark, live.STAFF_HOURLY_SCHEMA, ["staff_id", "window_start"]) == 0
        assert sorted(before) == sorted(log.latest(spark, live.STAFF_HOURLY_SCHEMA, ["staff_id", "window_start"]).collect())
