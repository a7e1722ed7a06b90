"""Properties that hold for any input: date shifts, subsets, repartitioning, balance."""

from datetime import timedelta

from pyspark.sql import functions as F

from shelfwise.functions import in_last_days
from shelfwise.operators import replenishment, stockouts, turnover
from shelfwise.operators.stockouts import out_days
from shelfwise.settings import DEFAULT_AS_OF
from shelfwise.sources.tables import StoreTables


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_shifting_dates_and_as_of_together_changes_no_alert(spark, sf001):
    t = StoreTables(spark, sf001)
    shift = 400
    moved = t.daily_sales.withColumn("sale_date", F.date_add("sale_date", shift))
    base = replenishment.reorder_alerts(t.stock, t.daily_sales, as_of=DEFAULT_AS_OF)
    later = replenishment.reorder_alerts(t.stock, moved, as_of=DEFAULT_AS_OF + timedelta(days=shift))
    assert rows(base) == rows(later)


def test_alerts_are_plan_rows(spark, sf001):
    t = StoreTables(spark, sf001)
    plan = replenishment.reorder_plan(t.stock, t.daily_sales, as_of=DEFAULT_AS_OF)
    alerts = replenishment.reorder_alerts(t.stock, t.daily_sales, as_of=DEFAULT_AS_OF)
    cols = ["sku_id", "days_of_supply", "reorder_status", "suggested_reorder_qty", "estimated_reorder_cost"]
    assert alerts.select(cols).subtract(plan.select(cols)).count() == 0
    assert alerts.count() == plan.where(F.col("reorder_status").isin("CRITICAL", "LOW", "NO SALES DATA")).count()


def test_episode_days_sum_to_out_sku_days(spark, sf001):
    t = StoreTables(spark, sf001)
    episodes = stockouts.stockout_episodes(t.stock_snapshots, as_of=DEFAULT_AS_OF)
    window = t.stock_snapshots.where(in_last_days("snapshot_date", DEFAULT_AS_OF, 90))
    assert episodes.agg(F.sum("days_out")).first()[0] == out_days(window).count()


def test_repartitioned_inputs_give_the_same_report(spark, sf001):
    t = StoreTables(spark, sf001)
    base = turnover.sku_turnover(t.stock, t.till_sales, t.stock_snapshots, as_of=DEFAULT_AS_OF)
    spread = turnover.sku_turnover(
        t.stock.repartition(3), t.till_sales.repartition(17), t.stock_snapshots.repartition(5), as_of=DEFAULT_AS_OF
    )
    assert rows(base) == rows(spread)


def test_pareto_quintiles_cover_all_revenue(spark, sf001):
    t = StoreTables(spark, sf001)
    out = turnover.revenue_pareto(t.stock, t.till_sales, as_of=DEFAULT_AS_OF).collect()
    assert [r.quintile for r in out] == [1, 2, 3, 4, 5]
    assert sum(r.skus for r in out) == t.stock.count()
    assert out[-1].cumulative_share_pct == 100.0
    assert [r.revenue_gbp for r in out] == sorted((r.revenue_gbp for r in out), reverse=True)


def test_results_do_not_depend_on_time_zone_or_ansi_mode(spark, sf001):
    from shelfwise.plans import jobs

    names = ["staff_productivity", "daily_store_accuracy", "reorder_plan", "stockout_pattern", "sku_turnover"]

    def snapshot():
        out = {}
        for name in names:
            df = getattr(jobs, name)(spark, sf001)
            cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
            out[name] = rows(df.select(cols))
        return out

    before = snapshot()
    tz, ansi = spark.conf.get("spark.sql.session.timeZone"), spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        spark.conf.set("spark.sql.ansi.enabled", "false")
        assert snapshot() == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", tz)
        spark.conf.set("spark.sql.ansi.enabled", ansi)
