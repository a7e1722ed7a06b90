"""Approximate reports stay within their stated error against exact answers."""

import math

from pyspark.sql import functions as F

from shelfwise.operators.sales import approx_distinct_skus_sold, approx_velocity_quantiles
from shelfwise.sources.tables import StoreTables
from shelfwise.settings import DEFAULT_AS_OF
from shelfwise.functions import in_last_days, week_start


def test_velocity_quantiles_rank_error(spark, sf001):
    t = StoreTables(spark, sf001)
    got = {r.category: r for r in approx_velocity_quantiles(t.stock, t.till_sales, as_of=DEFAULT_AS_OF).collect()}
    units = (
        t.till_sales.where(in_last_days("sale_date", DEFAULT_AS_OF, 90))
        .groupBy("sku_id")
        .agg(F.sum("quantity_sold").alias("u"))
    )
    per_cat = {}
    for r in t.stock.join(units, "sku_id").select("category", (F.col("u") / 90.0).alias("v")).collect():
        per_cat.setdefault(r.category, []).append(r.v)
    assert set(got) == set(per_cat)
    for cat, values in per_cat.items():
        values.sort()
        n = len(values)
        assert got[cat].skus == n
        for p, value in ((0.5, got[cat].p50), (0.9, got[cat].p90), (0.99, got[cat].p99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= math.ceil(0.01 * n)


def test_distinct_skus_within_five_percent(spark, sf001):
    t = StoreTables(spark, sf001)
    got = {(r.store_id, r.week_start): r.distinct_skus for r in approx_distinct_skus_sold(t.till_sales, as_of=DEFAULT_AS_OF).collect()}
    exact = {
        (r.store_id, r.week_start): r.n
        for r in t.till_sales.where(F.col("sale_date") <= F.lit(DEFAULT_AS_OF))
        .groupBy("store_id", week_start("sale_date").alias("week_start"))
        .agg(F.count_distinct("sku_id").alias("n"))
        .collect()
    }
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
