"""What to buy and when: draft orders, better reorder points, a replay of automatic reordering, and
what goes wrong between order and shelf.

Till lines and order lines are first summed per SKU and day.  A SKU then has at most one row per day of
the report's window, however busy it is, and what follows works on these few rows.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import days_before, in_last_days, pence, round_div, round_ratio
from shelfwise.operators.book_stock import known_stock
from shelfwise.operators.replenishment import till_velocity_cents
from shelfwise.operators.stockouts import stockout_episodes, stockout_frequency

CAUSES = ("supplier late", "ordered too late", "not ordered")


def _long(value: int | Column) -> Column:
    return (value if isinstance(value, Column) else F.lit(value)).cast("long")


def _stock_on(stock_snapshots: DataFrame, day: date) -> DataFrame:
    """(sku_id, on_hand) where the quantity of ``day`` is known."""
    return known_stock(stock_snapshots.where(F.col("snapshot_date") == F.lit(day))).select(
        "sku_id", F.col("units").alias("on_hand")
    )


def _units_per_day(till_sales: DataFrame, first: date, last: date) -> DataFrame:
    return (
        till_sales.where(F.col("sale_date").between(F.lit(first), F.lit(last)))
        .groupBy("sku_id", "sale_date")
        .agg(F.sum("quantity_sold").alias("units"))
    )


def purchase_order_proposals(
    stock: DataFrame,
    till_sales: DataFrame,
    stock_snapshots: DataFrame,
    purchase_orders: DataFrame,
    *,
    as_of: date,
    days: int = 90,
    cover_days: int = 30,
) -> DataFrame:
    """Order lines to place on ``as_of``: SKUs whose stock, with units on order, is at their reorder point.

    The quantity restores ``cover_days`` of sales.  Lines ordered in the last ``days`` and not delivered by
    ``as_of`` count as on order, whichever supplier has them; older ones are taken as lapsed.
    """
    open_line = F.col("delivery_date").isNull() | (F.col("delivery_date") > F.lit(as_of))
    on_order = (
        purchase_orders.where(in_last_days("order_date", as_of, days) & open_line)
        .groupBy("sku_id")
        .agg(F.sum("ordered_quantity").alias("_ordered"))
    )
    u, held = F.col("velocity_cents"), F.col("on_hand") + F.col("on_order")
    return (
        stock.join(till_velocity_cents(till_sales, as_of=as_of, days=days), "sku_id")
        .join(_stock_on(stock_snapshots, as_of), "sku_id")
        .join(on_order, "sku_id", "left")
        .withColumn("on_order", F.coalesce("_ordered", _long(0)))
        .where(held * 100 <= u * F.col("lead_time_days"))
        .withColumn("order_qty", round_div(u * cover_days - held * 100, F.lit(100)))
        .where("order_qty > 0")
        .select(
            "supplier", "sku_id", "product_name", "on_hand", "on_order", "order_qty",
            round_ratio(F.col("order_qty") * pence(F.col("unit_cost")), F.lit(100), 2).alias("order_cost_gbp"),
        )
    )


def reorder_point_uplift(
    stock: DataFrame,
    till_sales: DataFrame,
    stock_snapshots: DataFrame,
    *,
    as_of: date,
    days: int = 90,
    cover_pct: float = 95,
) -> DataFrame:
    """Higher reorder points for SKUs that ran out three times or more.

    The new point covers what the SKU sold within one lead time in ``cover_pct`` percent of all runs of so
    many consecutive days, and is never below the current one (mean daily sales times lead time).
    """
    lead = F.col("lead_time_days")
    often_out = stockout_frequency(stock_snapshots, as_of=as_of, days=days).where("reorder_uplift").select("sku_id")
    sold = _units_per_day(till_sales, days_before(as_of, days), as_of)
    first = days_before(as_of, days - 1)
    sale = F.struct(F.datediff("sale_date", F.lit(first)).alias("day"), F.col("units"))
    per_sku = (
        stock.where(lead.between(1, days)).join(often_out, "sku_id").join(sold, "sku_id", "left")
        .groupBy("sku_id", "category", "lead_time_days")
        .agg(
            F.sum("units").alias("_units"),
            F.collect_list(F.when((F.col("sale_date") >= F.lit(first)) & F.col("units").isNotNull(), sale)).alias("_sales"),
        )
    )

    def demand_from(start: Column) -> Column:
        within = F.filter("_sales", lambda s: (s["day"] >= start) & (s["day"] < start + lead))
        return F.aggregate(within, _long(0), lambda total, s: total + s["units"])

    runs = F.lit(days) - lead + 1
    covered = F.greatest(F.ceil(runs * F.lit(Decimal(str(cover_pct))) / 100).cast("int"), F.lit(1))
    current = F.coalesce(round_div(round_div(F.col("_units") * 100, F.lit(days)) * lead, F.lit(100)), _long(0))
    return (
        per_sku.withColumn("_runs", F.sort_array(F.transform(F.sequence(F.lit(0), runs - 1), demand_from)))
        .select("sku_id", "category", "lead_time_days", current.alias("current_reorder_point"),
                F.get("_runs", covered - 1).alias("lead_time_demand"))
        .withColumn("new_reorder_point", F.greatest("current_reorder_point", "lead_time_demand"))
        .withColumn("uplift_units", F.col("new_reorder_point") - F.col("current_reorder_point"))
    )


def reorder_policy_simulation(
    stock: DataFrame,
    till_sales: DataFrame,
    stock_snapshots: DataFrame,
    *,
    as_of: date,
    days: int = 90,
    cover_days: int = 30,
) -> DataFrame:
    """The last ``days`` replayed with automatic reordering, beside the stockout days there really were.

    Each SKU starts with its stock of ``days`` ago and the daily sales of the ``days`` before that.  A day
    receives what is due, sells what tills sold as far as stock lasts, and then orders up to ``cover_days``
    of sales if stock is at the reorder point and nothing is on order.  One fold over the SKU's days does
    this inside Spark.
    """
    start = days_before(as_of, days)
    sale = F.struct(F.datediff("sale_date", F.lit(start)).alias("day"), F.coalesce("units", _long(0)).alias("units"))
    sold = (
        _units_per_day(till_sales, days_before(start, days), as_of)
        .groupBy("sku_id")
        .agg(
            F.sum(F.when(F.col("sale_date") <= F.lit(start), F.col("units"))).alias("_before"),
            F.map_from_entries(F.collect_list(F.when(F.col("sale_date") > F.lit(start), sale))).alias("_sales"),
        )
    )
    out = (
        stockout_episodes(stock_snapshots, as_of=as_of, days=days - 1)
        .groupBy("sku_id")
        .agg(F.sum("days_out").alias("_out"))
    )
    u, lead = F.col("_velocity"), _long(F.col("lead_time_days"))

    def receive(state: Column, day: Column) -> Column:
        arrived = F.when(state["due"] == day, state["ordered"]).otherwise(_long(0))
        units = F.coalesce(F.try_element_at("_sales", day), _long(0))
        return F.struct((state["stock"] + arrived).alias("stock"), units.alias("units"))

    def after(state: Column, day: Column) -> Column:
        """The day's end: ``state`` with the day's sales taken out and an order placed if one is needed."""

        def close(today: Column) -> Column:
            sales = F.least(today["stock"], today["units"])
            left = today["stock"] - sales
            wanted = u * cover_days - left * 100  # in hundredths of a unit; half a unit rounds up to one
            order = (left * 100 <= u * lead) & (state["due"] <= day) & (wanted >= 50)
            return F.struct(
                left.alias("stock"),
                F.when(order, day + F.greatest(lead, _long(1))).when(state["due"] > day, state["due"]).otherwise(_long(0)).alias("due"),
                F.when(order, F.call_function("div", wanted + 50, _long(100))).otherwise(state["ordered"]).alias("ordered"),
                (state["demand"] + today["units"]).alias("demand"),
                (state["lost"] + today["units"] - sales).alias("lost"),
                (state["orders"] + order.cast("long")).alias("orders"),
                (state["out"] + (left == 0).cast("long")).alias("out"),
            )

        return F.transform(F.array(receive(state, day)), close)[0]

    nothing = [_long(0).alias(name) for name in ("due", "ordered", "demand", "lost", "orders", "out")]
    replay = F.aggregate(F.sequence(_long(1), _long(days)), F.struct(_long(F.col("on_hand")).alias("stock"), *nothing), after)
    return (
        stock.where(F.col("lead_time_days").isNotNull())
        .join(_stock_on(stock_snapshots, start), "sku_id")
        .join(sold, "sku_id", "left")
        .join(out, "sku_id", "left")
        .withColumn("_velocity", F.coalesce(round_div(F.col("_before") * 100, F.lit(days)), _long(0)))
        .withColumn("_end", replay)
        .select(
            "sku_id",
            F.col("_end.demand").alias("demand_units"),
            F.col("_end.lost").alias("lost_units"),
            F.col("_end.orders").alias("orders_placed"),
            F.col("_end.out").alias("simulated_days_out"),
            F.coalesce("_out", _long(0)).alias("actual_days_out"),
        )
    )


def stockout_causes(
    stock_snapshots: DataFrame, purchase_orders: DataFrame, stock: DataFrame, *, as_of: date, days: int = 90
) -> DataFrame:
    """Why SKUs ran out: the supplier was late, the order was placed too late, or nothing was ordered.

    A stockout's open lines were ordered in the ``days`` before it and not delivered by its first day.  The
    supplier was late if the SKU's lead time had passed for one of them.  Order lines are reduced to the
    latest delivery per SKU and order date, which is all that decides whether one was still open.
    """
    begin = F.col("start_date")
    never = F.lit(date.max)
    lines = (
        purchase_orders.where(F.col("order_date").between(F.lit(days_before(as_of, 2 * days)), F.lit(days_before(as_of, 1))))
        .groupBy("sku_id", "order_date")
        .agg(F.max(F.coalesce("delivery_date", never)).alias("_delivered"))
        .withColumnRenamed("sku_id", "_sku")
    )
    episodes = stockout_episodes(stock_snapshots, as_of=as_of, days=days).join(
        stock.where(F.col("lead_time_days").isNotNull()).select("sku_id", "lead_time_days"), "sku_id"
    )
    was_open = (
        (F.col("sku_id") == F.col("_sku")) & (F.col("_delivered") > begin)
        & F.col("order_date").between(F.date_sub(begin, days), F.date_sub(begin, 1))
    )
    first_order = F.min("order_date")
    late = F.date_add(first_order, F.first("lead_time_days")) <= begin
    cause = F.when(late, CAUSES[0]).when(first_order.isNotNull(), CAUSES[1]).otherwise(CAUSES[2])
    per_cause = (
        episodes.join(lines, was_open, "left")
        .groupBy("sku_id", "start_date")
        .agg(cause.alias("cause"), F.first("days_out").alias("days_out"))
        .groupBy("cause")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.weekday(begin) >= 5).alias("weekend"), F.sum("days_out").alias("out"))
    )
    three = stock.sparkSession.range(len(CAUSES)).select(F.element_at(F.array(*map(F.lit, CAUSES)), F.col("id").cast("int") + 1).alias("cause"))
    n = F.coalesce("n", _long(0))
    return three.join(per_cause, "cause", "left").select(
        "cause",
        n.alias("episodes"),
        round_ratio(n * 100, F.sum("n").over(Window.partitionBy()), 1).alias("share_pct"),  # three rows
        F.coalesce("weekend", _long(0)).alias("weekend_episodes"),
        F.coalesce("out", _long(0)).alias("days_out"),
    )


def receiving_error_sources(
    purchase_orders: DataFrame, variance_causes: DataFrame, *, as_of: date, days: int = 90, large_units: int = 50
) -> DataFrame:
    """Receiving errors by the weekday and size of the delivery they came from.

    All lines of one SKU and day are one delivery; it is large above ``large_units`` ordered units.  An error
    belongs to the SKU's latest delivery up to the count that found it.  Deliveries and errors are put in one
    sequence per SKU, in which each error sees the delivery before it, so that no join on ranges is needed.
    """
    deliveries = (
        purchase_orders.where(in_last_days("delivery_date", as_of, days))
        .groupBy("sku_id", F.col("delivery_date").alias("day"))
        .agg(F.sum("ordered_quantity").alias("ordered"))
    )
    is_receiving = F.lower(F.regexp_replace("cause", r"^\s+|\s+$", "")) == "receiving"
    errors = (
        variance_causes.where(in_last_days("count_date", as_of, days) & is_receiving)
        .groupBy("sku_id", F.col("count_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("errors"), F.sum(F.abs("variance_units")).alias("units"))
    )
    so_far = Window.partitionBy("sku_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    delivered = F.max(F.when(F.col("ordered").isNotNull(), F.col("day"))).over(so_far)
    per_delivery = (
        deliveries.join(errors, ["sku_id", "day"], "full")
        .withColumn("delivered", delivered)
        .where("delivered is not null")
        .groupBy("sku_id", "delivered")
        .agg(F.max("ordered").alias("ordered"), F.sum("errors").alias("errors"), F.sum("units").alias("units"))
    )
    groups = per_delivery.groupBy(
        (F.weekday("delivered") + 1).alias("weekday"), (F.col("ordered") > large_units).alias("is_large")
    ).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("errors") > 0).alias("bad"), F.sum("units").alias("units"))
    every = purchase_orders.sparkSession.range(14).select(
        (F.col("id") % 7 + 1).cast("int").alias("weekday"), (F.col("id") >= 7).alias("is_large")
    )
    n, bad = F.coalesce("n", _long(0)), F.coalesce("bad", _long(0))
    return every.join(groups, ["weekday", "is_large"], "left").select(
        "weekday", "is_large", n.alias("deliveries"), bad.alias("deliveries_with_errors"),
        round_ratio(bad * 100, n, 2).alias("error_rate_pct"), F.coalesce("units", _long(0)).alias("error_units"),
    )
