WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM stock_file)),
sa AS (SELECT sku_id, sum(quantity_sold) AS units, sum(quantity_sold * unit_cost) AS cogs FROM till_sales
       WHERE sale_date BETWEEN (DATE '2026-06-15' - INTERVAL 90 DAY)::DATE AND DATE '2026-06-15' GROUP BY sku_id),
sn AS (SELECT sku_id, sum(quantity_on_hand) AS sq, count(quantity_on_hand) AS cq, count(*) AS m
       FROM stock_snapshots WHERE snapshot_date <= DATE '2026-06-15' GROUP BY sku_id),
j AS (SELECT s.sku_id, s.product_name, s.category, sa.units * 1 AS units, sa.cogs * 1 AS cogs,
             CAST((sa.cogs) * 100 AS HUGEINT) * 1 AS cp, CAST((s.unit_cost) * 100 AS HUGEINT) * sn.sq AS inv, sn.cq
      FROM s JOIN sa USING (sku_id) JOIN sn USING (sku_id))

, lt AS (SELECT sku_id, arg_max(quantity_on_hand, (snapshot_date, quantity_on_hand)) AS q FROM stock_snapshots
         WHERE snapshot_date <= DATE '2026-06-15' AND quantity_on_hand IS NOT NULL GROUP BY sku_id),
t AS (SELECT j.category, CASE WHEN inv <> 0 THEN (CASE WHEN (inv) = 0 THEN NULL ELSE sign(cp * cq * 1000000) * sign(inv) * ((2 * abs(cp * cq * 1000000) + abs(inv)) // (2 * abs(inv))) END) END AS t6, lt.q * s.unit_cost AS val
      FROM j JOIN s USING (sku_id) LEFT JOIN lt USING (sku_id))
SELECT category, count(*) AS total_skus, (CASE WHEN (count(t6) * 1000000) = 0 THEN NULL ELSE sign(sum(t6)) * sign(count(t6) * 1000000) * ((2 * abs(sum(t6)) * 100 + abs(count(t6) * 1000000)) // (2 * abs(count(t6) * 1000000))) / 100.0 END) AS avg_turnover_rate,
       count_if(t6 < 1000000) AS dead_stock_sku_count, CAST(coalesce(sum(CASE WHEN t6 < 1000000 THEN val END), 0) AS DOUBLE) AS dead_stock_value_gbp
FROM t GROUP BY category
