SELECT 'sku_turnover' AS report, (SELECT count(*) FROM (WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM stock_file)),
sa AS (SELECT sku_id, sum(quantity_sold) AS units, sum(quantity_sold * unit_cost) AS cogs FROM till_sales
       WHERE sale_date BETWEEN (DATE '2026-06-15' - INTERVAL 90 DAY)::DATE AND DATE '2026-06-15' GROUP BY sku_id),
sn AS (SELECT sku_id, sum(quantity_on_hand) AS sq, count(quantity_on_hand) AS cq, count(*) AS m
       FROM stock_snapshots WHERE snapshot_date BETWEEN (DATE '2026-06-15' - INTERVAL 90 DAY)::DATE AND DATE '2026-06-15' GROUP BY sku_id),
j AS (SELECT s.sku_id, s.product_name, s.category, sa.units * 1 AS units, sa.cogs * 1 AS cogs,
             CAST((sa.cogs) * 100 AS HUGEINT) * 1 AS cp, CAST((s.unit_cost) * 100 AS HUGEINT) * sn.sq AS inv, sn.cq
      FROM s JOIN sa USING (sku_id) JOIN sn USING (sku_id))

, t AS (SELECT *, CASE WHEN inv <> 0 THEN (CASE WHEN (inv) = 0 THEN NULL ELSE sign(cp * cq * 100) * sign(inv) * ((2 * abs(cp * cq * 100) + abs(inv)) // (2 * abs(inv))) END) END AS tc FROM j)
SELECT sku_id, product_name, category, units AS total_units_sold, (CASE WHEN (cq * 100) = 0 THEN NULL ELSE sign(inv) * sign(cq * 100) * ((2 * abs(inv) * 100 + abs(cq * 100)) // (2 * abs(cq * 100))) / 100.0 END) AS avg_inventory_value_gbp,
       tc / 100.0 AS turnover_rate, CASE WHEN inv <> 0 THEN (CASE WHEN (cq * cp) = 0 THEN NULL ELSE sign(inv * 365) * sign(cq * cp) * ((2 * abs(inv * 365) + abs(cq * cp)) // (2 * abs(cq * cp))) END) END AS days_sales_inventory,
       CASE WHEN tc >= 1200 THEN 'Fast Mover' WHEN tc >= 400 THEN 'Normal' WHEN tc >= 100 THEN 'Slow Mover'
            WHEN tc > 0 THEN 'Dead Stock' ELSE 'No Movement' END AS stock_classification
FROM t) AS x) AS row_count
UNION ALL
SELECT 'category_turnover' AS report, (SELECT count(*) FROM (WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM stock_file)),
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
FROM t GROUP BY category) AS x) AS row_count
UNION ALL
SELECT 'dead_stock' AS report, (SELECT count(*) FROM (WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM stock_file)),
ls AS (SELECT sku_id, max(sale_date) AS last_sale FROM till_sales WHERE sale_date <= DATE '2026-06-15' GROUP BY sku_id),
sn AS (SELECT sku_id, quantity_on_hand FROM stock_snapshots WHERE snapshot_date = DATE '2026-06-15' AND quantity_on_hand > 0)
SELECT s.sku_id, product_name, category, date_added, (DATE '2026-06-15' - date_added)::INT AS days_in_store, quantity_on_hand,
       CAST(quantity_on_hand * unit_cost AS DOUBLE) AS stock_value_gbp, coalesce(last_sale, date_added) AS last_sale_date,
       (DATE '2026-06-15' - coalesce(last_sale, date_added))::INT AS days_since_last_sale
FROM s JOIN sn USING (sku_id) LEFT JOIN ls USING (sku_id)
WHERE last_sale IS NULL OR last_sale < (DATE '2026-06-15' - INTERVAL 90 DAY)::DATE) AS x) AS row_count
UNION ALL
SELECT 'reorder_points' AS report, (SELECT count(*) FROM (WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM stock_file)),
v AS (SELECT sku_id, (CASE WHEN (90) = 0 THEN NULL ELSE sign(sum(quantity_sold) * 100) * sign(90) * ((2 * abs(sum(quantity_sold) * 100) + abs(90)) // (2 * abs(90))) END) AS u FROM till_sales
      WHERE sale_date BETWEEN (DATE '2026-06-15' - INTERVAL 90 DAY)::DATE AND DATE '2026-06-15' GROUP BY sku_id),
sn AS (SELECT sku_id, quantity_on_hand AS cs FROM stock_snapshots WHERE snapshot_date = DATE '2026-06-15')
SELECT sku_id, product_name, category, cs AS current_stock, u / 100.0 AS avg_daily_sales, lead_time_days,
       (CASE WHEN (100) = 0 THEN NULL ELSE sign(u * lead_time_days) * sign(100) * ((2 * abs(u * lead_time_days) + abs(100)) // (2 * abs(100))) END) AS reorder_point,
       CASE WHEN u <> 0 THEN (CASE WHEN (u) = 0 THEN NULL ELSE sign(cs * 100) * sign(u) * ((2 * abs(cs * 100) + abs(u)) // (2 * abs(u))) END) END AS days_of_stock_remaining,
       CASE WHEN cs * 100 <= u * lead_time_days THEN 'REORDER NOW'
            WHEN cs * 100 <= 1.5 * u * lead_time_days THEN 'Reorder Soon' ELSE 'Sufficient Stock' END AS reorder_status
FROM s JOIN v USING (sku_id) JOIN sn USING (sku_id)) AS x) AS row_count
