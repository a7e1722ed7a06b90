WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM stock_file)),
u AS (SELECT sku_id, sum(quantity_sold) AS q FROM till_sales WHERE sale_date BETWEEN (DATE '2026-06-15' - INTERVAL 90 DAY)::DATE AND DATE '2026-06-15' GROUP BY sku_id),
t AS (WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM stock_file)),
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
FROM t),
k AS (SELECT s.sku_id, s.floor_space, CAST(coalesce(u.q, 0) AS BIGINT) * s.unit_cost AS rev,
             CASE WHEN t.stock_classification IS NULL OR t.stock_classification = 'No Movement' THEN 'Dead Stock'
                  ELSE t.stock_classification END AS cls
      FROM s LEFT JOIN u USING (sku_id) LEFT JOIN t USING (sku_id)),
g AS (SELECT cls, count(*) AS n, sum(floor_space) AS f, sum(rev) AS r FROM k GROUP BY 1),
tot AS (SELECT count(*) AS tn, sum(floor_space) AS tf, sum(rev) AS tr FROM k)
SELECT cls AS stock_classification, n AS skus, (CASE WHEN (tn) = 0 THEN NULL ELSE sign(n * 100) * sign(tn) * ((2 * abs(n * 100) * 100 + abs(tn)) // (2 * abs(tn))) / 100.0 END) AS sku_share_pct, f AS floor_space,
       (CASE WHEN (tf) = 0 THEN NULL ELSE sign(f * 100) * sign(tf) * ((2 * abs(f * 100) * 100 + abs(tf)) // (2 * abs(tf))) / 100.0 END) AS floor_share_pct, CAST(r AS DOUBLE) AS revenue_gbp,
       (CASE WHEN (CAST((tr) * 100 AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((r) * 100 AS HUGEINT) * 100) * sign(CAST((tr) * 100 AS HUGEINT)) * ((2 * abs(CAST((r) * 100 AS HUGEINT) * 100) * 100 + abs(CAST((tr) * 100 AS HUGEINT))) // (2 * abs(CAST((tr) * 100 AS HUGEINT)))) / 100.0 END) AS revenue_share_pct
FROM g, tot
