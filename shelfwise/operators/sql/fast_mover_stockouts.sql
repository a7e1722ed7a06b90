WITH t AS (WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM stock_file)),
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
e AS (SELECT sku_id, count(*) AS episodes, sum(days_out) AS days_out FROM (WITH d AS (SELECT sku_id, snapshot_date FROM stock_snapshots
           WHERE snapshot_date BETWEEN (DATE '2026-06-15' - INTERVAL 90 DAY)::DATE AND DATE '2026-06-15' GROUP BY ALL
           HAVING count(quantity_on_hand) > 0 AND max(quantity_on_hand) = 0 AND min(quantity_on_hand) = 0),
i AS (SELECT *, snapshot_date - CAST(row_number() OVER (PARTITION BY sku_id ORDER BY snapshot_date) AS INT) AS grp FROM d)
SELECT sku_id, min(snapshot_date) AS start_date, max(snapshot_date) AS end_date,
       (max(snapshot_date) - min(snapshot_date) + 1)::INT AS days_out, max(snapshot_date) = DATE '2026-06-15' AS is_open
FROM i GROUP BY sku_id, grp) AS x GROUP BY sku_id)
SELECT t.sku_id, t.product_name, t.turnover_rate, e.episodes, e.days_out
FROM t JOIN e USING (sku_id) WHERE t.stock_classification = 'Fast Mover'
