WITH e AS (WITH d AS (SELECT sku_id, snapshot_date FROM stock_snapshots
           WHERE snapshot_date BETWEEN (DATE '2026-06-15' - INTERVAL 90 DAY)::DATE AND DATE '2026-06-15' GROUP BY ALL
           HAVING count(quantity_on_hand) > 0 AND max(quantity_on_hand) = 0 AND min(quantity_on_hand) = 0),
i AS (SELECT *, snapshot_date - CAST(row_number() OVER (PARTITION BY sku_id ORDER BY snapshot_date) AS INT) AS grp FROM d)
SELECT sku_id, min(snapshot_date) AS start_date, max(snapshot_date) AS end_date,
       (max(snapshot_date) - min(snapshot_date) + 1)::INT AS days_out, max(snapshot_date) = DATE '2026-06-15' AS is_open
FROM i GROUP BY sku_id, grp),
s AS (SELECT * FROM (SELECT DISTINCT * FROM stock_file)),
v AS (SELECT sku_id, (CASE WHEN (90) = 0 THEN NULL ELSE sign(sum(quantity_sold) * 100) * sign(90) * ((2 * abs(sum(quantity_sold) * 100) + abs(90)) // (2 * abs(90))) END) AS u FROM till_sales WHERE sale_date BETWEEN (DATE '2026-06-15' - INTERVAL 90 DAY)::DATE AND DATE '2026-06-15' GROUP BY sku_id),
k AS (SELECT s.category, e.days_out * coalesce(v.u, 0) * CAST((s.unit_cost) * 100 AS HUGEINT) AS loss FROM e JOIN s USING (sku_id) LEFT JOIN v USING (sku_id))
SELECT category, count(*) AS episodes, (CASE WHEN (10000) = 0 THEN NULL ELSE sign(sum(loss)) * sign(10000) * ((2 * abs(sum(loss)) * 100 + abs(10000)) // (2 * abs(10000))) / 100.0 END) AS lost_revenue_gbp,
       (CASE WHEN (count(*) * 10000) = 0 THEN NULL ELSE sign(sum(loss)) * sign(count(*) * 10000) * ((2 * abs(sum(loss)) * 100 + abs(count(*) * 10000)) // (2 * abs(count(*) * 10000))) / 100.0 END) AS per_episode_gbp
FROM k GROUP BY category
