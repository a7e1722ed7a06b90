WITH s AS (SELECT DISTINCT * FROM stock_file WHERE lead_time_days IS NOT NULL),
v AS (SELECT sku_id, floor((2 * sum(quantity_sold) * 100 + 90) / 180) AS u FROM till_sales
      WHERE sale_date BETWEEN DATE '2026-03-17' AND DATE '2026-06-15' GROUP BY sku_id),
n AS (SELECT * FROM stock_snapshots WHERE snapshot_date BETWEEN DATE '2026-03-17' AND DATE '2026-06-15'),
d AS (SELECT sku_id, snapshot_date FROM n GROUP BY ALL
      HAVING count(quantity_on_hand) > 0 AND max(quantity_on_hand) = 0 AND min(quantity_on_hand) = 0),
i AS (SELECT *, snapshot_date - CAST(row_number() OVER (PARTITION BY sku_id ORDER BY snapshot_date) AS INT) AS grp FROM d),
e AS (SELECT sku_id, max(snapshot_date) AS end_date FROM i GROUP BY sku_id, grp HAVING max(snapshot_date) < DATE '2026-06-15'),
r AS (SELECT supplier, end_date,
             (SELECT min(snapshot_date) FROM n WHERE n.sku_id = e.sku_id AND n.snapshot_date > e.end_date
              AND n.quantity_on_hand * 100 > coalesce(v.u, 0) * s.lead_time_days) - end_date AS took
      FROM e JOIN s USING (sku_id) LEFT JOIN v USING (sku_id))
SELECT supplier, count(*) AS episodes, count(took) AS recovered_episodes,
       round(sum(took)::DECIMAL(18,6) / count(took), 2) AS mean_recovery_days, max(took)::INT AS max_recovery_days
FROM r GROUP BY supplier
