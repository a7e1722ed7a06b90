WITH d AS (SELECT sku_id, snapshot_date FROM stock_snapshots
           WHERE snapshot_date BETWEEN DATE '2026-03-17' AND DATE '2026-06-15' GROUP BY ALL
           HAVING count(quantity_on_hand) > 0 AND max(quantity_on_hand) = 0 AND min(quantity_on_hand) = 0),
i AS (SELECT *, snapshot_date - CAST(row_number() OVER (PARTITION BY sku_id ORDER BY snapshot_date) AS INT) AS grp FROM d),
e AS (SELECT sku_id, min(snapshot_date) AS start_date, count(*) AS days_out FROM i GROUP BY sku_id, grp),
r AS (SELECT e.*,
             (SELECT min(order_date + lead_time_days) FROM purchase_orders p WHERE p.sku_id = e.sku_id
              AND order_date >= start_date - 90 AND order_date < start_date
              AND (delivery_date IS NULL OR delivery_date > start_date)) AS due
      FROM e JOIN (SELECT DISTINCT sku_id, lead_time_days FROM stock_file WHERE lead_time_days IS NOT NULL) USING (sku_id)),
k AS (SELECT *, CASE WHEN due <= start_date THEN 'supplier late' WHEN due IS NOT NULL THEN 'ordered too late' ELSE 'not ordered' END AS cause FROM r)
SELECT c.cause, count(k.sku_id) AS episodes,
       round((100 * count(k.sku_id))::DECIMAL(18,6) / nullif((SELECT count(*) FROM k), 0), 1) AS share_pct,
       count(*) FILTER (isodow(start_date) >= 6) AS weekend_episodes, coalesce(sum(days_out), 0)::BIGINT AS days_out
FROM (VALUES ('supplier late'), ('ordered too late'), ('not ordered')) AS c(cause) LEFT JOIN k USING (cause) GROUP BY c.cause
