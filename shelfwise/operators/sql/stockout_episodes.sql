WITH d AS (SELECT sku_id, snapshot_date FROM stock_snapshots
           WHERE snapshot_date BETWEEN (DATE '2026-06-15' - INTERVAL 90 DAY)::DATE AND DATE '2026-06-15' GROUP BY ALL
           HAVING count(quantity_on_hand) > 0 AND max(quantity_on_hand) = 0 AND min(quantity_on_hand) = 0),
i AS (SELECT *, snapshot_date - CAST(row_number() OVER (PARTITION BY sku_id ORDER BY snapshot_date) AS INT) AS grp FROM d)
SELECT sku_id, min(snapshot_date) AS start_date, max(snapshot_date) AS end_date,
       (max(snapshot_date) - min(snapshot_date) + 1)::INT AS days_out, max(snapshot_date) = DATE '2026-06-15' AS is_open
FROM i GROUP BY sku_id, grp
