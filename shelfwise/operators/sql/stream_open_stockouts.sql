WITH d AS (SELECT sku_id, snapshot_date, count(quantity_on_hand) AS k, max(quantity_on_hand) AS mx, min(quantity_on_hand) AS mn
           FROM stock_snapshots GROUP BY ALL),
o AS (SELECT sku_id, snapshot_date FROM d WHERE k > 0 AND mx = 0 AND mn = 0),
i AS (SELECT *, snapshot_date - CAST(row_number() OVER (PARTITION BY sku_id ORDER BY snapshot_date) AS INT) AS grp FROM o),
r AS (SELECT sku_id, min(snapshot_date) AS out_since, max(snapshot_date) AS end_date FROM i GROUP BY sku_id, grp),
l AS (SELECT sku_id, max(snapshot_date) AS latest_date FROM d GROUP BY sku_id)
SELECT l.sku_id, l.latest_date, r.out_since, (l.latest_date - r.out_since + 1)::INT AS days_out
FROM l JOIN r ON l.sku_id = r.sku_id AND l.latest_date = r.end_date
