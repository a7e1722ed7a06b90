WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM stock_file)),
cr AS (SELECT DISTINCT sku_id FROM (WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM stock_file)),
c AS (SELECT * FROM shelf_counts WHERE count_date = DATE '2026-06-15'),
j AS (SELECT s.*, c.counted_quantity, c.count_date, c.counted_by, s.system_quantity - c.counted_quantity AS v
      FROM s LEFT JOIN c USING (sku_id))
SELECT sku_id, product_name, category, location, supplier, system_quantity, counted_quantity,
       v AS variance, abs(v) AS abs_variance,
       CASE WHEN system_quantity <> 0 THEN (CASE WHEN (system_quantity) = 0 THEN NULL ELSE sign(counted_quantity * 100) * sign(system_quantity) * ((2 * abs(counted_quantity * 100) * 10 + abs(system_quantity)) // (2 * abs(system_quantity))) / 10.0 END) END AS accuracy_pct,
       CASE WHEN abs(v) = 0 THEN 'Accurate' WHEN abs(v) <= 2 THEN 'Minor Variance'
            WHEN abs(v) <= 5 THEN 'Moderate Variance' ELSE 'Critical Discrepancy' END AS variance_flag,
       count_date, counted_by
FROM j) AS v
       WHERE count_date IS NOT NULL AND variance_flag = 'Critical Discrepancy'),
rp AS (SELECT sku_id FROM (WITH d AS (SELECT sku_id, snapshot_date FROM stock_snapshots
           WHERE snapshot_date BETWEEN (DATE '2026-06-15' - INTERVAL 90 DAY)::DATE AND DATE '2026-06-15' GROUP BY ALL
           HAVING count(quantity_on_hand) > 0 AND max(quantity_on_hand) = 0 AND min(quantity_on_hand) = 0),
i AS (SELECT *, snapshot_date - CAST(row_number() OVER (PARTITION BY sku_id ORDER BY snapshot_date) AS INT) AS grp FROM d)
SELECT sku_id, min(snapshot_date) AS start_date, max(snapshot_date) AS end_date,
       (max(snapshot_date) - min(snapshot_date) + 1)::INT AS days_out, max(snapshot_date) = DATE '2026-06-15' AS is_open
FROM i GROUP BY sku_id, grp) AS e GROUP BY sku_id HAVING count(*) >= 2),
ro AS (SELECT DISTINCT sku_id FROM (WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM stock_file)),
v AS (SELECT sku_id, (CASE WHEN (90) = 0 THEN NULL ELSE sign(sum(quantity_sold) * 100) * sign(90) * ((2 * abs(sum(quantity_sold) * 100) + abs(90)) // (2 * abs(90))) END) AS u FROM till_sales
      WHERE sale_date BETWEEN (DATE '2026-06-15' - INTERVAL 90 DAY)::DATE AND DATE '2026-06-15' GROUP BY sku_id),
sn AS (SELECT sku_id, quantity_on_hand AS cs FROM stock_snapshots WHERE snapshot_date = DATE '2026-06-15')
SELECT sku_id, product_name, category, cs AS current_stock, u / 100.0 AS avg_daily_sales, lead_time_days,
       (CASE WHEN (100) = 0 THEN NULL ELSE sign(u * lead_time_days) * sign(100) * ((2 * abs(u * lead_time_days) + abs(100)) // (2 * abs(100))) END) AS reorder_point,
       CASE WHEN u <> 0 THEN (CASE WHEN (u) = 0 THEN NULL ELSE sign(cs * 100) * sign(u) * ((2 * abs(cs * 100) + abs(u)) // (2 * abs(u))) END) END AS days_of_stock_remaining,
       CASE WHEN cs * 100 <= u * lead_time_days THEN 'REORDER NOW'
            WHEN cs * 100 <= 1.5 * u * lead_time_days THEN 'Reorder Soon' ELSE 'Sufficient Stock' END AS reorder_status
FROM s JOIN v USING (sku_id) JOIN sn USING (sku_id)) AS p WHERE reorder_status = 'REORDER NOW'),
ns AS (SELECT sku_id FROM period_counts WHERE period_end_date BETWEEN (DATE '2026-06-15' - INTERVAL 90 DAY)::DATE AND DATE '2026-06-15' GROUP BY sku_id
       HAVING sum(expected_quantity - actual_quantity) > 0),
f AS (SELECT s.sku_id, s.category, cr.sku_id IS NOT NULL AS critical_count, rp.sku_id IS NOT NULL AS repeat_stockout,
             ro.sku_id IS NOT NULL AS reorder_now, ns.sku_id IS NOT NULL AS net_shrinkage
      FROM s LEFT JOIN cr USING (sku_id) LEFT JOIN rp USING (sku_id) LEFT JOIN ro USING (sku_id) LEFT JOIN ns USING (sku_id))
SELECT *, CAST(critical_count::INT + repeat_stockout::INT + reorder_now::INT + net_shrinkage::INT AS INT) AS risk_count
FROM f WHERE critical_count::INT + repeat_stockout::INT + reorder_now::INT + net_shrinkage::INT >= 2
