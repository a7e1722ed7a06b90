WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM stock_file)),
v AS (SELECT sku_id, (CASE WHEN (90) = 0 THEN NULL ELSE sign(sum(quantity_sold) * 100) * sign(90) * ((2 * abs(sum(quantity_sold) * 100) + abs(90)) // (2 * abs(90))) END) AS u FROM till_sales
      WHERE sale_date BETWEEN (DATE '2026-06-15' - INTERVAL 90 DAY)::DATE AND DATE '2026-06-15' GROUP BY sku_id),
sn AS (SELECT sku_id, quantity_on_hand AS cs FROM stock_snapshots WHERE snapshot_date = DATE '2026-06-15')
SELECT sku_id, product_name, category, cs AS current_stock, u / 100.0 AS avg_daily_sales, lead_time_days,
       (CASE WHEN (100) = 0 THEN NULL ELSE sign(u * lead_time_days) * sign(100) * ((2 * abs(u * lead_time_days) + abs(100)) // (2 * abs(100))) END) AS reorder_point,
       CASE WHEN u <> 0 THEN (CASE WHEN (u) = 0 THEN NULL ELSE sign(cs * 100) * sign(u) * ((2 * abs(cs * 100) + abs(u)) // (2 * abs(u))) END) END AS days_of_stock_remaining,
       CASE WHEN cs * 100 <= u * lead_time_days THEN 'REORDER NOW'
            WHEN cs * 100 <= 1.5 * u * lead_time_days THEN 'Reorder Soon' ELSE 'Sufficient Stock' END AS reorder_status
FROM s JOIN v USING (sku_id) JOIN sn USING (sku_id)
