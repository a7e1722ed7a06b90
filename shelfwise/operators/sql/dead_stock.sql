WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM stock_file)),
ls AS (SELECT sku_id, max(sale_date) AS last_sale FROM till_sales WHERE sale_date <= DATE '2026-06-15' GROUP BY sku_id),
sn AS (SELECT sku_id, quantity_on_hand FROM stock_snapshots WHERE snapshot_date = DATE '2026-06-15' AND quantity_on_hand > 0)
SELECT s.sku_id, product_name, category, date_added, (DATE '2026-06-15' - date_added)::INT AS days_in_store, quantity_on_hand,
       CAST(quantity_on_hand * unit_cost AS DOUBLE) AS stock_value_gbp, coalesce(last_sale, date_added) AS last_sale_date,
       (DATE '2026-06-15' - coalesce(last_sale, date_added))::INT AS days_since_last_sale
FROM s JOIN sn USING (sku_id) LEFT JOIN ls USING (sku_id)
WHERE last_sale IS NULL OR last_sale < (DATE '2026-06-15' - INTERVAL 90 DAY)::DATE
