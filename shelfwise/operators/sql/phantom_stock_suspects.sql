WITH s AS (SELECT DISTINCT * FROM stock_file),
l AS (SELECT sku_id, max(sale_date) AS last FROM till_sales WHERE sale_date <= DATE '2026-06-15' GROUP BY sku_id),
p AS (SELECT sku_id, last, DATE '2026-06-15' - last AS silent, count(DISTINCT sale_date) AS n
      FROM l JOIN till_sales USING (sku_id) WHERE sale_date BETWEEN last - 89 AND last GROUP BY ALL)
SELECT sku_id, product_name, category, location, aisle, system_quantity, system_quantity * unit_cost, last, silent,
       round((n * silent)::DECIMAL(18,6) / 90, 2)
FROM s JOIN p USING (sku_id)
WHERE n * silent >= 270 AND system_quantity > 0
  AND NOT EXISTS (SELECT 1 FROM stock_snapshots h WHERE h.sku_id = s.sku_id AND quantity_on_hand = 0
                  AND snapshot_date > last AND snapshot_date <= DATE '2026-06-15')
