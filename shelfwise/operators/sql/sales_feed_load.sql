SELECT d.* FROM daily_sales AS d
WHERE d.units_sold >= 0 AND EXISTS (SELECT 1 FROM stock_file AS s WHERE s.sku_id = d.sku_id)
