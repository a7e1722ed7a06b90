SELECT 'duplicate_sku' AS rule, (SELECT count(*) - count(DISTINCT sku_id) FROM stock_file) AS violations
UNION ALL SELECT 'orphan_sale', (SELECT count(*) FROM daily_sales AS d WHERE NOT EXISTS (SELECT 1 FROM stock_file AS s WHERE s.sku_id = d.sku_id))
UNION ALL SELECT 'bad_zone', (SELECT count(*) FROM stock_file WHERE location IS NULL OR location NOT IN ('A', 'B', 'C', 'D', 'E', 'F'))
UNION ALL SELECT 'zone_category_mismatch', (SELECT count(*) FROM stock_file WHERE location IN ('A', 'B', 'C', 'D', 'E', 'F') AND category <> CASE location WHEN 'A' THEN 'Mobile & Audio' WHEN 'B' THEN 'Personal Care' WHEN 'C' THEN 'Office & School' WHEN 'D' THEN 'Games & Toys' WHEN 'E' THEN 'Outdoor & Garden' WHEN 'F' THEN 'Home Furnishing' END)
