WITH b AS (SELECT DISTINCT sku_id, system_quantity FROM stock_file)
SELECT c.sku_id, c.count_date, c.counted_quantity, c.counted_by, b.system_quantity,
       b.system_quantity - c.counted_quantity AS variance,
       CASE WHEN abs(b.system_quantity - c.counted_quantity) = 0 THEN 'Accurate'
            WHEN abs(b.system_quantity - c.counted_quantity) <= 2 THEN 'Minor Variance'
            WHEN abs(b.system_quantity - c.counted_quantity) <= 5 THEN 'Moderate Variance'
            ELSE 'Critical Discrepancy' END AS variance_flag
FROM shelf_counts AS c JOIN b USING (sku_id)
