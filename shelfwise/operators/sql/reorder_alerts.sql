WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM stock_file)),
f AS (SELECT sku_id, sum(units_sold) AS su, count(units_sold) AS c FROM daily_sales
      WHERE sale_date BETWEEN (DATE '2026-06-15' - INTERVAL 30 DAY)::DATE AND DATE '2026-06-15' GROUP BY sku_id),
j AS (SELECT s.*, CASE WHEN f.c > 0 THEN f.su ELSE 0 END AS su, CASE WHEN f.c > 0 THEN f.c ELSE 1 END AS c
      FROM s LEFT JOIN f USING (sku_id)),
k AS (SELECT *, CASE WHEN su <> 0 THEN (CASE WHEN (su) = 0 THEN NULL ELSE sign(system_quantity * c) * sign(su) * ((2 * abs(system_quantity * c) * 10 + abs(su)) // (2 * abs(su))) / 10.0 END) END AS dos,
             coalesce(greatest(0, 30 * su - system_quantity * c), 0) AS need FROM j),
p AS (SELECT *, CASE WHEN dos IS NULL THEN 'NO SALES DATA' WHEN dos <= 3 THEN 'CRITICAL'
                     WHEN dos <= 7 THEN 'LOW' WHEN dos <= 14 THEN 'MONITOR' ELSE 'OK' END AS status FROM k)

SELECT sku_id, product_name, category, aisle AS aisle_location, supplier, system_quantity AS units_in_stock,
       (CASE WHEN (c) = 0 THEN NULL ELSE sign(su) * sign(c) * ((2 * abs(su) * 100 + abs(c)) // (2 * abs(c))) / 100.0 END) AS avg_daily_sales, dos AS days_of_supply,
       status AS reorder_status, (CASE WHEN (c) = 0 THEN NULL ELSE sign(need) * sign(c) * ((2 * abs(need) + abs(c)) // (2 * abs(c))) END) AS suggested_reorder_qty,
       (CASE WHEN (c * 100) = 0 THEN NULL ELSE sign(need * CAST((unit_cost) * 100 AS HUGEINT)) * sign(c * 100) * ((2 * abs(need * CAST((unit_cost) * 100 AS HUGEINT)) * 100 + abs(c * 100)) // (2 * abs(c * 100))) / 100.0 END) AS estimated_reorder_cost
FROM p WHERE status IN ('CRITICAL', 'NO SALES DATA', 'LOW')
ORDER BY CASE status WHEN 'CRITICAL' THEN 1 WHEN 'NO SALES DATA' THEN 2 ELSE 3 END, dos ASC NULLS LAST, sku_id
