WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM stock_file)),
f AS (SELECT sku_id, sum(units_sold) AS su, count(units_sold) AS c FROM daily_sales
      WHERE sale_date BETWEEN (DATE '2026-06-15' - INTERVAL 30 DAY)::DATE AND DATE '2026-06-15' GROUP BY sku_id),
j AS (SELECT s.*, CASE WHEN f.c > 0 THEN f.su ELSE 0 END AS su, CASE WHEN f.c > 0 THEN f.c ELSE 1 END AS c
      FROM s LEFT JOIN f USING (sku_id))
SELECT sku_id, product_name, category, aisle AS aisle_location, supplier, system_quantity AS units_in_stock,
       CAST(unit_cost AS DOUBLE) AS unit_price, (CASE WHEN (c) = 0 THEN NULL ELSE sign(su) * sign(c) * ((2 * abs(su) * 1000000 + abs(c)) // (2 * abs(c))) / 1000000.0 END) AS avg_daily_sales,
       CASE WHEN su <> 0 THEN (CASE WHEN (su) = 0 THEN NULL ELSE sign(system_quantity * c) * sign(su) * ((2 * abs(system_quantity * c) * 10 + abs(su)) // (2 * abs(su))) / 10.0 END) END AS days_of_supply
FROM j
