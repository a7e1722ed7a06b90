WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM stock_file)),
so AS (SELECT sku_id, sum(quantity_sold) AS units_sold FROM till_sales WHERE sale_date BETWEEN (DATE '2026-06-15' - INTERVAL 90 DAY)::DATE AND DATE '2026-06-15' GROUP BY sku_id),
re AS (SELECT sku_id, sum(quantity_returned) AS r FROM stock_returns WHERE return_date BETWEEN (DATE '2026-06-15' - INTERVAL 90 DAY)::DATE AND DATE '2026-06-15' GROUP BY sku_id)
SELECT sku_id, category, units_sold, coalesce(r, 0) AS units_returned,
       (CASE WHEN (units_sold) = 0 THEN NULL ELSE sign(coalesce(r, 0) * 100) * sign(units_sold) * ((2 * abs(coalesce(r, 0) * 100) * 100 + abs(units_sold)) // (2 * abs(units_sold))) / 100.0 END) AS returns_rate_pct
FROM s JOIN so USING (sku_id) LEFT JOIN re USING (sku_id)
