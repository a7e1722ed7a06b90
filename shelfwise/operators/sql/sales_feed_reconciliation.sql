WITH t AS (SELECT sku_id, sale_date, sum(quantity_sold) AS tu FROM till_sales
           WHERE sale_date BETWEEN (DATE '2026-06-15' - INTERVAL 30 DAY)::DATE AND DATE '2026-06-15' GROUP BY ALL),
f AS (SELECT sku_id, sale_date, sum(units_sold) AS fu FROM daily_sales
      WHERE sale_date BETWEEN (DATE '2026-06-15' - INTERVAL 30 DAY)::DATE AND DATE '2026-06-15' GROUP BY ALL),
j AS (SELECT coalesce(t.sku_id, f.sku_id) AS sku_id, coalesce(t.sale_date, f.sale_date) AS sale_date,
             coalesce(tu, 0) AS till_units, coalesce(fu, 0) AS feed_units
      FROM t FULL JOIN f ON t.sku_id = f.sku_id AND t.sale_date = f.sale_date)
SELECT sku_id, sale_date, till_units, feed_units, till_units - feed_units AS difference FROM j
WHERE till_units <> feed_units
