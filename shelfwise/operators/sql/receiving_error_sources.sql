WITH d AS (SELECT sku_id, delivery_date, sum(ordered_quantity) > 50 AS is_large FROM purchase_orders
           WHERE delivery_date <= DATE '2026-06-15' GROUP BY ALL),
e AS (SELECT sku_id, abs(variance_units) AS units,
             (SELECT max(delivery_date) FROM d WHERE d.sku_id = c.sku_id AND delivery_date <= count_date) AS delivery_date
      FROM variance_causes c WHERE count_date <= DATE '2026-06-15' AND lower(regexp_replace(cause, '^\s+|\s+$', '', 'g')) = 'receiving'),
n AS (SELECT sku_id, delivery_date, sum(units) AS units FROM e GROUP BY ALL),
g AS (SELECT isodow(delivery_date)::INT AS weekday, is_large, count(*) AS deliveries, count(n.sku_id) AS bad, sum(units) AS units
      FROM d LEFT JOIN n USING (sku_id, delivery_date) WHERE delivery_date >= DATE '2026-03-17' GROUP BY ALL)
SELECT w.weekday::INT AS weekday, l.is_large, coalesce(deliveries, 0) AS deliveries, coalesce(bad, 0) AS deliveries_with_errors,
       round((100 * bad)::DECIMAL(18,6) / deliveries, 2) AS error_rate_pct, coalesce(units, 0)::BIGINT AS error_units
FROM range(1, 8) AS w(weekday) CROSS JOIN (VALUES (true), (false)) AS l(is_large) LEFT JOIN g USING (weekday, is_large)
