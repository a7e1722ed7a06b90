WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM stock_file)),
r AS (SELECT c.*, s.category, s.system_quantity, s.unit_cost, s.location, s.aisle,
             s.system_quantity - c.counted_quantity AS v
      FROM shelf_counts c JOIN s USING (sku_id) WHERE c.count_date BETWEEN (DATE '2026-06-15' - INTERVAL 90 DAY)::DATE AND DATE '2026-06-15')

, w AS (SELECT date_trunc('week', count_date)::DATE AS week_start,
               (CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(count_if(v = 0) * 1000) * sign(count(*)) * ((2 * abs(count_if(v = 0) * 1000) + abs(count(*))) // (2 * abs(count(*)))) END) AS t FROM r GROUP BY 1)
SELECT week_start, t / 10.0 AS accuracy_pct, lag(t) OVER (ORDER BY week_start) / 10.0 AS prev_week_accuracy,
       (t - lag(t) OVER (ORDER BY week_start)) / 10.0 AS week_on_week_change
FROM w
