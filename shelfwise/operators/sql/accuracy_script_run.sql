SELECT 'sku_count_variance' AS report, (SELECT count(*) FROM (WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM stock_file)),
c AS (SELECT * FROM shelf_counts WHERE count_date = DATE '2026-06-15'),
j AS (SELECT s.*, c.counted_quantity, c.count_date, c.counted_by, s.system_quantity - c.counted_quantity AS v
      FROM s LEFT JOIN c USING (sku_id))
SELECT sku_id, product_name, category, location, supplier, system_quantity, counted_quantity,
       v AS variance, abs(v) AS abs_variance,
       CASE WHEN system_quantity <> 0 THEN (CASE WHEN (system_quantity) = 0 THEN NULL ELSE sign(counted_quantity * 100) * sign(system_quantity) * ((2 * abs(counted_quantity * 100) * 10 + abs(system_quantity)) // (2 * abs(system_quantity))) / 10.0 END) END AS accuracy_pct,
       CASE WHEN abs(v) = 0 THEN 'Accurate' WHEN abs(v) <= 2 THEN 'Minor Variance'
            WHEN abs(v) <= 5 THEN 'Moderate Variance' ELSE 'Critical Discrepancy' END AS variance_flag,
       count_date, counted_by
FROM j) AS x) AS row_count
UNION ALL
SELECT 'daily_store_accuracy' AS report, (SELECT count(*) FROM (WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM stock_file)),
r AS (SELECT c.*, s.category, s.system_quantity, s.unit_cost, s.location, s.aisle,
             s.system_quantity - c.counted_quantity AS v
      FROM shelf_counts c JOIN s USING (sku_id) WHERE c.count_date BETWEEN (DATE '2026-06-15' - INTERVAL 7 DAY)::DATE AND DATE '2026-06-15')

SELECT count_date, count(*) AS total_skus_counted, count_if(v = 0) AS accurate_skus,
       count_if(abs(v) BETWEEN 1 AND 2) AS minor_variance_skus, count_if(abs(v) > 5) AS critical_skus,
       (CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(count_if(v = 0) * 100) * sign(count(*)) * ((2 * abs(count_if(v = 0) * 100) * 10 + abs(count(*))) // (2 * abs(count(*)))) / 10.0 END) AS store_accuracy_pct
FROM r GROUP BY count_date) AS x) AS row_count
UNION ALL
SELECT 'category_accuracy' AS report, (SELECT count(*) FROM (WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM stock_file)),
r AS (SELECT c.*, s.category, s.system_quantity, s.unit_cost, s.location, s.aisle,
             s.system_quantity - c.counted_quantity AS v
      FROM shelf_counts c JOIN s USING (sku_id) WHERE c.count_date BETWEEN DATE '2026-06-15' AND DATE '2026-06-15')

SELECT category, count(*) AS total_skus, (CASE WHEN (count(v)) = 0 THEN NULL ELSE sign(sum(abs(v))) * sign(count(v)) * ((2 * abs(sum(abs(v))) * 10 + abs(count(v))) // (2 * abs(count(v)))) / 10.0 END) AS avg_variance,
       (CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(count_if(v = 0) * 100) * sign(count(*)) * ((2 * abs(count_if(v = 0) * 100) * 10 + abs(count(*))) // (2 * abs(count(*)))) / 10.0 END) AS category_accuracy_pct,
       CAST(sum(abs(v) * unit_cost) AS DOUBLE) AS total_variance_value_gbp
FROM r GROUP BY category) AS x) AS row_count
UNION ALL
SELECT 'weekly_accuracy_trend' AS report, (SELECT count(*) FROM (WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM stock_file)),
r AS (SELECT c.*, s.category, s.system_quantity, s.unit_cost, s.location, s.aisle,
             s.system_quantity - c.counted_quantity AS v
      FROM shelf_counts c JOIN s USING (sku_id) WHERE c.count_date BETWEEN (DATE '2026-06-15' - INTERVAL 90 DAY)::DATE AND DATE '2026-06-15')

, w AS (SELECT date_trunc('week', count_date)::DATE AS week_start,
               (CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(count_if(v = 0) * 1000) * sign(count(*)) * ((2 * abs(count_if(v = 0) * 1000) + abs(count(*))) // (2 * abs(count(*)))) END) AS t FROM r GROUP BY 1)
SELECT week_start, t / 10.0 AS accuracy_pct, lag(t) OVER (ORDER BY week_start) / 10.0 AS prev_week_accuracy,
       (t - lag(t) OVER (ORDER BY week_start)) / 10.0 AS week_on_week_change
FROM w) AS x) AS row_count
