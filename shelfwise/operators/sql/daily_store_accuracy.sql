WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM stock_file)),
r AS (SELECT c.*, s.category, s.system_quantity, s.unit_cost, s.location, s.aisle,
             s.system_quantity - c.counted_quantity AS v
      FROM shelf_counts c JOIN s USING (sku_id) WHERE c.count_date BETWEEN (DATE '2026-06-15' - INTERVAL 7 DAY)::DATE AND DATE '2026-06-15')

SELECT count_date, count(*) AS total_skus_counted, count_if(v = 0) AS accurate_skus,
       count_if(abs(v) BETWEEN 1 AND 2) AS minor_variance_skus, count_if(abs(v) > 5) AS critical_skus,
       (CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(count_if(v = 0) * 100) * sign(count(*)) * ((2 * abs(count_if(v = 0) * 100) * 10 + abs(count(*))) // (2 * abs(count(*)))) / 10.0 END) AS store_accuracy_pct
FROM r GROUP BY count_date
