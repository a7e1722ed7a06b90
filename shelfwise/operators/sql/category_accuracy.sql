WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM stock_file)),
r AS (SELECT c.*, s.category, s.system_quantity, s.unit_cost, s.location, s.aisle,
             s.system_quantity - c.counted_quantity AS v
      FROM shelf_counts c JOIN s USING (sku_id) WHERE c.count_date BETWEEN DATE '2026-06-15' AND DATE '2026-06-15')

SELECT category, count(*) AS total_skus, (CASE WHEN (count(v)) = 0 THEN NULL ELSE sign(sum(abs(v))) * sign(count(v)) * ((2 * abs(sum(abs(v))) * 10 + abs(count(v))) // (2 * abs(count(v)))) / 10.0 END) AS avg_variance,
       (CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(count_if(v = 0) * 100) * sign(count(*)) * ((2 * abs(count_if(v = 0) * 100) * 10 + abs(count(*))) // (2 * abs(count(*)))) / 10.0 END) AS category_accuracy_pct,
       CAST(sum(abs(v) * unit_cost) AS DOUBLE) AS total_variance_value_gbp
FROM r GROUP BY category
