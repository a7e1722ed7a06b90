WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM stock_file)),
r AS (SELECT c.*, s.category, s.system_quantity, s.unit_cost, s.location, s.aisle,
             s.system_quantity - c.counted_quantity AS v
      FROM shelf_counts c JOIN s USING (sku_id) WHERE c.count_date BETWEEN DATE '2026-06-15' AND DATE '2026-06-15')

SELECT location, aisle, count(DISTINCT sku_id) AS total_skus, sum(v) AS total_variance,
       round(sum(CASE WHEN v > 0 THEN v ELSE 0 END * unit_cost), 2)::DOUBLE AS loss_value_gbp,
       (CASE WHEN (sum(system_quantity)) = 0 THEN NULL ELSE sign(sum(CASE WHEN v > 0 THEN v ELSE 0 END) * 100) * sign(sum(system_quantity)) * ((2 * abs(sum(CASE WHEN v > 0 THEN v ELSE 0 END) * 100) * 100 + abs(sum(system_quantity))) // (2 * abs(sum(system_quantity)))) / 100.0 END) AS location_shrinkage_pct
FROM r GROUP BY location, aisle HAVING sum(CASE WHEN v > 0 THEN v ELSE 0 END) > 0
