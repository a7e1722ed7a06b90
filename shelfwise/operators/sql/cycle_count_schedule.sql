WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM stock_file)),
c AS (SELECT * FROM shelf_counts WHERE count_date = DATE '2026-06-15'),
v AS (SELECT s.sku_id, s.category, coalesce(sum(abs(s.system_quantity - c.counted_quantity) * s.unit_cost), 0) AS vv,
             any_value(s.system_quantity * s.unit_cost) AS sv
      FROM s LEFT JOIN c USING (sku_id) GROUP BY s.sku_id, s.category)
SELECT sku_id, category, CAST(vv AS DOUBLE) AS variance_value_gbp,
       CAST(ntile(5) OVER (PARTITION BY category ORDER BY vv DESC, sv DESC NULLS LAST, sku_id) AS INT) AS count_week
FROM v
