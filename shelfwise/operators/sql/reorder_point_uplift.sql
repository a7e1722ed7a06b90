WITH d AS (SELECT sku_id, snapshot_date FROM stock_snapshots
           WHERE snapshot_date BETWEEN DATE '2026-03-17' AND DATE '2026-06-15' GROUP BY ALL
           HAVING count(quantity_on_hand) > 0 AND max(quantity_on_hand) = 0 AND min(quantity_on_hand) = 0),
f AS (SELECT sku_id FROM d WHERE NOT EXISTS (FROM d AS b WHERE b.sku_id = d.sku_id AND b.snapshot_date = d.snapshot_date - 1)
      GROUP BY sku_id HAVING count(*) >= 3),
s AS (SELECT DISTINCT * FROM stock_file SEMI JOIN f USING (sku_id) WHERE lead_time_days BETWEEN 1 AND 90),
t AS (SELECT sku_id, sale_date, sum(quantity_sold) AS units FROM till_sales
      WHERE sale_date BETWEEN DATE '2026-03-17' AND DATE '2026-06-15' GROUP BY ALL),
v AS (SELECT sku_id, floor((2 * sum(units) * 100 + 90) / 180) AS u FROM t GROUP BY sku_id),
w AS (SELECT s.sku_id, n AS first_day, coalesce(sum(units), 0)::BIGINT AS demand
      FROM s CROSS JOIN range(0, 90) AS r(n)
      LEFT JOIN t ON t.sku_id = s.sku_id AND t.sale_date BETWEEN DATE '2026-03-18' + n::INT AND DATE '2026-03-17' + n::INT + lead_time_days
      WHERE n + lead_time_days <= 90 GROUP BY ALL),
c AS (SELECT sku_id, demand, 100 * count(*) OVER (PARTITION BY sku_id ORDER BY demand) >= 95 * count(*) OVER (PARTITION BY sku_id) AS enough FROM w),
l AS (SELECT sku_id, min(demand) AS lead_time_demand FROM c WHERE enough GROUP BY sku_id),
p AS (SELECT sku_id, category, lead_time_days, floor((2 * coalesce(u, 0) * lead_time_days + 100) / 200)::BIGINT AS current_reorder_point, lead_time_demand
      FROM s JOIN l USING (sku_id) LEFT JOIN v USING (sku_id))
SELECT *, greatest(current_reorder_point, lead_time_demand) AS new_reorder_point,
       greatest(current_reorder_point, lead_time_demand) - current_reorder_point AS uplift_units FROM p
