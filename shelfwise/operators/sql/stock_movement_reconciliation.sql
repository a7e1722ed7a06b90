WITH s AS (SELECT DISTINCT sku_id, category, unit_cost FROM stock_file),
k AS (SELECT sku_id, snapshot_date AS d, max(quantity_on_hand) AS q FROM stock_snapshots
      WHERE quantity_on_hand IS NOT NULL AND snapshot_date BETWEEN DATE '2026-05-16' AND DATE '2026-06-15' GROUP BY ALL),
f AS (SELECT sku_id, min(d) AS f, max(d) AS t, arg_min(q, d) AS o, arg_max(q, d) AS c FROM k GROUP BY sku_id HAVING min(d) < max(d)),
m AS (SELECT f.*, category, unit_cost,
        coalesce((SELECT sum(received_quantity) FROM purchase_orders p WHERE p.sku_id = f.sku_id AND delivery_date > f.f AND delivery_date <= f.t), 0)::BIGINT AS r,
        coalesce((SELECT sum(quantity_sold) FROM till_sales p WHERE p.sku_id = f.sku_id AND sale_date > f.f AND sale_date <= f.t), 0)::BIGINT AS z,
        coalesce((SELECT sum(quantity_returned) FROM stock_returns p WHERE p.sku_id = f.sku_id AND return_date > f.f AND return_date <= f.t), 0)::BIGINT AS b
      FROM f JOIN s USING (sku_id))
SELECT sku_id, category, f, t, o, r, z, b, c, c - (o + r - z + b), (c - (o + r - z + b)) * unit_cost FROM m
