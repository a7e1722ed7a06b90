WITH s AS (SELECT DISTINCT * FROM stock_file),
v AS (SELECT sku_id, floor((2 * sum(quantity_sold) * 100 + 90) / 180)::BIGINT AS u FROM till_sales
      WHERE sale_date BETWEEN DATE '2026-03-17' AND DATE '2026-06-15' GROUP BY sku_id),
h AS (SELECT sku_id, max(quantity_on_hand) AS on_hand FROM stock_snapshots
      WHERE snapshot_date = DATE '2026-06-15' GROUP BY sku_id HAVING max(quantity_on_hand) IS NOT NULL),
o AS (SELECT sku_id, sum(ordered_quantity) AS units FROM purchase_orders
      WHERE order_date BETWEEN DATE '2026-03-17' AND DATE '2026-06-15'
        AND coalesce(delivery_date, DATE '9999-12-31') > DATE '2026-06-15' GROUP BY sku_id),
r AS (SELECT *, coalesce(o.units, 0) AS on_order, round((30 * u)::DECIMAL(18,2) / 100 - on_hand - coalesce(o.units, 0), 0)::BIGINT AS order_qty
      FROM s JOIN v USING (sku_id) JOIN h USING (sku_id) LEFT JOIN o USING (sku_id))
SELECT supplier, sku_id, product_name, on_hand, on_order, order_qty, order_qty * unit_cost AS order_cost_gbp
FROM r WHERE (on_hand + on_order) * 100 <= u * lead_time_days AND order_qty > 0
