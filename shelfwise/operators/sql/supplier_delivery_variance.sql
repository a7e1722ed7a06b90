WITH r AS (SELECT *, ordered_quantity - received_quantity AS s FROM purchase_orders
           WHERE delivery_date BETWEEN (DATE '2026-06-15' - INTERVAL 90 DAY)::DATE AND DATE '2026-06-15')
SELECT supplier_name, count(DISTINCT po_id) AS total_orders, sum(ordered_quantity) AS total_ordered,
       sum(received_quantity) AS total_received, sum(s) AS total_shortfall,
       (CASE WHEN (sum(ordered_quantity)) = 0 THEN NULL ELSE sign(sum(s) * 100) * sign(sum(ordered_quantity)) * ((2 * abs(sum(s) * 100) * 100 + abs(sum(ordered_quantity))) // (2 * abs(sum(ordered_quantity)))) / 100.0 END) AS supplier_shortfall_pct,
       round(sum(s * unit_cost), 2)::DOUBLE AS shortfall_value_gbp
FROM r GROUP BY supplier_name HAVING sum(s) > 0
