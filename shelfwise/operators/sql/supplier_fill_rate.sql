WITH o AS (SELECT supplier_name, po_id, bool_and(coalesce(received_quantity >= ordered_quantity, false)) AS ok
           FROM purchase_orders WHERE delivery_date BETWEEN (DATE '2026-06-15' - INTERVAL 90 DAY)::DATE AND DATE '2026-06-15' GROUP BY ALL)
SELECT supplier_name, count(*) AS orders, count_if(ok) AS fulfilled_orders,
       (CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(count_if(ok) * 100) * sign(count(*)) * ((2 * abs(count_if(ok) * 100) * 100 + abs(count(*))) // (2 * abs(count(*)))) / 100.0 END) AS fill_rate_pct FROM o GROUP BY supplier_name
