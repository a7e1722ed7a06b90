WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM stock_file)),
r AS (SELECT p.*, (delivery_date - order_date)::INT AS dd, s.lead_time_days AS lt FROM purchase_orders p LEFT JOIN s USING (sku_id)
      WHERE delivery_date BETWEEN (DATE '2026-06-15' - INTERVAL 90 DAY)::DATE AND DATE '2026-06-15'),
o AS (SELECT supplier_name, po_id, bool_and(coalesce(received_quantity >= ordered_quantity, false)) AS ok FROM r GROUP BY ALL),
f AS (SELECT supplier_name, count(*) AS orders, count_if(ok) AS ful FROM o GROUP BY 1),
l AS (SELECT supplier_name, sum(ordered_quantity - received_quantity) AS sh, sum(ordered_quantity) AS od, count(*) AS lines,
             sum(dd) AS sd, count_if(lt IS NOT NULL AND dd > lt) AS late, count(lt) AS known FROM r GROUP BY 1)
SELECT supplier_name, orders, (CASE WHEN (orders) = 0 THEN NULL ELSE sign(ful * 100) * sign(orders) * ((2 * abs(ful * 100) * 100 + abs(orders)) // (2 * abs(orders))) / 100.0 END) AS fill_rate_pct, (CASE WHEN (od) = 0 THEN NULL ELSE sign(sh * 100) * sign(od) * ((2 * abs(sh * 100) * 100 + abs(od)) // (2 * abs(od))) / 100.0 END) AS shortfall_pct,
       (CASE WHEN (lines) = 0 THEN NULL ELSE sign(sd) * sign(lines) * ((2 * abs(sd) * 100 + abs(lines)) // (2 * abs(lines))) / 100.0 END) AS mean_days, (CASE WHEN (known) = 0 THEN NULL ELSE sign(late * 100) * sign(known) * ((2 * abs(late * 100) * 100 + abs(known)) // (2 * abs(known))) / 100.0 END) AS late_share_pct
FROM f JOIN l USING (supplier_name)
