WITH r AS (SELECT *, ordered_quantity - received_quantity AS sh FROM purchase_orders WHERE delivery_date BETWEEN (DATE '2026-06-15' - INTERVAL 90 DAY)::DATE AND DATE '2026-06-15'),
g AS (SELECT supplier_name, sum(sh) AS total_shortfall FROM r GROUP BY 1 HAVING sum(sh) > 0),
n AS (SELECT sum(expected_quantity - actual_quantity) AS net FROM period_counts WHERE period_end_date BETWEEN (DATE '2026-06-15' - INTERVAL 90 DAY)::DATE AND DATE '2026-06-15')
SELECT supplier_name, total_shortfall, net AS net_loss_units,
       CASE WHEN net > 0 THEN (CASE WHEN (net) = 0 THEN NULL ELSE sign(total_shortfall * 100) * sign(net) * ((2 * abs(total_shortfall * 100) * 100 + abs(net)) // (2 * abs(net))) / 100.0 END) END AS share_pct,
       row_number() OVER (ORDER BY total_shortfall DESC, supplier_name) <= 2 AS is_top2
FROM g, n
