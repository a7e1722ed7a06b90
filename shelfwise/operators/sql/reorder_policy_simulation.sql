WITH RECURSIVE t AS (SELECT sku_id, sale_date, coalesce(sum(quantity_sold), 0)::BIGINT AS units FROM till_sales
      WHERE sale_date BETWEEN DATE '2025-12-17' AND DATE '2026-06-15' GROUP BY ALL),
v AS (SELECT sku_id, floor((2 * sum(units) * 100 + 90) / 180)::BIGINT AS u FROM t WHERE sale_date <= DATE '2026-03-17' GROUP BY sku_id),
h AS (SELECT sku_id, max(quantity_on_hand)::BIGINT AS opening FROM stock_snapshots
      WHERE snapshot_date = DATE '2026-03-17' GROUP BY sku_id HAVING max(quantity_on_hand) IS NOT NULL),
s AS (SELECT DISTINCT sku_id, lead_time_days::BIGINT AS lead_days, opening, coalesce(u, 0) AS u
      FROM stock_file JOIN h USING (sku_id) LEFT JOIN v USING (sku_id) WHERE lead_time_days IS NOT NULL),
a AS (SELECT s.*, n, coalesce(units, 0) AS units FROM s CROSS JOIN range(1, 91) AS r(n)
      LEFT JOIN t ON t.sku_id = s.sku_id AND t.sale_date = DATE '2026-03-17' + n::INT),
sim AS (
  SELECT sku_id, 0::BIGINT AS n, opening AS left_over, NULL::BIGINT AS due, 0::BIGINT AS ordered, 0::BIGINT AS lost, 0::BIGINT AS placed FROM s
  UNION ALL
  SELECT sku_id, n, left_over, CASE WHEN qty > 0 THEN n + greatest(lead_days, 1) ELSE still_due END,
         CASE WHEN qty > 0 THEN qty ELSE ordered END, units - sold, (qty > 0)::BIGINT
  FROM (SELECT *, CASE WHEN still_due IS NULL AND left_over * 100 <= u * lead_days
                       THEN round((30 * u)::DECIMAL(18,2) / 100 - left_over, 0)::BIGINT ELSE 0 END AS qty
        FROM (SELECT *, held - sold AS left_over
              FROM (SELECT *, least(held, units) AS sold
                    FROM (SELECT a.*, sim.ordered, CASE WHEN due = a.n THEN NULL ELSE due END AS still_due,
                                 left_over + CASE WHEN due = a.n THEN ordered ELSE 0 END AS held
                          FROM sim JOIN a ON a.sku_id = sim.sku_id AND a.n = sim.n + 1))))),
o AS (SELECT sku_id, count(*) AS days_out FROM (
        SELECT sku_id FROM stock_snapshots WHERE snapshot_date BETWEEN DATE '2026-03-18' AND DATE '2026-06-15'
        GROUP BY sku_id, snapshot_date HAVING count(quantity_on_hand) > 0 AND max(quantity_on_hand) = 0 AND min(quantity_on_hand) = 0)
      GROUP BY sku_id)
SELECT sku_id, sum(units)::BIGINT AS demand_units, sum(lost)::BIGINT AS lost_units, sum(placed)::BIGINT AS orders_placed,
       count(*) FILTER (left_over = 0) AS simulated_days_out, coalesce(any_value(days_out), 0) AS actual_days_out
FROM sim JOIN a USING (sku_id, n) LEFT JOIN o USING (sku_id) GROUP BY sku_id
