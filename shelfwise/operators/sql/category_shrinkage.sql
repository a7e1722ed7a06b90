WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM stock_file)),
r AS (SELECT p.*, s.category, s.unit_cost, s.product_name, p.expected_quantity - p.actual_quantity AS loss
      FROM period_counts p JOIN s USING (sku_id) WHERE period_end_date BETWEEN (DATE '2026-06-15' - INTERVAL 30 DAY)::DATE AND DATE '2026-06-15')

, g AS (SELECT category, sum(expected_quantity) AS e, sum(actual_quantity) AS a, sum(loss) AS l,
               sum(loss * unit_cost) AS val FROM r GROUP BY category),
h AS (SELECT *, (CASE WHEN (e) = 0 THEN NULL ELSE sign(l * 10000) * sign(e) * ((2 * abs(l * 10000) + abs(e)) // (2 * abs(e))) END) AS rc FROM g)
SELECT category, e AS expected_units, a AS actual_units, l AS units_lost, CAST(val AS DOUBLE) AS shrinkage_value_gbp,
       rc / 100.0 AS shrinkage_rate_pct,
       CASE WHEN rc < 100 THEN 'Acceptable (<1%)' WHEN rc < 200 THEN 'Monitor (1-2%)'
            WHEN rc < 300 THEN 'Investigate (2-3%)' ELSE 'Critical Action Required (>3%)' END AS shrinkage_flag
FROM h
