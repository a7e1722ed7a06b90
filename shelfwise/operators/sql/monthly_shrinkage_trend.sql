WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM stock_file)),
r AS (SELECT p.*, s.category, s.unit_cost, s.product_name, p.expected_quantity - p.actual_quantity AS loss
      FROM period_counts p JOIN s USING (sku_id) WHERE period_end_date <= DATE '2026-06-15')

, m AS (SELECT date_trunc('month', period_end_date)::DATE AS month, sum(loss) AS units_lost,
               sum(loss * unit_cost) AS val, (CASE WHEN (sum(expected_quantity)) = 0 THEN NULL ELSE sign(sum(loss) * 10000) * sign(sum(expected_quantity)) * ((2 * abs(sum(loss) * 10000) + abs(sum(expected_quantity))) // (2 * abs(sum(expected_quantity)))) END) AS rc
        FROM r GROUP BY 1)
SELECT month, units_lost, round(val, 2)::DOUBLE AS value_lost_gbp, rc / 100.0 AS shrinkage_rate_pct,
       lag(rc) OVER (ORDER BY month) / 100.0 AS prev_month_rate,
       (rc - lag(rc) OVER (ORDER BY month)) / 100.0 AS mom_change_pct
FROM m
