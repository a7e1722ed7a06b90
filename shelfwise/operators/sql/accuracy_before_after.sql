WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM stock_file)),
r AS (SELECT c.count_date, s.unit_cost, s.system_quantity - c.counted_quantity AS v,
             CASE WHEN c.count_date < DATE '2026-05-01' THEN 'before' ELSE 'after' END AS period
      FROM shelf_counts c JOIN s USING (sku_id) WHERE c.count_date <= DATE '2026-06-15'),
p AS (SELECT period, (CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(count_if(v = 0) * 10000) * sign(count(*)) * ((2 * abs(count_if(v = 0) * 10000) + abs(count(*))) // (2 * abs(count(*)))) END) AS acc,
             (CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(count_if(abs(v) > 5) * 10000) * sign(count(*)) * ((2 * abs(count_if(abs(v) > 5) * 10000) + abs(count(*))) // (2 * abs(count(*)))) END) AS crit FROM r GROUP BY period),
w AS (SELECT period, date_trunc('week', count_date) AS wk, sum(abs(v) * unit_cost) AS val FROM r GROUP BY ALL),
wa AS (SELECT period, (CASE WHEN (count(val)) = 0 THEN NULL ELSE sign(sum(CAST((val) * 100 AS HUGEINT))) * sign(count(val)) * ((2 * abs(sum(CAST((val) * 100 AS HUGEINT))) + abs(count(val))) // (2 * abs(count(val)))) END) AS avgw FROM w GROUP BY period),
m AS (SELECT 'accuracy_pct' AS metric, (SELECT acc FROM p WHERE period = 'before') AS b, (SELECT acc FROM p WHERE period = 'after') AS a
      UNION ALL SELECT 'critical_share_pct', (SELECT crit FROM p WHERE period = 'before'), (SELECT crit FROM p WHERE period = 'after')
      UNION ALL SELECT 'avg_weekly_variance_value_gbp', (SELECT avgw FROM wa WHERE period = 'before'), (SELECT avgw FROM wa WHERE period = 'after'))
SELECT metric, b / 100.0 AS before, a / 100.0 AS after,
       CASE WHEN b <> 0 THEN (CASE WHEN (b) = 0 THEN NULL ELSE sign((a - b) * 100) * sign(b) * ((2 * abs((a - b) * 100) * 10 + abs(b)) // (2 * abs(b))) / 10.0 END) END AS change_pct
FROM m
