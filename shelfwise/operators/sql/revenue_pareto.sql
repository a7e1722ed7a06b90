WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM stock_file)),
u AS (SELECT sku_id, sum(quantity_sold) AS q FROM till_sales WHERE sale_date BETWEEN (DATE '2026-06-15' - INTERVAL 90 DAY)::DATE AND DATE '2026-06-15' GROUP BY sku_id),
r AS (SELECT s.sku_id, CAST(coalesce(u.q, 0) AS BIGINT) * s.unit_cost AS rev FROM s LEFT JOIN u USING (sku_id)),
t AS (SELECT *, ntile(5) OVER (ORDER BY rev DESC, sku_id) AS quintile FROM r),
g AS (SELECT quintile, count(*) AS skus, sum(rev) AS rev FROM t GROUP BY quintile),
tot AS (SELECT sum(rev) AS total FROM r),
c AS (SELECT g.*, sum(rev) OVER (ORDER BY quintile) AS cum FROM g)
SELECT CAST(quintile AS INT) AS quintile, skus, CAST(rev AS DOUBLE) AS revenue_gbp,
       (CASE WHEN (CAST((total) * 100 AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((rev) * 100 AS HUGEINT) * 100) * sign(CAST((total) * 100 AS HUGEINT)) * ((2 * abs(CAST((rev) * 100 AS HUGEINT) * 100) * 100 + abs(CAST((total) * 100 AS HUGEINT))) // (2 * abs(CAST((total) * 100 AS HUGEINT)))) / 100.0 END) AS revenue_share_pct,
       (CASE WHEN (CAST((total) * 100 AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((cum) * 100 AS HUGEINT) * 100) * sign(CAST((total) * 100 AS HUGEINT)) * ((2 * abs(CAST((cum) * 100 AS HUGEINT) * 100) * 100 + abs(CAST((total) * 100 AS HUGEINT))) // (2 * abs(CAST((total) * 100 AS HUGEINT)))) / 100.0 END) AS cumulative_share_pct
FROM c, tot
