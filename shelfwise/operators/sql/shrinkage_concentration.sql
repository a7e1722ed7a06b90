WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM stock_file)),
r AS (SELECT c.*, s.category, s.system_quantity, s.unit_cost, s.location, s.aisle,
             s.system_quantity - c.counted_quantity AS v
      FROM shelf_counts c JOIN s USING (sku_id) WHERE c.count_date BETWEEN DATE '2026-06-15' AND DATE '2026-06-15')

, g AS (SELECT location, aisle, round(sum(CASE WHEN v > 0 THEN v ELSE 0 END * unit_cost), 2) AS loss FROM r
        GROUP BY ALL HAVING sum(CASE WHEN v > 0 THEN v ELSE 0 END) > 0),
k AS (SELECT location, aisle, count(*) AS n FROM s GROUP BY ALL),
tl AS (SELECT sum(loss) AS total_loss FROM g),
ts AS (SELECT count(*) AS total_skus FROM s),
c AS (SELECT g.*, sum(loss) OVER (ORDER BY loss DESC, location ASC NULLS FIRST, aisle ASC NULLS FIRST
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM g)
SELECT c.location, c.aisle, CAST(c.loss AS DOUBLE) AS loss_value_gbp, (CASE WHEN (CAST((total_loss) * 100 AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((c.loss) * 100 AS HUGEINT) * 100) * sign(CAST((total_loss) * 100 AS HUGEINT)) * ((2 * abs(CAST((c.loss) * 100 AS HUGEINT) * 100) * 100 + abs(CAST((total_loss) * 100 AS HUGEINT))) // (2 * abs(CAST((total_loss) * 100 AS HUGEINT)))) / 100.0 END) AS loss_share_pct,
       (CASE WHEN (total_skus) = 0 THEN NULL ELSE sign(k.n * 100) * sign(total_skus) * ((2 * abs(k.n * 100) * 100 + abs(total_skus)) // (2 * abs(total_skus))) / 100.0 END) AS sku_share_pct, (CASE WHEN (CAST((total_loss) * 100 AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((c.cum) * 100 AS HUGEINT) * 100) * sign(CAST((total_loss) * 100 AS HUGEINT)) * ((2 * abs(CAST((c.cum) * 100 AS HUGEINT) * 100) * 100 + abs(CAST((total_loss) * 100 AS HUGEINT))) // (2 * abs(CAST((total_loss) * 100 AS HUGEINT)))) / 100.0 END) AS cumulative_loss_share_pct
FROM c LEFT JOIN k ON c.location IS NOT DISTINCT FROM k.location AND c.aisle IS NOT DISTINCT FROM k.aisle, tl, ts
