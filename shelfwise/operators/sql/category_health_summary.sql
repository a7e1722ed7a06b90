WITH c AS (SELECT category, count(*) AS skus FROM (SELECT DISTINCT * FROM stock_file) GROUP BY 1),
a AS (WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM stock_file)),
r AS (SELECT c.*, s.category, s.system_quantity, s.unit_cost, s.location, s.aisle,
             s.system_quantity - c.counted_quantity AS v
      FROM shelf_counts c JOIN s USING (sku_id) WHERE c.count_date BETWEEN DATE '2026-06-15' AND DATE '2026-06-15')

SELECT category, count(*) AS total_skus, (CASE WHEN (count(v)) = 0 THEN NULL ELSE sign(sum(abs(v))) * sign(count(v)) * ((2 * abs(sum(abs(v))) * 10 + abs(count(v))) // (2 * abs(count(v)))) / 10.0 END) AS avg_variance,
       (CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(count_if(v = 0) * 100) * sign(count(*)) * ((2 * abs(count_if(v = 0) * 100) * 10 + abs(count(*))) // (2 * abs(count(*)))) / 10.0 END) AS category_accuracy_pct,
       CAST(sum(abs(v) * unit_cost) AS DOUBLE) AS total_variance_value_gbp
FROM r GROUP BY category),
sh AS (WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM stock_file)),
r AS (SELECT p.*, s.category, s.unit_cost, s.product_name, p.expected_quantity - p.actual_quantity AS loss
      FROM period_counts p JOIN s USING (sku_id) WHERE period_end_date BETWEEN (DATE '2026-06-15' - INTERVAL 30 DAY)::DATE AND DATE '2026-06-15')

, g AS (SELECT category, sum(expected_quantity) AS e, sum(actual_quantity) AS a, sum(loss) AS l,
               sum(loss * unit_cost) AS val FROM r GROUP BY category),
h AS (SELECT *, (CASE WHEN (e) = 0 THEN NULL ELSE sign(l * 10000) * sign(e) * ((2 * abs(l * 10000) + abs(e)) // (2 * abs(e))) END) AS rc FROM g)
SELECT category, e AS expected_units, a AS actual_units, l AS units_lost, CAST(val AS DOUBLE) AS shrinkage_value_gbp,
       rc / 100.0 AS shrinkage_rate_pct,
       CASE WHEN rc < 100 THEN 'Acceptable (<1%)' WHEN rc < 200 THEN 'Monitor (1-2%)'
            WHEN rc < 300 THEN 'Investigate (2-3%)' ELSE 'Critical Action Required (>3%)' END AS shrinkage_flag
FROM h),
tu AS (WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM stock_file)),
sa AS (SELECT sku_id, sum(quantity_sold) AS units, sum(quantity_sold * unit_cost) AS cogs FROM till_sales
       WHERE sale_date BETWEEN (DATE '2026-06-15' - INTERVAL 90 DAY)::DATE AND DATE '2026-06-15' GROUP BY sku_id),
sn AS (SELECT sku_id, sum(quantity_on_hand) AS sq, count(quantity_on_hand) AS cq, count(*) AS m
       FROM stock_snapshots WHERE snapshot_date <= DATE '2026-06-15' GROUP BY sku_id),
j AS (SELECT s.sku_id, s.product_name, s.category, sa.units * 1 AS units, sa.cogs * 1 AS cogs,
             CAST((sa.cogs) * 100 AS HUGEINT) * 1 AS cp, CAST((s.unit_cost) * 100 AS HUGEINT) * sn.sq AS inv, sn.cq
      FROM s JOIN sa USING (sku_id) JOIN sn USING (sku_id))

, lt AS (SELECT sku_id, arg_max(quantity_on_hand, (snapshot_date, quantity_on_hand)) AS q FROM stock_snapshots
         WHERE snapshot_date <= DATE '2026-06-15' AND quantity_on_hand IS NOT NULL GROUP BY sku_id),
t AS (SELECT j.category, CASE WHEN inv <> 0 THEN (CASE WHEN (inv) = 0 THEN NULL ELSE sign(cp * cq * 1000000) * sign(inv) * ((2 * abs(cp * cq * 1000000) + abs(inv)) // (2 * abs(inv))) END) END AS t6, lt.q * s.unit_cost AS val
      FROM j JOIN s USING (sku_id) LEFT JOIN lt USING (sku_id))
SELECT category, count(*) AS total_skus, (CASE WHEN (count(t6) * 1000000) = 0 THEN NULL ELSE sign(sum(t6)) * sign(count(t6) * 1000000) * ((2 * abs(sum(t6)) * 100 + abs(count(t6) * 1000000)) // (2 * abs(count(t6) * 1000000))) / 100.0 END) AS avg_turnover_rate,
       count_if(t6 < 1000000) AS dead_stock_sku_count, CAST(sum(CASE WHEN t6 < 1000000 THEN val END) AS DOUBLE) AS dead_stock_value_gbp
FROM t GROUP BY category),
ep AS (SELECT s.category, count(*) AS n FROM (WITH d AS (SELECT sku_id, snapshot_date FROM stock_snapshots
           WHERE snapshot_date BETWEEN (DATE '2026-06-15' - INTERVAL 90 DAY)::DATE AND DATE '2026-06-15' GROUP BY ALL
           HAVING count(quantity_on_hand) > 0 AND max(quantity_on_hand) = 0 AND min(quantity_on_hand) = 0),
i AS (SELECT *, snapshot_date - CAST(row_number() OVER (PARTITION BY sku_id ORDER BY snapshot_date) AS INT) AS grp FROM d)
SELECT sku_id, min(snapshot_date) AS start_date, max(snapshot_date) AS end_date,
       (max(snapshot_date) - min(snapshot_date) + 1)::INT AS days_out, max(snapshot_date) = DATE '2026-06-15' AS is_open
FROM i GROUP BY sku_id, grp) AS e JOIN (SELECT DISTINCT * FROM stock_file) AS s USING (sku_id) GROUP BY 1),
ds AS (SELECT category, count(*) AS n FROM (WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM stock_file)),
ls AS (SELECT sku_id, max(sale_date) AS last_sale FROM till_sales WHERE sale_date <= DATE '2026-06-15' GROUP BY sku_id),
sn AS (SELECT sku_id, quantity_on_hand FROM stock_snapshots WHERE snapshot_date = DATE '2026-06-15' AND quantity_on_hand > 0)
SELECT s.sku_id, product_name, category, date_added, (DATE '2026-06-15' - date_added)::INT AS days_in_store, quantity_on_hand,
       CAST(quantity_on_hand * unit_cost AS DOUBLE) AS stock_value_gbp, coalesce(last_sale, date_added) AS last_sale_date,
       (DATE '2026-06-15' - coalesce(last_sale, date_added))::INT AS days_since_last_sale
FROM s JOIN sn USING (sku_id) LEFT JOIN ls USING (sku_id)
WHERE last_sale IS NULL OR last_sale < (DATE '2026-06-15' - INTERVAL 90 DAY)::DATE) AS x GROUP BY 1)
SELECT c.category, c.skus, a.category_accuracy_pct, sh.shrinkage_rate_pct, tu.avg_turnover_rate,
       coalesce(ep.n, 0) AS stockout_episodes, coalesce(ds.n, 0) AS dead_stock_rows
FROM c LEFT JOIN a USING (category) LEFT JOIN sh USING (category) LEFT JOIN tu USING (category)
     LEFT JOIN ep USING (category) LEFT JOIN ds USING (category)
