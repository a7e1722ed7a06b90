SELECT 'category_shrinkage' AS report, (SELECT count(*) FROM (WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM stock_file)),
r AS (SELECT p.*, s.category, s.unit_cost, s.product_name, p.expected_quantity - p.actual_quantity AS loss
      FROM period_counts p JOIN s USING (sku_id) WHERE period_end_date BETWEEN (DATE '2026-06-15' - INTERVAL 30 DAY)::DATE AND DATE '2026-06-15')

, g AS (SELECT category, sum(expected_quantity) AS e, sum(actual_quantity) AS a, sum(loss) AS l,
               sum(loss * unit_cost) AS val FROM r GROUP BY category),
h AS (SELECT *, (CASE WHEN (e) = 0 THEN NULL ELSE sign(l * 10000) * sign(e) * ((2 * abs(l * 10000) + abs(e)) // (2 * abs(e))) END) AS rc FROM g)
SELECT category, e AS expected_units, a AS actual_units, l AS units_lost, CAST(val AS DOUBLE) AS shrinkage_value_gbp,
       rc / 100.0 AS shrinkage_rate_pct,
       CASE WHEN rc < 100 THEN 'Acceptable (<1%)' WHEN rc < 200 THEN 'Monitor (1-2%)'
            WHEN rc < 300 THEN 'Investigate (2-3%)' ELSE 'Critical Action Required (>3%)' END AS shrinkage_flag
FROM h) AS x) AS row_count
UNION ALL
SELECT 'location_shrinkage' AS report, (SELECT count(*) FROM (WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM stock_file)),
r AS (SELECT c.*, s.category, s.system_quantity, s.unit_cost, s.location, s.aisle,
             s.system_quantity - c.counted_quantity AS v
      FROM shelf_counts c JOIN s USING (sku_id) WHERE c.count_date BETWEEN DATE '2026-06-15' AND DATE '2026-06-15')

SELECT location, aisle, count(DISTINCT sku_id) AS total_skus, sum(v) AS total_variance,
       round(sum(CASE WHEN v > 0 THEN v ELSE 0 END * unit_cost), 2)::DOUBLE AS loss_value_gbp,
       (CASE WHEN (sum(system_quantity)) = 0 THEN NULL ELSE sign(sum(CASE WHEN v > 0 THEN v ELSE 0 END) * 100) * sign(sum(system_quantity)) * ((2 * abs(sum(CASE WHEN v > 0 THEN v ELSE 0 END) * 100) * 100 + abs(sum(system_quantity))) // (2 * abs(sum(system_quantity)))) / 100.0 END) AS location_shrinkage_pct
FROM r GROUP BY location, aisle HAVING sum(CASE WHEN v > 0 THEN v ELSE 0 END) > 0) AS x) AS row_count
UNION ALL
SELECT 'monthly_shrinkage_trend' AS report, (SELECT count(*) FROM (WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM stock_file)),
r AS (SELECT p.*, s.category, s.unit_cost, s.product_name, p.expected_quantity - p.actual_quantity AS loss
      FROM period_counts p JOIN s USING (sku_id) WHERE period_end_date <= DATE '2026-06-15')

, m AS (SELECT date_trunc('month', period_end_date)::DATE AS month, sum(loss) AS units_lost,
               sum(loss * unit_cost) AS val, (CASE WHEN (sum(expected_quantity)) = 0 THEN NULL ELSE sign(sum(loss) * 10000) * sign(sum(expected_quantity)) * ((2 * abs(sum(loss) * 10000) + abs(sum(expected_quantity))) // (2 * abs(sum(expected_quantity)))) END) AS rc
        FROM r GROUP BY 1)
SELECT month, units_lost, round(val, 2)::DOUBLE AS value_lost_gbp, rc / 100.0 AS shrinkage_rate_pct,
       lag(rc) OVER (ORDER BY month) / 100.0 AS prev_month_rate,
       (rc - lag(rc) OVER (ORDER BY month)) / 100.0 AS mom_change_pct
FROM m) AS x) AS row_count
UNION ALL
SELECT 'top_shrinkage_items' AS report, (SELECT count(*) FROM (WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM stock_file)),
r AS (SELECT p.*, s.category, s.unit_cost, s.product_name, p.expected_quantity - p.actual_quantity AS loss
      FROM period_counts p JOIN s USING (sku_id) WHERE period_end_date BETWEEN (DATE '2026-06-15' - INTERVAL 90 DAY)::DATE AND DATE '2026-06-15' AND expected_quantity - actual_quantity > 0)

SELECT sku_id, any_value(product_name) AS product_name, any_value(category) AS category,
       CAST(any_value(unit_cost) AS DOUBLE) AS unit_cost, sum(loss) AS total_units_lost,
       round(sum(loss * unit_cost), 2)::DOUBLE AS total_loss_value_gbp,
       (CASE WHEN (sum(expected_quantity)) = 0 THEN NULL ELSE sign(sum(loss) * 100) * sign(sum(expected_quantity)) * ((2 * abs(sum(loss) * 100) * 100 + abs(sum(expected_quantity))) // (2 * abs(sum(expected_quantity)))) / 100.0 END) AS item_shrinkage_rate_pct,
       count(DISTINCT period_end_date) AS periods_with_loss
FROM r GROUP BY sku_id ORDER BY sum(loss * unit_cost) DESC, sku_id LIMIT 20) AS x) AS row_count
UNION ALL
SELECT 'supplier_delivery_variance' AS report, (SELECT count(*) FROM (WITH r AS (SELECT *, ordered_quantity - received_quantity AS s FROM purchase_orders
           WHERE delivery_date BETWEEN (DATE '2026-06-15' - INTERVAL 90 DAY)::DATE AND DATE '2026-06-15')
SELECT supplier_name, count(DISTINCT po_id) AS total_orders, sum(ordered_quantity) AS total_ordered,
       sum(received_quantity) AS total_received, sum(s) AS total_shortfall,
       (CASE WHEN (sum(ordered_quantity)) = 0 THEN NULL ELSE sign(sum(s) * 100) * sign(sum(ordered_quantity)) * ((2 * abs(sum(s) * 100) * 100 + abs(sum(ordered_quantity))) // (2 * abs(sum(ordered_quantity)))) / 100.0 END) AS supplier_shortfall_pct,
       round(sum(s * unit_cost), 2)::DOUBLE AS shortfall_value_gbp
FROM r GROUP BY supplier_name HAVING sum(s) > 0) AS x) AS row_count
