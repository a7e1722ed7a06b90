WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM stock_file)),
r AS (SELECT p.*, s.category, s.unit_cost, s.product_name, p.expected_quantity - p.actual_quantity AS loss
      FROM period_counts p JOIN s USING (sku_id) WHERE period_end_date BETWEEN (DATE '2026-06-15' - INTERVAL 90 DAY)::DATE AND DATE '2026-06-15' AND expected_quantity - actual_quantity > 0)

SELECT sku_id, any_value(product_name) AS product_name, any_value(category) AS category,
       CAST(any_value(unit_cost) AS DOUBLE) AS unit_cost, sum(loss) AS total_units_lost,
       round(sum(loss * unit_cost), 2)::DOUBLE AS total_loss_value_gbp,
       (CASE WHEN (sum(expected_quantity)) = 0 THEN NULL ELSE sign(sum(loss) * 100) * sign(sum(expected_quantity)) * ((2 * abs(sum(loss) * 100) * 100 + abs(sum(expected_quantity))) // (2 * abs(sum(expected_quantity)))) / 100.0 END) AS item_shrinkage_rate_pct,
       count(DISTINCT period_end_date) AS periods_with_loss
FROM r GROUP BY sku_id ORDER BY sum(loss * unit_cost) DESC, sku_id LIMIT 20
