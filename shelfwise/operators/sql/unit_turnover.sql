WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM stock_file)),
sa AS (SELECT sku_id, sum(quantity_sold) AS units, sum(quantity_sold * unit_cost) AS cogs FROM till_sales
       WHERE sale_date BETWEEN (DATE '2026-06-15' - INTERVAL 90 DAY)::DATE AND DATE '2026-06-15' GROUP BY sku_id),
sn AS (SELECT sku_id, sum(quantity_on_hand) AS sq, count(quantity_on_hand) AS cq, count(*) AS m
       FROM stock_snapshots WHERE snapshot_date BETWEEN (DATE '2026-06-15' - INTERVAL 90 DAY)::DATE AND DATE '2026-06-15' GROUP BY sku_id),
j AS (SELECT s.sku_id, s.product_name, s.category, sa.units * 1 AS units, sa.cogs * 1 AS cogs,
             CAST((sa.cogs) * 100 AS HUGEINT) * 1 AS cp, CAST((s.unit_cost) * 100 AS HUGEINT) * sn.sq AS inv, sn.cq
      FROM s JOIN sa USING (sku_id) JOIN sn USING (sku_id))

SELECT sku_id, category, units AS units_sold, (CASE WHEN (cq) = 0 THEN NULL ELSE sign(inv_q) * sign(cq) * ((2 * abs(inv_q) * 100 + abs(cq)) // (2 * abs(cq))) / 100.0 END) AS avg_units_on_hand,
       (CASE WHEN (inv_q) = 0 THEN NULL ELSE sign(units * cq) * sign(inv_q) * ((2 * abs(units * cq) * 100 + abs(inv_q)) // (2 * abs(inv_q))) / 100.0 END) AS unit_turnover
FROM (SELECT j.*, sn.sq AS inv_q FROM j JOIN sn USING (sku_id))
