WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM stock_file)),
sn AS (SELECT sku_id, sum(quantity_on_hand) AS sq, count(quantity_on_hand) AS cq FROM stock_snapshots
       WHERE snapshot_date BETWEEN (DATE '2026-06-15' - INTERVAL 90 DAY)::DATE AND DATE '2026-06-15' GROUP BY 1 HAVING count(quantity_on_hand) > 0),
sa AS (SELECT sku_id, sum(quantity_sold * unit_cost) AS cogs FROM till_sales WHERE sale_date BETWEEN (DATE '2026-06-15' - INTERVAL 90 DAY)::DATE AND DATE '2026-06-15' GROUP BY 1),
p AS (SELECT s.category, (CASE WHEN (sn.cq) = 0 THEN NULL ELSE sign(CAST((s.unit_cost) * 100 AS HUGEINT) * sn.sq * 1000000000000) * sign(sn.cq) * ((2 * abs(CAST((s.unit_cost) * 100 AS HUGEINT) * sn.sq * 1000000000000) + abs(sn.cq)) // (2 * abs(sn.cq))) END) AS inv12, coalesce(sa.cogs, 0) AS cogs
      FROM s JOIN sn USING (sku_id) LEFT JOIN sa USING (sku_id)),
g AS (SELECT category, count(*) AS skus, sum(inv12) AS inv12, sum(cogs) AS cogs FROM p GROUP BY 1),
h AS (SELECT *, CASE WHEN cogs <> 0 THEN (CASE WHEN (CAST((cogs) * 100 AS HUGEINT) * 1000000000000) = 0 THEN NULL ELSE sign(inv12 * 365) * sign(CAST((cogs) * 100 AS HUGEINT) * 1000000000000) * ((2 * abs(inv12 * 365) + abs(CAST((cogs) * 100 AS HUGEINT) * 1000000000000)) // (2 * abs(CAST((cogs) * 100 AS HUGEINT) * 1000000000000))) END) END AS dsi FROM g)
SELECT category, skus, (CASE WHEN (100000000000000) = 0 THEN NULL ELSE sign(inv12) * sign(100000000000000) * ((2 * abs(inv12) * 100 + abs(100000000000000)) // (2 * abs(100000000000000))) / 100.0 END) AS inventory_value_gbp, CAST(cogs AS DOUBLE) AS cogs_gbp,
       dsi, coalesce(dsi > 180, true) AS range_review
FROM h
