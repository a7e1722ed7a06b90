WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM stock_file)),
sa AS (SELECT sku_id, sum(quantity_sold) AS units, sum(quantity_sold * unit_cost) AS cogs FROM till_sales
       WHERE sale_date BETWEEN (DATE '2026-06-15' - INTERVAL 90 DAY)::DATE AND DATE '2026-06-15' GROUP BY sku_id),
sn AS (SELECT sku_id, sum(quantity_on_hand) AS sq, count(quantity_on_hand) AS cq, count(*) AS m
       FROM stock_snapshots WHERE snapshot_date <= DATE '2026-06-15' GROUP BY sku_id),
j AS (SELECT s.sku_id, s.product_name, s.category, sa.units * 1 AS units, sa.cogs * 1 AS cogs,
             CAST((sa.cogs) * 100 AS HUGEINT) * 1 AS cp, CAST((s.unit_cost) * 100 AS HUGEINT) * sn.sq AS inv, sn.cq
      FROM s JOIN sa USING (sku_id) JOIN sn USING (sku_id))

SELECT sku_id, product_name, category, CAST(cogs AS DOUBLE) AS cogs, (CASE WHEN (cq * 100) = 0 THEN NULL ELSE sign(inv) * sign(cq * 100) * ((2 * abs(inv) * 1000000 + abs(cq * 100)) // (2 * abs(cq * 100))) / 1000000.0 END) AS avg_inventory_value,
       (CASE WHEN (inv) = 0 THEN NULL ELSE sign(cp * cq) * sign(inv) * ((2 * abs(cp * cq) * 1000000 + abs(inv)) // (2 * abs(inv))) / 1000000.0 END) AS turnover_rate, (CASE WHEN (cq * cp) = 0 THEN NULL ELSE sign(inv * 365) * sign(cq * cp) * ((2 * abs(inv * 365) * 1000000 + abs(cq * cp)) // (2 * abs(cq * cp))) / 1000000.0 END) AS days_sales_inventory,
       CASE WHEN inv > 0 AND cp * cq >= 12 * inv THEN 'Fast Mover' WHEN inv > 0 AND cp * cq >= 4 * inv THEN 'Normal'
            WHEN inv > 0 AND cp * cq >= inv THEN 'Slow Mover' ELSE 'Dead Stock' END AS stock_classification
FROM j
