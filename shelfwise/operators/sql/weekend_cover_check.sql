WITH s AS (SELECT DISTINCT sku_id, product_name, category, unit_cost FROM stock_file),
c AS (SELECT sku_id, sum(quantity_sold * unit_cost) AS cogs FROM till_sales
      WHERE sale_date BETWEEN DATE '2026-06-10' - 90 AND DATE '2026-06-10' GROUP BY sku_id),
a AS (SELECT sku_id, sum(quantity_on_hand) AS q, count(quantity_on_hand) AS n FROM stock_snapshots
      WHERE snapshot_date BETWEEN DATE '2026-06-10' - 90 AND DATE '2026-06-10' GROUP BY sku_id),
fast AS (SELECT s.* FROM s JOIN c USING (sku_id) JOIN a USING (sku_id)
         WHERE q <> 0 AND round((cogs * n)::DECIMAL(30,6) / (q * unit_cost), 2) >= 12),
h AS (SELECT sku_id, max(quantity_on_hand) AS on_hand FROM stock_snapshots WHERE snapshot_date = DATE '2026-06-10' GROUP BY sku_id),
-- Thursday to Sunday: one row per SKU and day ahead, with the sum over the 12 same weekdays before
w AS (SELECT sku_id, d, coalesce(sum(quantity_sold) FILTER (sale_date < DATE '2026-06-10' AND sale_date >= DATE '2026-06-10' + d - 84
             AND (DATE '2026-06-10' + d - sale_date) % 7 = 0), 0) AS units
      FROM till_sales CROSS JOIN (SELECT unnest([1, 2, 3, 4]) AS d) GROUP BY ALL),
x AS (SELECT sku_id, d, sum(units) OVER (PARTITION BY sku_id ORDER BY d) AS so_far, sum(units) OVER (PARTITION BY sku_id) AS total FROM w)
SELECT sku_id, product_name, category, DATE '2026-06-10', on_hand, round(total::DECIMAL(18,6) / 12, 2),
       DATE '2026-06-10' + min(d) FILTER (so_far > on_hand * 12), ceil((total - on_hand * 12) / 12)::BIGINT
FROM fast JOIN h USING (sku_id) JOIN x USING (sku_id)
WHERE on_hand * 12 < total
GROUP BY sku_id, product_name, category, on_hand, total
