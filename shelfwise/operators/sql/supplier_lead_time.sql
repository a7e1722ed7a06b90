WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM stock_file)),
r AS (SELECT p.supplier_name, (p.delivery_date - p.order_date)::INT AS dd, s.lead_time_days AS lt
      FROM purchase_orders p LEFT JOIN s USING (sku_id) WHERE p.delivery_date BETWEEN (DATE '2026-06-15' - INTERVAL 90 DAY)::DATE AND DATE '2026-06-15')
SELECT supplier_name, count(*) AS lines, (CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(sum(dd)) * sign(count(*)) * ((2 * abs(sum(dd)) * 100 + abs(count(*))) // (2 * abs(count(*)))) / 100.0 END) AS mean_days,
       median(dd)::DOUBLE AS median_days, max(dd) AS max_days,
       (CASE WHEN (count(lt)) = 0 THEN NULL ELSE sign(count_if(lt IS NOT NULL AND dd > lt) * 100) * sign(count(lt)) * ((2 * abs(count_if(lt IS NOT NULL AND dd > lt) * 100) * 100 + abs(count(lt))) // (2 * abs(count(lt)))) / 100.0 END) AS late_share_pct
FROM r GROUP BY supplier_name
