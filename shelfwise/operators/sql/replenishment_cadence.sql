WITH wd AS (SELECT CAST(range + 1 AS INT) AS weekday FROM range(7)),
r AS (SELECT isodow(delivery_date) AS weekday, sum(received_quantity) AS u FROM purchase_orders
      WHERE delivery_date BETWEEN (DATE '2026-06-15' - INTERVAL 90 DAY)::DATE AND DATE '2026-06-15' GROUP BY 1),
so AS (SELECT isodow(sale_date) AS weekday, sum(quantity_sold) AS u FROM till_sales
       WHERE sale_date BETWEEN (DATE '2026-06-15' - INTERVAL 90 DAY)::DATE AND DATE '2026-06-15' GROUP BY 1),
j AS (SELECT wd.weekday, coalesce(r.u, 0) AS ur, coalesce(so.u, 0) AS us FROM wd LEFT JOIN r USING (weekday) LEFT JOIN so USING (weekday)),
k AS (SELECT *, (CASE WHEN (sum(ur) OVER ()) = 0 THEN NULL ELSE sign(ur * 10000) * sign(sum(ur) OVER ()) * ((2 * abs(ur * 10000) + abs(sum(ur) OVER ())) // (2 * abs(sum(ur) OVER ()))) END) AS rc, (CASE WHEN (sum(us) OVER ()) = 0 THEN NULL ELSE sign(us * 10000) * sign(sum(us) OVER ()) * ((2 * abs(us * 10000) + abs(sum(us) OVER ())) // (2 * abs(sum(us) OVER ()))) END) AS sc FROM j)
SELECT weekday, CAST(ur AS BIGINT) AS units_received, CAST(us AS BIGINT) AS units_sold, rc / 100.0 AS received_share_pct,
       sc / 100.0 AS sold_share_pct, (sc - rc) / 100.0 AS gap_pct
FROM k
