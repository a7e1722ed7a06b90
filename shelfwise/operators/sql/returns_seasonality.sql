WITH m AS (SELECT year(return_date) AS y, month(return_date) AS mo, sum(quantity_returned) AS t FROM stock_returns
           WHERE return_date <= DATE '2026-06-15' GROUP BY ALL),
g AS (SELECT mo, sum(t) AS s, count(*) AS n FROM m GROUP BY mo),
a AS (SELECT sum(t) AS big_s, count(*) AS big_n FROM m)
SELECT CAST(mo AS INT) AS month_of_year, (CASE WHEN (n) = 0 THEN NULL ELSE sign(s) * sign(n) * ((2 * abs(s) * 100 + abs(n)) // (2 * abs(n))) / 100.0 END) AS avg_monthly_units,
       (CASE WHEN (n * big_s) = 0 THEN NULL ELSE sign((s * big_n - big_s * n) * 100) * sign(n * big_s) * ((2 * abs((s * big_n - big_s * n) * 100) * 100 + abs(n * big_s)) // (2 * abs(n * big_s))) / 100.0 END) AS pct_above_mean
FROM g, a
