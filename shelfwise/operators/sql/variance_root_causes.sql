WITH r AS (SELECT coalesce(lower(trim(cause)), 'unknown') AS cause, abs(variance_units) AS u
           FROM variance_causes WHERE count_date <= DATE '2026-06-15'),
g AS (SELECT cause, sum(u) AS variance_units FROM r GROUP BY cause)
SELECT cause, variance_units, (CASE WHEN ((SELECT sum(variance_units) FROM g)) = 0 THEN NULL ELSE sign(variance_units * 100) * sign((SELECT sum(variance_units) FROM g)) * ((2 * abs(variance_units * 100) * 10 + abs((SELECT sum(variance_units) FROM g))) // (2 * abs((SELECT sum(variance_units) FROM g)))) / 10.0 END) AS share_pct FROM g
