WITH h AS (SELECT staff_id, count(*) AS tasks, sum(units) AS units, count_if(is_error) AS errors
           FROM staff_activity GROUP BY staff_id, date_trunc('hour', event_ts)),
g AS (SELECT staff_id, sum(tasks) AS tasks, coalesce(sum(units), 0) AS units, count(*) AS active_hours,
             sum(errors) AS errors FROM h GROUP BY staff_id)
SELECT staff_id, tasks, units, active_hours, (CASE WHEN (active_hours) = 0 THEN NULL ELSE sign(units) * sign(active_hours) * ((2 * abs(units) * 100 + abs(active_hours)) // (2 * abs(active_hours))) / 100.0 END) AS units_per_hour,
       (CASE WHEN (tasks) = 0 THEN NULL ELSE sign(errors * 100) * sign(tasks) * ((2 * abs(errors * 100) * 100 + abs(tasks)) // (2 * abs(tasks))) / 100.0 END) AS error_rate_pct FROM g
