SELECT staff_id, date_trunc('hour', event_ts) AS window_start, count(*) AS tasks, sum(units) AS units,
       count_if(is_error) AS errors
FROM staff_activity GROUP BY ALL
