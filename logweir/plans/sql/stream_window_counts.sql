SELECT resource_type, date_trunc('minute', timestamp) AS window_start,
       window_start + INTERVAL 1 MINUTE AS window_end, count(*) AS entries
FROM timely
GROUP BY resource_type, window_start
