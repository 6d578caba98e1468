SELECT project_id, window_start, window_start + INTERVAL 5 MINUTES AS window_end,
       count(DISTINCT id) AS total, count(DISTINCT id) FILTER (is_error) AS errors,
       errors / total AS rate
FROM (SELECT *, date_trunc('minute', timestamp) - to_minutes(unnest(range(5))) AS window_start FROM timely)
GROUP BY project_id, window_start
