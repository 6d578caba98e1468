SELECT project_id, minute AS window_start, minute + INTERVAL 1 MINUTE AS window_end,
       count(*) FILTER (is_error) AS errors, count(*) AS total, errors / total AS rate
FROM logs
GROUP BY project_id, minute
