SELECT e.project_id, e.minute AS window_start, errors, sampled_at, reading AS cpu_load
FROM (
    SELECT project_id, minute, count(*) AS errors
    FROM logs WHERE is_error AND project_id IS NOT NULL GROUP BY ALL
) e
LEFT JOIN (SELECT * FROM readings WHERE metric = 'cpu_load') r
    ON r.project_id = e.project_id
   AND sampled_at < e.minute + INTERVAL 1 MINUTE AND sampled_at >= e.minute - INTERVAL 9 MINUTES
QUALIFY row_number() OVER (PARTITION BY e.project_id, e.minute ORDER BY sampled_at DESC, reading DESC) = 1
