SELECT project_id, date_trunc('hour', timestamp) AS hour_start, count(*) AS entries,
       count(*) FILTER (is_error) AS errors, min(number) AS first_load, max(number) AS last_load
FROM (
    SELECT *, CASE WHEN ingestion_time >= '2024-04-14' THEN 3 WHEN ingestion_time >= '2024-04-08' THEN 2
                   WHEN ingestion_time >= '2024-04-01' THEN 1 ELSE 0 END AS number
    FROM logs
)
GROUP BY ALL
