SELECT minute AS window_start, minute + INTERVAL 1 MINUTE AS window_end, count(*) AS entries
FROM logs
WHERE resource_type = 'gcs_bucket'
GROUP BY ALL
