SELECT range_name, shard, severity,
       count(*) AS entries,
       count(DISTINCT project_id) AS projects,
       min(timestamp) AS first_timestamp,
       max(timestamp) AS last_timestamp
FROM (
    SELECT 'all' AS range_name, * FROM logs
    UNION ALL
    SELECT 'recent', * FROM logs WHERE timestamp >= '2024-04-14 23:00:00'
    UNION ALL
    SELECT 'week', * FROM logs
    WHERE timestamp >= '2024-03-28 18:30:00' AND timestamp < '2024-04-04 18:30:00'
)
GROUP BY ALL
