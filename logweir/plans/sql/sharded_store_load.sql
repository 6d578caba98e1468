SELECT shard, log_date, count(*) AS entries, count(DISTINCT project_id) AS projects,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM logs
GROUP BY ALL
