SELECT project_id, resource_type, severity,
       (('0x' || left(md5(coalesce(project_id, '')), 8))::BIGINT % 4 + 1)::INT AS shard,
       count(*) AS entries,
       max(timestamp) AS last_timestamp
FROM (
    SELECT project_id, resource_type, severity, timestamp FROM lines WHERE routed
    UNION ALL
    SELECT project_id, 'cloud_run_revision', coalesce(log_level, 'INFO'), logged_at FROM app_records
)
WHERE timestamp IS NOT NULL
GROUP BY ALL
