SELECT project_id, coalesce(entries, 0) AS entries, last_seen, coalesce(sinks, 0) AS sinks,
       CASE WHEN registered IS NULL THEN 'unregistered' WHEN last_seen IS NULL THEN 'never_seen'
            WHEN last_seen < '2024-04-08' THEN 'stale' ELSE 'active' END AS status
FROM (SELECT project_id, count(*) AS entries, max(timestamp) AS last_seen FROM logs GROUP BY ALL)
FULL JOIN (SELECT project_id, true AS registered FROM source_projects) USING (project_id)
LEFT JOIN (SELECT source_project AS project_id, count(*) AS sinks FROM log_sinks GROUP BY ALL)
    USING (project_id)
WHERE project_id IS NOT NULL
