SELECT project_id, environment, cost_center, count(*) AS entries, count(*) FILTER (is_error) AS errors,
       max(timestamp) AS last_timestamp,
       first(severity ORDER BY timestamp DESC, id DESC) AS last_severity
FROM storable LEFT JOIN source_projects USING (project_id)
GROUP BY ALL
