SELECT trace_id, count(*) AS entries, count(*) FILTER (is_error) AS errors,
       count(DISTINCT span_id) AS spans, count(DISTINCT project_id) AS projects,
       min(timestamp) AS started_at,
       epoch_us(max(timestamp)) - epoch_us(min(timestamp)) AS duration_us,
       min(timestamp) FILTER (is_error) AS first_error_at,
       first(project_id ORDER BY timestamp, project_id NULLS LAST) FILTER (is_error) AS failed_project
FROM logs
WHERE trace_id <> ''
GROUP BY trace_id
