SELECT outage_id, r.project_id,
       count(timestamp) AS entries,
       count(*) FILTER (is_error) AS errors,
       count(DISTINCT nullif(trace_id, '')) FILTER (is_error) AS failed_traces,
       count(DISTINCT tenant) FILTER (is_error) AS tenants,
       min(timestamp) FILTER (is_error) AS first_error_at
FROM outage_reports r
LEFT JOIN labelled l
    ON l.project_id = r.project_id
   AND timestamp >= started_at AND timestamp < coalesce(ended_at, 'infinity')
GROUP BY ALL
