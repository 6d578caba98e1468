WITH missing AS (
    SELECT timestamp, severity, cut_message, resource_type, project_id, trace_id, span_id, labels,
           resource_name, source_location
    FROM storable
    EXCEPT
    SELECT * EXCLUDE (ingestion_time, pipeline_version) FROM stored_logs
)
SELECT timestamp::DATE AS log_date,
       count(*) FILTER (kind = 'held') AS rows_before,
       count(*) FILTER (kind = 'missing') AS inserted,
       count(*) FILTER (kind = 'delivered') - inserted AS skipped,
       rows_before + inserted AS rows_after
FROM (
    SELECT timestamp, 'held' AS kind FROM stored_logs
    UNION ALL SELECT timestamp, 'missing' FROM missing
    UNION ALL SELECT timestamp, 'delivered' FROM storable
)
GROUP BY log_date
