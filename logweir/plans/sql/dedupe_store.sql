SELECT *, count(*) OVER entry AS copies
FROM stored_logs
WINDOW entry AS (
    PARTITION BY timestamp, severity, message, resource_type, project_id, trace_id, span_id, labels,
                 resource_name, source_location
)
QUALIFY row_number() OVER (entry ORDER BY ingestion_time NULLS FIRST, pipeline_version NULLS FIRST) = 1
