SELECT id AS message_id, timestamp, severity, message, resource_type, project_id, trace_id, span_id,
       labels, resource_name, source_location
FROM deliveries
WHERE parse_error IS NULL
