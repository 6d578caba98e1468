SELECT DISTINCT id AS message_id, arrived_at AS timestamp, severity, cut_message AS message,
       resource_type, project_id, trace_id, span_id, labels, resource_name, source_location, shard
FROM deliveries
WHERE reject_reason = 'bad_timestamp'
