SELECT id AS message_id, timestamp, severity, cut_message AS message, resource_type, project_id,
       trace_id, span_id, labels, resource_name, source_location, arrived_at AS ingestion_time,
       '1.0.0' AS pipeline_version, 'real_time_logs_shard_' || shard AS table_name
FROM storable
