SELECT record_id, to_json({
    'timestamp': strftime(logged_at::TIMESTAMP, '%Y-%m-%dT%H:%M:%S.%fZ'),
    'severity': coalesce(log_level, 'INFO'),
    'textPayload': coalesce(
        nullif(message, ''), 'Sample ' || coalesce(log_level, 'INFO') || ' message from application'
    ),
    'resource': {
        'type': 'cloud_run_revision',
        'labels': struct_pack(project_id, service_name, revision_name)
    },
    'labels': struct_pack(component, version),
    'trace': 'projects/' || project_id || '/traces/' || trace_hex,
    'spanId': span_hex
})::VARCHAR AS payload
FROM app_records
