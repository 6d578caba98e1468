SELECT timestamp, project_id, severity, trace_id, message
FROM (
    SELECT *, list_transform(regexp_extract_all(message, '[A-Za-z0-9]+'), lambda w: lower(w)) AS words
    FROM logs
)
WHERE 'lease' IN words AND 'expired' IN words AND 'dry' NOT IN words
