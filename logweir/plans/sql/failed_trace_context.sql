SELECT trace_id, timestamp, project_id, span_id, severity, message,
       epoch_us(min(timestamp) FILTER (is_error) OVER (PARTITION BY trace_id)) - epoch_us(timestamp)
           AS before_us
FROM logs
WHERE trace_id <> ''
QUALIFY before_us BETWEEN 0 AND 60e6
