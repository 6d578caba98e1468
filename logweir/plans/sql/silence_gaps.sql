SELECT *, epoch_us(silent_until) - epoch_us(silent_from) AS gap_us
FROM (
    SELECT project_id, lag(timestamp) OVER (PARTITION BY project_id ORDER BY timestamp) AS silent_from,
           timestamp AS silent_until
    FROM logs
    WHERE project_id IS NOT NULL
)
WHERE gap_us > 1800e6
