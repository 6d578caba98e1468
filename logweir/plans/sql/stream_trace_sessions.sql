WITH marked AS (
    SELECT *, coalesce(epoch_us(timestamp) - lag(epoch_us(timestamp)) OVER trace > 300e6, true) AS starts
    FROM timely
    WHERE trace_id <> ''
    WINDOW trace AS (PARTITION BY trace_id ORDER BY timestamp)
)
SELECT trace_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS entries,
       count(*) FILTER (is_error) AS errors
FROM (SELECT *, count_if(starts) OVER (PARTITION BY trace_id ORDER BY timestamp) AS number FROM marked)
GROUP BY trace_id, number
