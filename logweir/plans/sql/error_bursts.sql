WITH attempts AS (
    SELECT *, coalesce(epoch_us(timestamp) - lag(epoch_us(timestamp)) OVER loop > 60e6, true) AS starts
    FROM (SELECT DISTINCT project_id, message, timestamp FROM error_patterns)
    WINDOW loop AS (PARTITION BY project_id, message ORDER BY timestamp)
), numbered AS (
    SELECT *, count_if(starts) OVER (PARTITION BY project_id, message ORDER BY timestamp) AS run
    FROM attempts
)
SELECT project_id, message, min(timestamp) AS started_at, max(timestamp) AS ended_at,
       count(*) AS attempts
FROM numbered
GROUP BY project_id, message, run
HAVING count(*) >= 5
