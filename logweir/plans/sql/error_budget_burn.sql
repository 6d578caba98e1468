SELECT project_id, minute + INTERVAL 1 MINUTE AS window_end,
       (sum(entries) OVER long)::BIGINT AS entries_1h,
       100 * sum(errors) OVER short / sum(entries) OVER short AS burn_5m,
       100 * sum(errors) OVER long / sum(entries) OVER long AS burn_1h
FROM (
    SELECT project_id, minute, count(*) AS entries, count_if(is_error) AS errors
    FROM logs WHERE project_id IS NOT NULL GROUP BY ALL
)
WINDOW short AS (PARTITION BY project_id ORDER BY minute RANGE INTERVAL 4 MINUTES PRECEDING),
       long AS (PARTITION BY project_id ORDER BY minute RANGE INTERVAL 59 MINUTES PRECEDING)
QUALIFY burn_5m > 10 AND burn_1h > 10
