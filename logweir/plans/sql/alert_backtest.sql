WITH grid AS (
    SELECT threshold_pct, unnest([1, 3, 5, 10]) AS duration_min
    FROM (SELECT unnest([5, 10, 20, 50]) AS threshold_pct)
), minutes AS (
    SELECT project_id, minute, count(*) AS entries, count_if(is_error) AS errors
    FROM logs WHERE project_id IS NOT NULL GROUP BY ALL
), firing AS (
    SELECT *, row_number() OVER () AS firing_id
    FROM minutes JOIN grid ON 100 * errors > threshold_pct * entries
    QUALIFY duration_min = count(*) OVER (
        PARTITION BY threshold_pct, duration_min, project_id
        ORDER BY minute RANGE to_minutes(duration_min - 1) PRECEDING
    )
), reports AS (
    SELECT *, coalesce(ended_at, 'infinity') AS until FROM outage_reports WHERE until > started_at
)
SELECT threshold_pct, duration_min,
       count(DISTINCT firing_id) AS firing_minutes,
       count(DISTINCT firing_id) FILTER (outage_id IS NOT NULL) AS true_minutes,
       count(DISTINCT outage_id) AS outages_caught
FROM grid
LEFT JOIN firing f USING (threshold_pct, duration_min)
LEFT JOIN reports r
    ON r.project_id = f.project_id AND minute < until AND minute + INTERVAL 1 MINUTE > started_at
GROUP BY ALL
