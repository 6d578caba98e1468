WITH counted AS (
    SELECT resource_type, date_trunc('hour', timestamp) AS hour_start, count(*) AS entries
    FROM logs
    WHERE timestamp >= '2024-01-01' AND timestamp < '2024-04-15'
    GROUP BY ALL
), chart AS (
    SELECT resource_type,
           unnest(range(TIMESTAMPTZ '2024-01-01', TIMESTAMPTZ '2024-04-15', INTERVAL 1 HOUR))
               AS hour_start
    FROM (SELECT DISTINCT resource_type FROM counted)
), filled AS (
    SELECT resource_type, hour_start, coalesce(max(entries), 0) AS entries
    FROM (FROM counted UNION ALL BY NAME FROM chart)
    GROUP BY ALL
)
SELECT *, avg(entries) OVER (series ROWS 23 PRECEDING) AS mean_24h,
       lag(entries, 168) OVER series AS week_before
FROM filled
WINDOW series AS (PARTITION BY resource_type ORDER BY hour_start)
