SELECT project_id, entries, ahead,
       lags[(50 * entries + 99) // 100] AS p50_us,
       lags[(95 * entries + 99) // 100] AS p95_us,
       lags[(99 * entries + 99) // 100] AS p99_us,
       lags[entries] AS max_us
FROM (
    SELECT project_id, count(*) AS entries, count(*) FILTER (lag < 0) AS ahead,
           list(lag ORDER BY lag) AS lags
    FROM (SELECT project_id, epoch_us(ingestion_time) - epoch_us(timestamp) AS lag FROM logs)
    WHERE lag IS NOT NULL
    GROUP BY ALL
)
