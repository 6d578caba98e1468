WITH samples AS (
    SELECT * FROM readings
    WHERE isfinite(reading)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY project_id, resource_type, resource_id, metric, sampled_at
        ORDER BY received_at DESC, reading DESC
    )
),
minute_values AS (
    SELECT project_id, resource_type, resource_id, metric, minute,
           count(*) AS n, avg(reading) AS value
    FROM samples GROUP BY ALL
)
SELECT project_id, resource_type, metric, period, date_trunc(period, minute) AS period_start,
       count(DISTINCT resource_id) AS resources,
       sum(n)::BIGINT AS samples,
       count(*) AS series_minutes,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM (SELECT *, unnest(['hour', 'day']) AS period FROM minute_values)
GROUP BY ALL
