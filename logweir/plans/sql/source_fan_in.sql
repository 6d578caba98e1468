SELECT intake, arrived_at::DATE AS arrival_date,
       count(*) AS input_rows,
       count(*) - count(parse_error) AS valid_logs,
       count(parse_error) AS parse_errors,
       count(*) FILTER (parse_error IS NULL AND timestamp IS NULL) AS bad_timestamps
FROM (
    SELECT if(origin = 'topic', 'topic', 'collectors') AS intake, arrived_at, timestamp, parse_error
    FROM parsed
    UNION ALL
    SELECT 'applications', logged_at, logged_at, NULL FROM app_records
)
GROUP BY ALL
