SELECT count(*) AS input_rows,
       count(*) - count(parse_error) AS valid_logs,
       count(parse_error) AS parse_errors,
       count(*) FILTER (reject_reason = 'bad_timestamp') AS bad_timestamps
FROM deliveries
