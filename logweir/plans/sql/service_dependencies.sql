SELECT caller, callee, count(DISTINCT trace_id) AS traces,
       count(DISTINCT trace_id) FILTER (is_error) AS failed_traces
FROM calls
GROUP BY ALL
