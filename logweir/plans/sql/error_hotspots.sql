WITH located AS (
    SELECT *,
           CASE WHEN json_valid(source_location) THEN source_location::JSON END AS document,
           list_reverse(json_keys(document)) AS k,
           list_reverse(json_extract(document, '$.*')) AS v,
           v[list_position(k, 'file')] AS file,
           v[list_position(k, 'function')] AS function,
           v[list_position(k, 'line')] ->> '$' AS line
    FROM logs
    WHERE is_error
)
SELECT file ->> '$' AS file_name,
       CASE WHEN json_type(function) = 'VARCHAR' THEN function ->> '$' END AS function_name,
       CASE WHEN regexp_full_match(line, '[0-9]{1,9}') THEN line::INT END AS line_number,
       count(*) AS errors, count(DISTINCT project_id) AS projects,
       count(DISTINCT nullif(trace_id, '')) AS traces,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM located
WHERE json_type(file) = 'VARCHAR'
GROUP BY ALL
