WITH line_labels AS (
    SELECT id, v[list_position(k, 'labels')] AS own,
           list_reverse(json_extract(own, '$.*'))[
               list_position(list_reverse(json_keys(own)), 'tenant')
           ] ->> '$' AS tenant
    FROM members WHERE origin = 'source'
),
entries AS (
    SELECT 'store' AS place, project_id AS project, log_date AS partition_date, tenant,
           false AS malformed
    FROM labelled
    UNION ALL
    SELECT 'archive', source_project, arrived_at::DATE, if(parse_error IS NULL, tenant, NULL),
           parse_error IS NOT NULL
    FROM lines JOIN line_labels USING (id)
)
SELECT place, project, partition_date,
       count(*) FILTER (tenant IN ('t2', 't15', 't42')) AS erased,
       count(*) - erased AS kept,
       count(*) FILTER (malformed) AS unreadable
FROM entries
GROUP BY place, project, partition_date
