WITH RECURSIVE keys (id, arrived_at, path, member) AS (
    SELECT id, arrived_at, NULL::VARCHAR, document FROM deliveries
    UNION ALL
    SELECT id, arrived_at, concat_ws('.', path, key), v[list_position(k, key)]
    FROM (
        SELECT *,
               list_reverse(json_keys(member)) AS k,
               list_reverse(json_extract(member, '$.*')) AS v,
               unnest(list_distinct(json_keys(member))) AS key
        FROM keys
    )
)
SELECT path,
       CASE WHEN json_type(member) = 'VARCHAR' THEN 'string'
            WHEN json_type(member) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(member)) END AS json_type,
       count(DISTINCT id) AS messages,
       min(arrived_at) AS first_seen,
       max(arrived_at) AS last_seen
FROM keys
WHERE path IS NOT NULL
GROUP BY ALL
