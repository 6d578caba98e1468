SELECT project_id, label_key, sum(uses)::BIGINT AS entries, count(*) AS distinct_values,
       first(value ORDER BY uses DESC, value) AS top_value, max(uses) AS top_entries
FROM (
    SELECT project_id, label_key, v[list_position(k, label_key)] AS value, count(*) AS uses
    FROM (SELECT project_id, k, v, unnest(list_distinct(k)) AS label_key FROM labelled)
    GROUP BY ALL
)
WHERE value IS NOT NULL
GROUP BY ALL
