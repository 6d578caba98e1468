SELECT project_id,
       (row_number() OVER (PARTITION BY project_id ORDER BY count(*) DESC, pattern))::INT AS place,
       pattern, count(*) AS entries,
       count(*) / sum(count(*)) OVER (PARTITION BY project_id) AS share,
       max(timestamp) AS last_seen, min(message) AS example
FROM error_patterns
GROUP BY project_id, pattern
QUALIFY place <= 5
