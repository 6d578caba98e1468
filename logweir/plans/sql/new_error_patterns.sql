SELECT project_id, pattern, min(timestamp) AS first_seen, count(*) AS entries,
       pattern NOT IN (SELECT pattern FROM error_patterns WHERE timestamp < '2024-04-08')
           AS new_everywhere
FROM error_patterns
GROUP BY project_id, pattern
HAVING first_seen >= '2024-04-08'
