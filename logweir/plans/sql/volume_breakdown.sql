SELECT grouping(environment, resource_type, level)::INT AS totalled, environment, resource_type, level,
       count(*) AS entries, count(DISTINCT project_id) AS projects,
       coalesce(sum(strlen(message)), 0)::BIGINT AS message_bytes
FROM (SELECT * REPLACE (coalesce(level, 'OTHER') AS level) FROM logs)
LEFT JOIN source_projects USING (project_id)
GROUP BY CUBE (environment, resource_type, level)
HAVING count(*) > 0
