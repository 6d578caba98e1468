SELECT id AS entry_id, destination, source_project, count(*)::INT AS sinks, line
FROM lines
JOIN log_sinks USING (source_project)
LEFT JOIN levels ON level = upper(min_severity)
WHERE (min_severity IS NULL AND coalesce(len(resource_types), 0) = 0)
   OR (parse_error IS NULL
       AND (lines.rank >= levels.rank OR list_contains(resource_types, resource_type)))
GROUP BY ALL
