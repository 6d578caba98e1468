SELECT *, entries / sum(entries) OVER (PARTITION BY source_project) AS share
FROM (
    SELECT source_project,
           CASE WHEN parse_error IS NOT NULL THEN 'malformed' WHEN rank >= 4 THEN 'by_severity'
                WHEN routed THEN 'by_resource' ELSE 'dropped' END AS decision,
           count(*) AS entries,
           sum(strlen(line))::BIGINT AS bytes
    FROM lines
    GROUP BY ALL
)
