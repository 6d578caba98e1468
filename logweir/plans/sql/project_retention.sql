SELECT project_id, days AS retention_days,
       count(*) FILTER (age > days) AS deleted,
       count(*) FILTER (age <= days) AS kept,
       min(timestamp) FILTER (age <= days) AS oldest_kept
FROM (
    SELECT *, if(retention_days BETWEEN 1 AND 90, retention_days, 90) AS days,
           DATE '2024-04-15' - log_date AS age
    FROM logs LEFT JOIN source_projects USING (project_id)
)
GROUP BY ALL
