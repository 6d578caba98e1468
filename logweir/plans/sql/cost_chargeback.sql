SELECT *, bytes * 560 / 30e12 AS cost_usd,
       bytes / nullif(sum(bytes) OVER (PARTITION BY month_start), 0) AS share
FROM (
    SELECT date_trunc('month', log_date)::DATE AS month_start,
           coalesce(cost_center, 'unassigned') AS cost_center,
           count(DISTINCT project_id) AS projects, count(*) AS entries, sum(size)::BIGINT AS bytes
    FROM logs LEFT JOIN source_projects USING (project_id)
    GROUP BY ALL
)
