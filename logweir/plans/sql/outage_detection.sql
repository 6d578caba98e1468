SELECT outage_id, project_id, started_at, count(opened_at) AS incidents,
       min(opened_at) AS detected_at,
       (epoch_us(min(opened_at)) - epoch_us(started_at)) / 1e6 AS delay_s
FROM outage_reports
LEFT JOIN (SELECT * FROM incidents WHERE origin = 'logs')
    ON series = project_id
   AND opened_at >= started_at - INTERVAL 10 MINUTES
   AND opened_at < coalesce(ended_at + INTERVAL 10 MINUTES, 'infinity')
GROUP BY outage_id, project_id, started_at
