SELECT source_project, arrived_at::DATE AS arrival_date,
       count(*) AS expected,
       count(*) FILTER (matches IS NULL) AS missing,
       count(*) FILTER (matches = 1) AS delivered_once,
       count(*) FILTER (matches > 1) AS repeated
FROM lines
LEFT JOIN (SELECT value, count(DISTINCT message_id) AS matches FROM topic_messages GROUP BY ALL)
    USING (value)
WHERE routed AND arrived_at >= '2024-04-08'
GROUP BY ALL
