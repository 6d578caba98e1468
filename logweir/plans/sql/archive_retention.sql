SELECT source_project, received_at::DATE AS arrival_date,
       count(*) AS entries_before,
       sum(strlen(line))::BIGINT AS bytes_before,
       arrival_date <= '2024-03-15' AS expired,
       count(*) FILTER (received_at >= '2024-03-16') AS entries_after
FROM source_entries
GROUP BY source_project, arrival_date
