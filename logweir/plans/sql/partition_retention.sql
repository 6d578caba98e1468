SELECT shard, log_date, count(*) AS entries_before, log_date <= '2024-01-15' AS expired,
       count(*) FILTER (log_date > '2024-01-15') AS entries_after
FROM logs
GROUP BY ALL
