SELECT shard, 'real_time_logs_shard_' || shard AS table_name, count(timestamp) AS entries
FROM (VALUES (1), (2), (3), (4)) shards (shard)
LEFT JOIN logs USING (shard)
GROUP BY ALL
