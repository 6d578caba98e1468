SELECT project_id, shard, 'real_time_logs_shard_' || shard AS table_name, count(*) AS entries,
       count(*) / sum(count(*)) OVER (PARTITION BY shard) AS shard_share
FROM logs
GROUP BY project_id, shard
