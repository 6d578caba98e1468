SELECT project_id, shard AS old_shard, (project_hash % 8 + 1)::INT AS new_shard,
       project_hash % 8 >= 4 AS moved, count(*) AS entries, count(DISTINCT log_date) AS days
FROM logs
GROUP BY ALL
