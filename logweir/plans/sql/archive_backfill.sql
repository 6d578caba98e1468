SELECT shard, timestamp::DATE AS log_date,
       count(*) FILTER (NOT added) AS rows_before,
       count(*) FILTER (added) AS rows_added,
       count(*) AS rows_after
FROM (
    SELECT shard, timestamp, false AS added FROM logs
    UNION ALL
    SELECT shard, timestamp, true FROM lines WHERE reject_reason IS NULL
)
GROUP BY ALL
