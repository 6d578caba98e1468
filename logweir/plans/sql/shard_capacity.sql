SELECT shard, written::DATE AS write_date,
       sum(minute_entries)::BIGINT AS entries,
       sum(minute_bytes)::BIGINT AS bytes,
       first(written ORDER BY minute_bytes DESC, written) AS peak_minute,
       max(minute_bytes)::BIGINT AS peak_bytes,
       sum(minute_bytes) / 1.25e12 AS utilisation
FROM (
    SELECT shard, date_trunc('minute', coalesce(ingestion_time, timestamp)) AS written,
           count(*) AS minute_entries, sum(size) AS minute_bytes
    FROM logs
    GROUP BY ALL
)
GROUP BY ALL
