SELECT log_date, count(*) AS entries,
       count(*) - count(ingestion_time) AS undated,
       count(*) FILTER (ingestion_time::DATE > log_date) AS late,
       list(ingestion_time ORDER BY ingestion_time NULLS LAST)[(99 * count(ingestion_time) + 99) // 100]
           AS settled_at,
       max(ingestion_time) AS last_ingestion
FROM logs
GROUP BY log_date
