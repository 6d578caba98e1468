SELECT project_id,
       count(*) AS entries,
       count(*) FILTER (length(message) > 1000) AS truncated,
       sum(greatest(length(message) - 1000, 0))::BIGINT AS chars_lost,
       coalesce(sum(length(cut_message)), 0)::BIGINT AS chars_stored,
       coalesce(max(length(message)), 0) AS longest
FROM storable
GROUP BY ALL
