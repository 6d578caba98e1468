WITH marked AS (
    SELECT *,
           coalesce(epoch_us(publish_time) - lag(epoch_us(publish_time)) OVER payload > 600e6, true) AS kept
    FROM (SELECT *, count(*) AS times FROM topic_messages GROUP BY ALL)
    WINDOW payload AS (PARTITION BY value ORDER BY publish_time, message_id)
), numbered AS (
    SELECT *, count_if(kept) OVER (PARTITION BY value ORDER BY publish_time, message_id) AS number
    FROM marked
)
SELECT message_id, publish_time, octet_length(value) AS size_bytes,
       (sum(times) OVER (PARTITION BY value, number))::BIGINT AS deliveries
FROM numbered
QUALIFY kept
