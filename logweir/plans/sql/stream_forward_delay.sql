SELECT id AS entry_id, source_project, arrived_at AS received_at,
       if(publish_time <= arrived_at + INTERVAL 600 SECONDS, publish_time, NULL) AS published_at,
       epoch_us(published_at) - epoch_us(arrived_at) AS delay_us
FROM lines l
ASOF LEFT JOIN topic_messages m ON m.value = l.value AND arrived_at <= publish_time
WHERE routed AND arrived_at >= '2024-04-08'
