SELECT id AS message_id, arrived_at AS publish_time, octet_length(value) AS size_bytes, reject_reason
FROM deliveries
WHERE reject_reason IS NOT NULL
