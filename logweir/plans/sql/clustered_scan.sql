SELECT *
FROM stored_logs
WHERE project_id = 'ostrel-checkout-prod' AND severity = 'ERROR' AND resource_type = 'pubsub_topic'
  AND timestamp >= '2024-02-01 12:00:00' AND timestamp < '2024-04-14 23:30:00'
