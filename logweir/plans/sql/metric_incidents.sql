SELECT series::BIGINT AS resource_id, opened_at, closed_at, status
FROM incidents
WHERE origin = 'metrics'
