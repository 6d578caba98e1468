SELECT series AS project_id, opened_at, closed_at, status FROM incidents WHERE origin = 'logs'
