SELECT source_project, received_at::DATE AS arrival_date, line FROM source_entries
