SELECT *, coalesce(errors >= 5 AND rate > 2 * previous_rate, false) AS regressed
FROM (
    SELECT *, lag(version) OVER history AS previous_version, lag(rate) OVER history AS previous_rate
    FROM (
        SELECT project_id, component, version, min(timestamp) AS first_seen, count(*) AS entries,
               count(*) FILTER (is_error) AS errors, errors / entries AS rate
        FROM labelled
        WHERE project_id IS NOT NULL AND component IS NOT NULL AND version IS NOT NULL
        GROUP BY project_id, component, version
    )
    WINDOW history AS (PARTITION BY project_id, component ORDER BY first_seen, version)
)
