WITH spans AS (
    SELECT trace_id, span_id, min(project_id) FILTER (component IS NOT NULL) AS project_id,
           first(component ORDER BY project_id, component) FILTER (component IS NOT NULL) AS component,
           min(parent_span) FILTER (parent_span <> span_id) AS parent_span,
           max(if(regexp_full_match(latency_ms, '[0-9]{1,9}'), latency_ms, NULL)::INT) AS latency
    FROM labelled
    WHERE trace_id <> '' AND span_id <> ''
    GROUP BY ALL
), own AS (
    SELECT *, greatest(0, latency - (
        SELECT coalesce(sum(latency), 0) FROM spans c
        WHERE c.trace_id = s.trace_id AND c.parent_span = s.span_id
    )) AS own_time
    FROM spans s
    WHERE latency IS NOT NULL AND project_id IS NOT NULL
)
SELECT project_id, component, count(*) AS spans, sum(latency)::BIGINT AS total_ms,
       sum(own_time)::BIGINT AS own_ms, sum(own_time) / nullif(sum(latency), 0) AS own_share
FROM own
GROUP BY ALL
