WITH RECURSIVE spans AS (
    SELECT trace_id, span_id, min(parent_span) AS parent_span
    FROM labelled WHERE trace_id <> '' AND span_id <> '' GROUP BY ALL
), descent AS (
    SELECT trace_id, span_id, if(parent_span IS NULL, 'rooted', 'orphaned') AS status,
           if(parent_span IS NULL, span_id, NULL) AS root_span, if(parent_span IS NULL, 0, NULL) AS depth
    FROM spans s
    WHERE NOT EXISTS (FROM spans p WHERE p.trace_id = s.trace_id AND p.span_id = s.parent_span)
    UNION ALL
    SELECT s.trace_id, s.span_id, status, root_span, depth + 1
    FROM descent d JOIN spans s ON s.trace_id = d.trace_id AND s.parent_span = d.span_id
)
SELECT trace_id, span_id, parent_span, coalesce(status, 'cyclic') AS status, root_span, depth
FROM spans LEFT JOIN descent USING (trace_id, span_id)
