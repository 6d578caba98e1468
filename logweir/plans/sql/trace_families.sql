WITH RECURSIVE traced AS (SELECT * FROM labelled WHERE trace_id <> ''),
links (a, b) AS (
    SELECT trace_id, caused_by FROM traced WHERE caused_by <> ''
    UNION SELECT caused_by, trace_id FROM traced WHERE caused_by <> ''
), related (trace_id, other) AS (
    SELECT trace_id, trace_id FROM (SELECT trace_id FROM traced UNION SELECT a FROM links)
    UNION
    SELECT b, other FROM related JOIN links ON a = trace_id WHERE other < b
)
SELECT trace_id, family_id, count(*) OVER whole AS family_traces,
       coalesce(sum(errors) OVER whole, 0)::BIGINT AS family_errors
FROM (SELECT trace_id, min(other) AS family_id FROM related GROUP BY ALL)
LEFT JOIN (SELECT trace_id, count_if(is_error) AS errors FROM traced GROUP BY ALL) USING (trace_id)
WINDOW whole AS (PARTITION BY family_id)
