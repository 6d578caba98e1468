-- Named subqueries that every other file here may use. They state the platform's rules the plain
-- way, with whole-series windows and pairwise joins, and share no logic with the Spark jobs.

levels (level, rank) AS (
    VALUES ('DEBUG', 1), ('INFO', 2), ('NOTICE', 3), ('WARNING', 4),
           ('ERROR', 5), ('CRITICAL', 6), ('ALERT', 7), ('EMERGENCY', 8)
),

payloads AS (
    SELECT 'topic' AS origin, message_id AS id, NULL AS source_project, publish_time AS arrived_at,
           value, try(decode(value)) AS line
    FROM topic_messages
    UNION ALL
    SELECT 'source', entry_id, source_project, received_at, encode(line), line FROM source_entries
),

-- Keys (k) and values (v) are listed backwards, so that a lookup finds the last of a repeated key.
members AS (
    SELECT *,
        CASE WHEN json_valid(line) THEN line::JSON END AS document,
        list_reverse(json_keys(document)) AS k,
        list_reverse(json_extract(document, '$.*')) AS v
    FROM payloads
),

resource_members AS (
    SELECT *,
        v[list_position(k, 'resource')] AS resource,
        list_reverse(json_keys(resource)) AS rk,
        list_reverse(json_extract(resource, '$.*')) AS rv
    FROM members
),

resource_label_members AS (
    SELECT *,
        rv[list_position(rk, 'labels')] AS resource_labels,
        list_reverse(json_keys(resource_labels)) AS lk,
        list_reverse(json_extract(resource_labels, '$.*')) AS lv,
        v[list_position(k, 'timestamp')] ->> '$' AS written_time
    FROM resource_members
),

fields AS (
    SELECT origin, id, source_project, arrived_at, value, line, document,
        CASE WHEN regexp_full_match(
            written_time, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?'
        ) THEN try_cast(written_time AS TIMESTAMPTZ) END AS timestamp,
        coalesce(v[list_position(k, 'severity')], '"INFO"') ->> '$' AS severity,
        json_normalize(
            coalesce(v[list_position(k, 'textPayload')], v[list_position(k, 'message')], '""')
        ) ->> '$' AS message,
        coalesce(rv[list_position(rk, 'type')], '"unknown"') ->> '$' AS resource_type,
        coalesce(lv[list_position(lk, 'project_id')], '"unknown"') ->> '$' AS project_id,
        v[list_position(k, 'trace')] ->> '$' AS trace_id,
        v[list_position(k, 'spanId')] ->> '$' AS span_id,
        nullif(json_normalize(coalesce(v[list_position(k, 'labels')], '{}'))::VARCHAR, 'null')
            AS labels,
        coalesce(lv[list_position(lk, 'container_name')], '""') ->> '$' AS resource_name,
        nullif(json_normalize(coalesce(v[list_position(k, 'sourceLocation')], '{}'))::VARCHAR, 'null')
            AS source_location,
        CASE
            WHEN line IS NULL THEN 'bad_utf8'
            WHEN NOT json_valid(line) THEN 'bad_json'
            WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
            WHEN json_type(resource) <> 'OBJECT' OR json_type(resource_labels) <> 'OBJECT'
                THEN 'bad_resource'
        END AS parse_error
    FROM resource_label_members
),

parsed AS (
    SELECT fields.*,
        coalesce(parse_error, CASE WHEN timestamp IS NULL THEN 'bad_timestamp' END) AS reject_reason,
        coalesce(rank, 0) AS rank,
        coalesce(rank, 0) >= 5 AS is_error,
        parse_error IS NULL
            AND (coalesce(rank, 0) >= 4 OR resource_type IN ('k8s_container', 'cloud_run_revision'))
            AS routed,
        CASE WHEN length(message) > 1000 THEN left(message, 1000) || '...[TRUNCATED]' ELSE message END
            AS cut_message,
        (('0x' || left(md5(coalesce(project_id, '')), 8))::BIGINT % 4 + 1)::INT AS shard
    FROM fields LEFT JOIN levels ON level = upper(severity)
),

deliveries AS (SELECT * FROM parsed WHERE origin = 'topic'),
storable AS (SELECT * FROM deliveries WHERE reject_reason IS NULL),
timely AS (SELECT * FROM storable WHERE abs(epoch_us(timestamp) - epoch_us(arrived_at)) <= 600e6),
lines AS (SELECT * FROM parsed WHERE origin = 'source'),

logs AS (
    SELECT stored_logs.*,
        level,
        coalesce(rank, 0) >= 5 AS is_error,
        timestamp::DATE AS log_date,
        date_trunc('minute', timestamp) AS minute,
        ('0x' || left(md5(coalesce(project_id, '')), 8))::BIGINT AS project_hash,
        (project_hash % 4 + 1)::INT AS shard,
        strlen(concat(severity, message, resource_type, project_id, trace_id, span_id, labels,
                      resource_name, source_location, pipeline_version)) AS size
    FROM stored_logs LEFT JOIN levels ON level = upper(severity)
),

label_members AS (
    SELECT *,
        CASE WHEN json_valid(labels) THEN labels::JSON END AS document,
        list_reverse(json_keys(document)) AS k,
        list_transform(
            list_reverse(json_extract(document, '$.*')),
            lambda member: CASE WHEN json_type(member) = 'VARCHAR' THEN member ->> '$' END
        ) AS v
    FROM logs
),

labelled AS (
    SELECT *,
        v[list_position(k, 'component')] AS component,
        v[list_position(k, 'version')] AS version,
        v[list_position(k, 'tenant')] AS tenant,
        v[list_position(k, 'latency_ms')] AS latency_ms,
        v[list_position(k, 'parent_span')] AS parent_span,
        v[list_position(k, 'caused_by')] AS caused_by
    FROM label_members
),

error_patterns AS (
    SELECT *, regexp_replace(message, '[A-Za-z0-9]*[0-9][A-Za-z0-9]*', '#', 'g') AS pattern
    FROM logs
    WHERE is_error AND message IS NOT NULL
),

service_rows AS (
    SELECT project_id || '/' || component AS service, trace_id, span_id, parent_span, is_error
    FROM labelled
    WHERE trace_id <> '' AND project_id IN (SELECT project_id FROM source_projects)
),

calls AS (
    SELECT a.service AS caller, b.service AS callee, b.trace_id, b.is_error
    FROM service_rows a JOIN service_rows b ON a.trace_id = b.trace_id AND a.span_id = b.parent_span
    WHERE a.service <> b.service
),

readings AS (
    SELECT *, date_trunc('minute', sampled_at) AS minute FROM metric_points WHERE NOT isnan(reading)
),

condition_minutes AS (
    SELECT *, needed = count_if(breach) OVER (
        PARTITION BY origin, condition_id, resource_id
        ORDER BY minute RANGE to_minutes(needed - 1) PRECEDING
    ) AS fires
    FROM (
        SELECT origin, condition_id, policy_name, resource_id, minute,
               greatest(ceil(duration_s / 60), 1)::BIGINT AS needed,
               bool_or(reading > threshold) AS breach
        FROM (
            SELECT 'policies' AS origin, * FROM readings
            UNION ALL
            SELECT 'live policies', * FROM readings
            WHERE abs(epoch_us(sampled_at) - epoch_us(received_at)) <= 600e6
        ) r JOIN alert_conditions c USING (metric)
        WHERE coalesce(c.resource_type = r.resource_type, true)
        GROUP BY ALL
    )
),

watched_minutes AS (
    SELECT 'logs' AS origin, project_id AS series, minute, 10 * count_if(is_error) > count(*) AS breach
    FROM logs WHERE resource_type = 'pubsub_topic' GROUP BY ALL
    UNION ALL
    SELECT 'topic', project_id, date_trunc('minute', timestamp), 10 * count_if(is_error) > count(*)
    FROM timely WHERE resource_type = 'pubsub_topic' GROUP BY ALL
    UNION ALL
    SELECT 'metrics', resource_id::VARCHAR, minute, max(reading) > 0.1
    FROM readings WHERE metric = 'error_ratio' GROUP BY ALL
),

firing_minutes AS (
    SELECT *, 5 = count_if(breach) OVER (
        PARTITION BY origin, series ORDER BY minute RANGE INTERVAL 4 MINUTES PRECEDING
    ) AS fires
    FROM watched_minutes
    UNION ALL
    SELECT origin, resource_id || ' ' || condition_id, minute, breach, fires FROM condition_minutes
),

dated_minutes AS (
    SELECT *,
        minute + INTERVAL 31 MINUTES AS deadline,
        lead(minute) OVER in_order + INTERVAL 1 MINUTE AS next_end,
        lead(breach) OVER in_order AS next_breach,
        max(minute) OVER (PARTITION BY origin) + INTERVAL 1 MINUTE AS horizon
    FROM firing_minutes
    WINDOW in_order AS (PARTITION BY origin, series ORDER BY minute)
),

last_breaches AS (
    SELECT *,
        CASE WHEN next_end <= deadline THEN 'recovered' WHEN deadline <= horizon THEN 'no_data'
             ELSE 'open' END AS status,
        CASE status WHEN 'recovered' THEN next_end WHEN 'no_data' THEN deadline END AS closed_at
    FROM dated_minutes
    WHERE breach AND NOT coalesce(next_breach AND next_end <= deadline, false)
),

incidents AS (
    SELECT f.origin, f.series, min(f.minute) + INTERVAL 1 MINUTE AS opened_at, closed_at, status
    FROM (SELECT * FROM dated_minutes WHERE fires) f
    ASOF JOIN last_breaches e
        ON f.origin = e.origin AND f.series IS NOT DISTINCT FROM e.series AND f.minute <= e.minute
    GROUP BY f.origin, f.series, e.minute, closed_at, status
),

alarms AS (
    SELECT origin, policy_name, split_part(series, ' ', 1) AS resource, opened_at, status,
           coalesce(closed_at, 'infinity') AS ends_at
    FROM incidents JOIN alert_conditions ON condition_id::VARCHAR = split_part(series, ' ', 2)
    WHERE origin LIKE '%policies'
),

first_alarms AS (
    SELECT DISTINCT origin, policy_name, resource, opened_at FROM alarms a
    WHERE NOT EXISTS (
        FROM alarms b
        WHERE a.origin = b.origin AND a.policy_name = b.policy_name AND a.resource = b.resource
            AND b.opened_at < a.opened_at AND a.opened_at <= b.ends_at
    )
),

merged_alarms AS (
    SELECT f.origin, f.policy_name, f.resource::BIGINT AS resource_id, f.opened_at,
           nullif(max(ends_at), 'infinity') AS closed_at,
           last(status ORDER BY ends_at, status = 'recovered') AS status
    FROM alarms a ASOF JOIN first_alarms f
        ON a.origin = f.origin AND a.policy_name = f.policy_name AND a.resource = f.resource
            AND a.opened_at >= f.opened_at
    GROUP BY ALL
)
