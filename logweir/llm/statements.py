"""DuckDB reference queries that tests use to validate results expressible in SQL.

Each input table must be registered as a view with the same name.
"""

ARCHIVED_RECORDS_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id,
           payload_bytes >= 100 AND page_id IS DISTINCT FROM first_id AS is_revisit
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, first_id, NULL) AS refers_to
FROM payloads
"""

# DuckDB has no CRC-32, so this reads a view of the documents with ``held_out`` precomputed.
UNIGRAM_BASE_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM folded_documents
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""
