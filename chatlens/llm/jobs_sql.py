"""Equivalent DuckDB queries for the jobs that can be expressed in SQL."""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION SELECT true, item_id, text FROM benchmark
), worded AS (
    SELECT is_item, id, md5(text) AS version, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM texts
), shingles AS (
    SELECT DISTINCT is_item, id, version,
        unnest([array_to_string(words[n:n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), items AS (
    SELECT *, count(*) OVER (PARTITION BY id, version) AS size FROM shingles WHERE is_item
)
SELECT held.id AS doc_id, items.id AS item_id, size::int AS item_shingles, count(*)::int AS shared_shingles,
    count(*) / size AS containment
FROM shingles AS held JOIN items USING (shingle)
WHERE NOT held.is_item
GROUP BY held.id, held.version, items.id, items.version, size
HAVING containment >= 0.8
"""

WEB_ARCHIVE_RECORDS_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::bit::varchar AS bits FROM pages
), originals AS (
    SELECT *, nullif(max(page_id) OVER (PARTITION BY payload), page_id) AS refers_to FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[n:n + 4])::int + 1] FOR n IN range(1, 160, 5)], ''
    ) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM originals
"""
