"""DuckDB reference queries for the corpus jobs."""

CORPUS_JSON_SCAN_SQL = r"""
SELECT object ->> 'message' AS message, object ->> 'isPositive' AS is_positive, object IS NULL AS malformed
FROM (
    SELECT CASE WHEN try(json_type(line)) = 'OBJECT' THEN line END AS object
    FROM corpus_lines WHERE NOT regexp_full_match(line, '[ \t]*')
)"""

CORPUS_SCHEMA_INFERENCE_SQL = """
WITH counted AS (
    SELECT field,
           CASE json_type(line, '$."' || field || '"')
               WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
               WHEN 'DOUBLE' THEN 'fraction' ELSE lower(json_type(line, '$."' || field || '"')) END AS json_type,
           count(*) AS line_count
    FROM (SELECT line, unnest(try(json_keys(line))) AS field FROM corpus_lines) GROUP BY ALL
),
fields AS (
    SELECT field, list(json_type ORDER BY json_type) FILTER (json_type <> 'null') AS types FROM counted GROUP BY ALL
)
SELECT field, json_type, line_count,
       CASE WHEN len(types) = 1 THEN types[1] WHEN types = ['fraction', 'integer'] THEN 'fraction'
            ELSE 'string' END AS merged_type
FROM counted JOIN fields USING (field)"""

_CLASS_MEMBERS_CTE = """
members AS (
    SELECT *, 'positive' AS class_name FROM labelled_posts WHERE contains(is_positive, 'true')
    UNION ALL
    SELECT *, 'negative' FROM labelled_posts WHERE contains(is_positive, 'false')
)"""

CLASS_COUNTS_SQL = f"""
WITH {_CLASS_MEMBERS_CTE}
SELECT (SELECT count(*) FROM labelled_posts) AS total,
       count(*) FILTER (class_name = 'positive') AS positives,
       count(*) FILTER (class_name = 'negative') AS negatives,
       (SELECT count(*) FROM labelled_posts ANTI JOIN members USING (post_id)) AS unlabelled,
       least(positives, negatives) AS class_size, count(message) AS accepted, count(*) - accepted AS rejected
FROM members"""

LABEL_AND_ROUTE_POSTS_SQL = f"""
WITH {_CLASS_MEMBERS_CTE}
SELECT post_id, class_name, CASE WHEN message IS NOT NULL THEN (lower(is_positive) = 'true')::INT END AS label,
       CASE WHEN message IS NULL THEN 'null_message' END AS reject_reason
FROM members"""
