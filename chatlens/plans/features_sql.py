"""DuckDB reference queries for the feature jobs."""

from chatlens.plans.shared_sql import CLEANED_TEXT_EXPR, EXAMPLES_CTE, tokens_cte

CLEAN_TEXT_SQL = f"SELECT post_id, {CLEANED_TEXT_EXPR} AS cleaned FROM labelled_posts"

TOKENIZE_POSTS_SQL = f"""
WITH {tokens_cte("labelled_posts")}
SELECT post_id, token_no, token FROM labelled_posts JOIN tokens USING (message)"""

HASHED_TERM_COUNTS_SQL = f"""
WITH {EXAMPLES_CTE}, {tokens_cte("examples")}
SELECT post_id, bucket, label, count(*) AS term_count FROM examples JOIN tokens USING (message) GROUP BY ALL"""

MESSAGE_FEATURES_SQL = f"""
WITH {tokens_cte("chat_messages")}
SELECT archive_id, bucket, count(*) AS term_count FROM chat_messages JOIN tokens USING (message) GROUP BY ALL"""

EXAMPLE_PREVIEWS_SQL = f"""
WITH {EXAMPLES_CTE}, firsts AS (SELECT * FROM examples ORDER BY post_id LIMIT 5), {tokens_cte("firsts")}
SELECT 'tokens' AS kind, post_id, label, coalesce(string_agg(token, ' ' ORDER BY token_no), '') AS content
FROM firsts LEFT JOIN tokens USING (message) GROUP BY ALL
UNION ALL
SELECT 'features', post_id, label, coalesce(string_agg(bucket || ':' || amount, ',' ORDER BY bucket), '')
FROM firsts LEFT JOIN (SELECT message, bucket, count(*) AS amount FROM tokens GROUP BY ALL) USING (message)
GROUP BY ALL
UNION ALL (
    SELECT 'reject', post_id, NULL, 'null_message' FROM labelled_posts
    WHERE message IS NULL AND regexp_matches(is_positive, 'true|false') ORDER BY post_id LIMIT 10
)"""

PARSED_VECTORS_CTE = r"""
vectors AS MATERIALIZED (
    SELECT vector_id, entries FROM (
        SELECT vector_id, [
            CASE WHEN regexp_full_match(piece, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN try_cast(piece AS DOUBLE) END
            FOR piece IN CASE WHEN rtrim(numbers, ' ') = '' THEN [] ELSE string_split(rtrim(numbers, ' '), ' ') END
        ] AS entries
        FROM vector_lines WHERE numbers <> ''
    )
    WHERE len([x FOR x IN entries IF isfinite(x)]) = len(entries)
),
non_zero AS (
    SELECT * FROM (
        SELECT vector_id, generate_subscripts(entries, 1)::INT - 1 AS entry_no, unnest(entries) AS entry_value,
               len(entries)::INT AS vector_size
        FROM vectors
    ) WHERE entry_value <> 0
)"""

PARSE_VECTOR_LINES_SQL = f"WITH {PARSED_VECTORS_CTE} SELECT * FROM non_zero"
