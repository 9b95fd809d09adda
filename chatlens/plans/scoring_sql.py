"""DuckDB reference queries for the scoring jobs."""

from chatlens.plans.features_sql import PARSED_VECTORS_CTE
from chatlens.plans.shared_sql import DECODED_RECORDS_CTE, labelled, leaves_cte, scored

SCORE_MESSAGES_SQL = f"""
WITH RECURSIVE {scored("chat_messages")}
SELECT archive_id, margin, sentiment FROM scored"""

SCORE_VECTOR_LINES_SQL = f"""
WITH RECURSIVE {PARSED_VECTORS_CTE},
fitting AS (SELECT vector_id AS item FROM vectors WHERE len(entries) = 2000),
amounts AS (SELECT vector_id AS item, entry_no AS bucket, entry_value AS amount FROM non_zero),
{leaves_cte("fitting", "amounts")},
margins AS (
    SELECT item AS vector_id, round(sum(value), 9) AS margin FROM leaves WHERE model_name = 'current' GROUP BY ALL
)
SELECT vector_id,
       CASE WHEN entries IS NULL THEN 'invalid' WHEN len(entries) = 2000 THEN 'ok' ELSE 'wrong_size' END AS status,
       margin, (margin > 0)::DOUBLE AS sentiment
FROM vector_lines LEFT JOIN vectors USING (vector_id) LEFT JOIN margins USING (vector_id)"""

ENRICH_TOPIC_RECORDS_SQL = f"""
WITH RECURSIVE {DECODED_RECORDS_CTE}, {labelled("usable")}
SELECT log_partition, log_offset, text, user_full_name, from_username, date, chat_title, chat_name, chat_id,
       lang, sentiment
FROM labelled"""
