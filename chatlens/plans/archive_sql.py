"""DuckDB reference queries for the final state of the archive jobs' tables."""

from chatlens.plans.shared_sql import labelled, scored, sentiments_cte

ENRICH_ARCHIVE_BACKFILL_SQL = f"""
WITH RECURSIVE {labelled("chat_messages")}
SELECT archive_id, archived_at::DATE AS archive_day, text, user_full_name, from_username, date, chat_title,
       chat_name, chat_id, lang, sentiment
FROM labelled"""

ENRICH_ARCHIVE_INCREMENTAL_SQL = f"""
WITH RECURSIVE {labelled("chat_messages")}
SELECT min(archive_id) AS first_archive_id, count(*) AS copies, max(archived_at)::DATE AS last_archive_day, text,
       chat_id, lang, sentiment
FROM labelled
GROUP BY text, user_full_name, from_username, date, chat_title, chat_name, chat_id, lang, sentiment"""

RESCORE_AFTER_MODEL_CHANGE_SQL = f"""
WITH RECURSIVE {sentiments_cte("chat_messages")}
SELECT archive_id, chat_id, earlier.sentiment AS old_sentiment, later.sentiment AS new_sentiment,
       later.margin AS new_margin
FROM chat_messages JOIN margins earlier USING (message) JOIN sentiments later USING (message)
WHERE earlier.model_name = 'previous' AND earlier.sentiment <> later.sentiment"""

APPLY_MESSAGE_EDITS_SQL = f"""
WITH RECURSIVE versions AS (
    SELECT DISTINCT update_id, is_edit, version.chat.id AS chat_id, version.message_id, version.text AS message
    FROM (SELECT update_id, message IS NULL AS is_edit, coalesce(message, edited_message) AS version FROM chat_updates)
    WHERE version.chat.id IS NOT NULL AND version.message_id IS NOT NULL
),
{scored("versions")}
SELECT chat_id, message_id, max(update_id) AS last_update_id, last(message ORDER BY update_id) AS text,
       last(sentiment ORDER BY update_id) AS sentiment, count(*) FILTER (is_edit) AS edits,
       first(sentiment ORDER BY update_id) FILTER (NOT is_edit) AS original_sentiment
FROM scored GROUP BY chat_id, message_id"""
