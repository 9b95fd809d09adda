"""DuckDB reference queries for the chat update and topic record jobs."""

from chatlens.plans.shared_sql import (
    DECODED_RECORDS_CTE,
    ENVELOPE_JSON_EXPR,
    FLATTENED_UPDATES_CTE,
    SENT_SECONDS_EXPR,
)

FLATTEN_UPDATES_SQL = f"WITH {FLATTENED_UPDATES_CTE} SELECT * FROM flattened"

UPDATE_TYPE_COUNTS_SQL = """
SELECT kind, count(*) AS deliveries, count(DISTINCT update_id) AS updates, count(body.text) AS with_text,
       count(*) FILTER (kind = 'message' AND body."from" IS NOT NULL AND body.chat IS NOT NULL) AS forwarded
FROM (
    SELECT update_id, coalesce(message, edited_message, channel_post) AS body,
           CASE WHEN message IS NOT NULL THEN 'message' WHEN edited_message IS NOT NULL THEN 'edited_message'
                WHEN channel_post IS NOT NULL THEN 'channel_post' ELSE 'other' END AS kind
    FROM chat_updates
)
GROUP BY kind"""

REPUBLISH_ARCHIVE_SQL = f"""
SELECT archive_id, 'chat-messages' AS topic, 'archive-' || archive_id AS key, {ENVELOPE_JSON_EXPR} AS value
FROM chat_messages"""

DECODE_ENVELOPES_SQL = f"""
WITH {DECODED_RECORDS_CTE}
SELECT topic, log_partition, log_offset, status, message, user_full_name, from_username, date, chat_title,
       chat_name, chat_id
FROM decoded"""

ENVELOPE_VALIDATION_REPORT_SQL = f"""
WITH {DECODED_RECORDS_CTE}
SELECT topic, log_partition, count(*) AS records, count(*) FILTER (status = 'ok') AS ok_records,
       count(*) FILTER (status = 'no_text') AS no_text_records, count(*) FILTER (status = 'empty') AS empty_records,
       count(*) FILTER (status = 'malformed') AS malformed_records,
       count(*) FILTER (status IN ('ok', 'no_text') AND chat_id IS NULL) AS without_chat,
       count(*) FILTER (status IN ('ok', 'no_text') AND {SENT_SECONDS_EXPR} IS NULL) AS bad_date,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       last_offset - first_offset + 1 - count(DISTINCT log_offset) AS missing_offsets
FROM decoded GROUP BY topic, log_partition"""
