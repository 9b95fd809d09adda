"""DuckDB reference queries for the output of each stream once all input is processed."""

from chatlens.plans.scoring_sql import ENRICH_TOPIC_RECORDS_SQL
from chatlens.plans.shared_sql import (
    DECODED_RECORDS_CTE,
    ENVELOPE_JSON_EXPR,
    FLATTENED_UPDATES_CTE,
    SENTIMENT_COUNT_EXPRS,
    SENT_SECONDS_EXPR,
    labelled,
    scored,
    sentiments_cte,
)

_DATED_MESSAGES_CTE = f"""
WITH RECURSIVE {scored("chat_messages")},
dated AS (SELECT *, {SENT_SECONDS_EXPR} AS sent FROM scored WHERE sent IS NOT NULL AND chat_id IS NOT NULL)"""

INGEST_UPDATES_STREAM_SQL = f"""
WITH {FLATTENED_UPDATES_CTE}
SELECT update_id, 'chat-messages' AS topic, 'update-' || update_id AS key, {ENVELOPE_JSON_EXPR} AS value
FROM flattened"""

SCORE_STREAM_SAVED_MODEL_SQL = ENRICH_TOPIC_RECORDS_SQL

UPDATES_TO_ENRICHED_STREAM_SQL = f"""
WITH RECURSIVE {FLATTENED_UPDATES_CTE}, {labelled("flattened")}
SELECT text, user_full_name, from_username, date::VARCHAR AS date, chat_title, chat_name,
       chat_id::VARCHAR AS chat_id, lang, sentiment
FROM labelled"""

SCORE_STREAM_FROM_LATEST_SQL = f"""
WITH RECURSIVE {DECODED_RECORDS_CTE}, {labelled("usable")}
SELECT log_partition, log_offset, text, chat_id, lang, sentiment, if(log_time < '2024-02-26', 1, 2) AS run_no
FROM labelled WHERE log_time >= '2024-02-12'"""

# Assumes that each day's rows fit in a single file.
COMPACT_SCORED_OUTPUT_SQL = f"""
WITH RECURSIVE {DECODED_RECORDS_CTE}, {labelled("usable")}
SELECT log_partition, log_offset, log_time::DATE AS log_day, text, chat_id, lang, sentiment, 1::BIGINT AS day_files
FROM labelled"""

STREAM_MODEL_ROLLOVER_SQL = f"""
WITH RECURSIVE {DECODED_RECORDS_CTE}, {sentiments_cte("usable")}
SELECT log_partition, log_offset, model_name, sentiment
FROM (SELECT *, CASE WHEN log_time < '2024-02-26' THEN 'previous' ELSE 'current' END AS model_name FROM usable)
LEFT JOIN margins USING (message, model_name)"""

STREAM_DECODE_QUARANTINE_SQL = f"""
WITH {DECODED_RECORDS_CTE}
SELECT log_partition, log_offset, status AS reason, hex(value) AS value_hex
FROM decoded WHERE topic = 'chat-messages' AND status IN ('empty', 'malformed')"""

STREAM_DROP_RESENDS_SQL = f"""
WITH RECURSIVE {DECODED_RECORDS_CTE}, {scored("usable")}
SELECT log_partition, log_offset, chat_id, message AS text, sentiment FROM scored
QUALIFY key IS NULL OR row_number() OVER (PARTITION BY key ORDER BY log_time, log_partition, log_offset) = 1"""

STREAM_HOURLY_SENTIMENT_SQL = f"""
WITH RECURSIVE {DECODED_RECORDS_CTE}, {labelled("usable")}
SELECT sent // 3600 * 3600 AS hour_start, lang, count(*) AS messages, {SENTIMENT_COUNT_EXPRS}
FROM (SELECT *, {SENT_SECONDS_EXPR} AS sent FROM labelled)
WHERE epoch_us(log_time) <= (sent + 86400) * 1000000 GROUP BY ALL"""

STREAM_NEGATIVE_ALERTS_SQL = f"""
{_DATED_MESSAGES_CTE}
SELECT chat_id, (sent // 900 - back) * 900 AS window_start, count(*) AS scored,
       count(*) FILTER (sentiment = 0) AS negatives
FROM dated, range(4) steps(back) WHERE message IS NOT NULL
GROUP BY chat_id, window_start HAVING count(*) >= 5 AND 2 * negatives > count(*)"""

STREAM_CHAT_SESSIONS_SQL = f"""
{_DATED_MESSAGES_CTE},
paused AS (SELECT *, sent - lag(sent) OVER (PARTITION BY chat_id ORDER BY sent, archive_id) AS pause FROM dated)
SELECT chat_id, min(sent) AS first_time, max(sent) AS last_time, count(*) AS messages,
       count(*) FILTER (sentiment = 0) AS negatives,
       first(sentiment ORDER BY sent, archive_id) FILTER (sentiment IS NOT NULL) AS opening_sentiment,
       last(sentiment ORDER BY sent, archive_id) FILTER (sentiment IS NOT NULL) AS closing_sentiment
FROM (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY chat_id ORDER BY sent, archive_id) AS session_no
    FROM paused
)
GROUP BY chat_id, session_no"""

STREAM_CHAT_SCOREBOARD_SQL = f"""
WITH RECURSIVE {scored("chat_messages")}
SELECT chat_id, count(*) AS messages, {SENTIMENT_COUNT_EXPRS},
       last(archive_id ORDER BY archived_at, archive_id) AS last_archive_id,
       last(chat_title ORDER BY archived_at, archive_id) AS last_title,
       last(sentiment ORDER BY archived_at, archive_id) AS last_sentiment
FROM scored WHERE chat_id IS NOT NULL GROUP BY chat_id"""
