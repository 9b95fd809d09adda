"""DuckDB reference queries for the chat and sender jobs."""

from chatlens.plans.shared_sql import (
    SENTIMENT_COUNT_EXPRS,
    SENT_DAY_EXPR,
    detected,
    labelled,
    scored,
)

_SCORED_MESSAGES_CTE = f"WITH RECURSIVE {scored('chat_messages')}"

CHAT_DAILY_SENTIMENT_SQL = f"""
{_SCORED_MESSAGES_CTE},
days AS (SELECT chat_id, {SENT_DAY_EXPR} AS sent_day, count(*) AS messages, {SENTIMENT_COUNT_EXPRS} FROM scored GROUP BY ALL)
SELECT *, positives / nullif(positives + negatives, 0) AS positive_share,
       sum(positives) OVER week / nullif(sum(positives + negatives) OVER week, 0) AS week_positive_share
FROM days WHERE chat_id IS NOT NULL AND sent_day IS NOT NULL
WINDOW week AS (PARTITION BY chat_id ORDER BY sent_day RANGE INTERVAL 6 DAYS PRECEDING)"""

MOST_NEGATIVE_CHATS_SQL = f"""
{_SCORED_MESSAGES_CTE},
weeks AS (
    SELECT date_trunc('week', {SENT_DAY_EXPR})::DATE AS week_start, chat_id, count(sentiment) AS scored, {SENTIMENT_COUNT_EXPRS}
    FROM scored GROUP BY ALL
)
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY negatives / scored DESC, scored DESC, chat_id)::INT
           AS place,
       chat_id, scored, negatives, negatives / scored AS negative_share
FROM weeks WHERE week_start IS NOT NULL AND chat_id IS NOT NULL AND scored >= 10 QUALIFY place <= 10"""

SENDER_SUMMARY_SQL = f"""
{_SCORED_MESSAGES_CTE},
numbered AS (
    SELECT *, count(*) FILTER (sentiment = 1) OVER (PARTITION BY from_username ORDER BY archived_at, archive_id) AS run
    FROM scored WHERE from_username IS NOT NULL
)
SELECT from_username, count(*) AS messages, count(DISTINCT chat_id) AS chats,
       last(user_full_name ORDER BY archived_at, archive_id) FILTER (user_full_name IS NOT NULL) AS latest_name,
       {SENTIMENT_COUNT_EXPRS}, max(run_length) AS longest_negative_run
FROM (SELECT *, count(*) FILTER (sentiment = 0) OVER (PARTITION BY from_username, run) AS run_length FROM numbered)
GROUP BY from_username"""

CHAT_LANGUAGE_MIX_SQL = f"""
WITH {detected("chat_messages")},
mix AS (
    SELECT chat_id, lang, count(*) AS messages, count(DISTINCT from_username) AS senders
    FROM detected WHERE chat_id IS NOT NULL AND message IS NOT NULL GROUP BY ALL
),
chats AS (
    SELECT chat_id, sum(messages) AS total, first(lang ORDER BY messages DESC, lang) FILTER (lang <> 'unknown') AS main
    FROM mix GROUP BY chat_id
)
SELECT chat_id, lang, messages, messages / total AS share, senders, lang IS NOT DISTINCT FROM main AS is_main
FROM mix JOIN chats USING (chat_id)"""

LANGUAGE_SENTIMENT_ROLLUP_SQL = f"""
WITH RECURSIVE {labelled("chat_messages")}
SELECT coalesce(found, 'all') AS lang, coalesce(kind, 'all') AS chat_kind, count(*) AS messages,
       count(DISTINCT chat_id) AS chats, {SENTIMENT_COUNT_EXPRS},
       positives / nullif(positives + negatives, 0) AS positive_share
FROM (
    SELECT lang AS found, chat_id, sentiment,
           CASE WHEN chat_id IS NULL THEN 'missing' WHEN chat_id LIKE '-%' THEN 'group' ELSE 'private' END AS kind
    FROM labelled
)
GROUP BY CUBE (found, kind)"""
