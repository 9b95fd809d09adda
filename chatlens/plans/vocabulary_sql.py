"""DuckDB reference queries for the vocabulary jobs."""

from chatlens.plans.shared_sql import (
    CLEANED_TEXT_EXPR,
    EXAMPLES_CTE,
    detected,
    scored,
    tokens_cte,
)

_BUCKET_TOKENS_CTE = f"""{EXAMPLES_CTE}, {tokens_cte("examples")},
bucket_tokens AS (
    SELECT bucket, count(*) AS distinct_tokens, sum(uses)::BIGINT AS occurrences,
           first(token ORDER BY uses DESC, token) AS top_token, max(uses) / sum(uses) AS top_share
    FROM (SELECT bucket, token, count(*) AS uses FROM examples JOIN tokens USING (message) GROUP BY ALL)
    GROUP BY bucket
)"""
_ALL_TOKENS_CTE = tokens_cte(
    "(SELECT message FROM examples UNION ALL SELECT message FROM chat_messages)"
)

HASH_COLLISION_REPORT_SQL = f"""
WITH {_BUCKET_TOKENS_CTE}
SELECT bucket::INT AS bucket, coalesce(distinct_tokens, 0) AS distinct_tokens,
       coalesce(occurrences, 0) AS occurrences, top_token, top_share
FROM range(2000) every(bucket) LEFT JOIN bucket_tokens USING (bucket)"""

MODEL_BUCKET_USAGE_SQL = f"""
WITH {_BUCKET_TOKENS_CTE},
tested AS (
    SELECT node.bucket, count(*) AS splits, count(DISTINCT tree_no) AS trees
    FROM (SELECT tree_no, unnest(nodes) AS node FROM model_trees WHERE model_name = 'current')
    WHERE node.bucket IS NOT NULL GROUP BY ALL
),
filled AS (
    SELECT bucket, count(*) AS holders, avg(label) AS positive_share
    FROM (SELECT DISTINCT post_id, label, bucket FROM examples JOIN tokens USING (message)) GROUP BY ALL
)
SELECT bucket, splits, trees, coalesce(holders, 0) AS examples, positive_share, top_token
FROM tested LEFT JOIN filled USING (bucket) LEFT JOIN bucket_tokens USING (bucket)"""

LABEL_WORD_LEAKAGE_SQL = f"""
WITH {EXAMPLES_CTE}
SELECT word, label, count(message) AS examples, count(*) FILTER (contains(lower(message), word)) AS with_word,
       with_word / nullif(count(message), 0) AS share,
       count(*) FILTER (contains({CLEANED_TEXT_EXPR}, word)) AS left_after_cleaning
FROM (SELECT unnest(['добре', 'погано', 'поганий']) AS word) CROSS JOIN (SELECT unnest([0, 1]) AS label)
LEFT JOIN examples USING (label)
GROUP BY word, label"""

FEATURE_DRIFT_SQL = f"""
WITH {EXAMPLES_CTE}, {_ALL_TOKENS_CTE},
training AS (SELECT bucket, count(*) AS trained FROM examples JOIN tokens USING (message) GROUP BY ALL),
weekly AS (
    SELECT date_trunc('week', archived_at)::DATE AS week_start, bucket, count(*) AS seen
    FROM chat_messages JOIN tokens USING (message) GROUP BY ALL
),
gaps AS (
    SELECT week_start, bucket, week_total, training_total,
           abs(coalesce(seen, 0) * training_total - coalesce(trained, 0) * week_total) AS gap
    FROM (SELECT week_start, sum(seen) AS week_total FROM weekly GROUP BY ALL)
    CROSS JOIN (SELECT sum(trained) AS training_total FROM training) CROSS JOIN range(2000) every(bucket)
    LEFT JOIN weekly USING (week_start, bucket) LEFT JOIN training USING (bucket)
)
SELECT week_start, week_total::BIGINT AS tokens, sum(gap) / (2 * week_total * training_total) AS distance,
       (first(bucket ORDER BY gap DESC, bucket) FILTER (gap IS NOT NULL))::INT AS top_bucket
FROM gaps GROUP BY week_start, week_total, training_total"""

UNSEEN_TOKEN_RATE_SQL = f"""
WITH {EXAMPLES_CTE}, {_ALL_TOKENS_CTE}, {detected("chat_messages")},
per_text AS (
    SELECT message, count(*) AS size,
           count(*) FILTER (token NOT IN (SELECT token FROM tokens SEMI JOIN examples USING (message))) AS unseen
    FROM tokens WHERE token <> '' GROUP BY message
)
SELECT lang, count(*) AS messages, coalesce(sum(size), 0)::BIGINT AS tokens,
       coalesce(sum(unseen), 0)::BIGINT AS unseen_tokens, sum(unseen) / sum(size) AS unseen_share,
       count(*) FILTER (size IS NOT DISTINCT FROM unseen) AS blind_messages
FROM detected LEFT JOIN per_text USING (message) WHERE message IS NOT NULL GROUP BY lang"""

SENTIMENT_TOP_TOKENS_SQL = f"""
WITH RECURSIVE {scored("chat_messages")},
held AS (
    SELECT mood, token, count(*) FILTER (sentiment = own) AS messages,
           count(*) FILTER (sentiment <> own) AS other_messages, (messages + 1) / (other_messages + 1) AS ratio
    FROM scored JOIN (SELECT DISTINCT message, token FROM tokens WHERE token <> '') USING (message),
         (VALUES ('positive', 1), ('negative', 0)) moods(mood, own)
    GROUP BY mood, token
)
SELECT mood, row_number() OVER (PARTITION BY mood ORDER BY ratio DESC, messages DESC, token)::INT AS place, token,
       messages, other_messages, ratio
FROM held WHERE messages >= 5 QUALIFY place <= 25"""
