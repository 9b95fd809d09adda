"""Shared CTEs and SQL expressions used to build the DuckDB reference queries."""

EXAMPLES_CTE = """
examples AS (
    SELECT post_id, (is_positive = 'true')::INT AS label, message FROM labelled_posts
    WHERE message IS NOT NULL AND (contains(is_positive, 'true') OR contains(is_positive, 'false'))
)"""

CLEANED_TEXT_EXPR = "replace(replace(replace(lower(message), 'добре', ''), 'погано', ''), 'поганий', '')"
SENT_SECONDS_EXPR = (
    "CASE WHEN regexp_full_match(date, '[0-9]{1,10}') THEN date::BIGINT END"
)
SENT_DAY_EXPR = f"DATE '1970-01-01' + (({SENT_SECONDS_EXPR}) // 86400)::INT"
SENTIMENT_COUNT_EXPRS = "count(*) FILTER (sentiment = 1) AS positives, count(*) FILTER (sentiment = 0) AS negatives"

BUNDLED_PROFILES_CTE = """
shipped AS (
    SELECT p.name AS lang, e.key AS gram, length(e.key)::INT AS n, e.value AS gram_count,
           p.n_words[length(e.key)] AS total
    FROM (
        SELECT {name: p.name, n_words: p.n_words} AS p, unnest(map_entries(p.freq)) AS e
        FROM (
            SELECT body::JSON::STRUCT(freq MAP(VARCHAR, BIGINT), n_words BIGINT[], name VARCHAR) AS p
            FROM language_profiles
        )
    )
)"""

DECODED_RECORDS_CTE = """
decoded AS (
    SELECT * EXCLUDE (text, object),
           CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
                WHEN object IS NULL THEN 'malformed'
                WHEN (object ->> 'message') IS NULL THEN 'no_text' ELSE 'ok' END AS status,
           object ->> 'message' AS message, object ->> 'user_full_name' AS user_full_name,
           object ->> 'from_username' AS from_username, object ->> 'date' AS date,
           object ->> 'chat_title' AS chat_title, object ->> 'chat_name' AS chat_name,
           object ->> 'chat_id' AS chat_id
    FROM (
        SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS object
        FROM (SELECT *, try(decode(value)) AS text FROM topic_records)
    )
),
usable AS (SELECT * FROM decoded WHERE topic = 'chat-messages' AND status IN ('ok', 'no_text'))"""

FLATTENED_UPDATES_CTE = """
flattened AS (
    SELECT update_id, m.text AS message,
           coalesce(m."from".first_name, 'undefined') || ' ' || coalesce(m."from".last_name, 'undefined')
               AS user_full_name,
           m."from".username AS from_username, m.date AS date,
           coalesce(nullif(m.chat.title, ''), user_full_name) AS chat_title,
           coalesce(nullif(m.chat.chat_name, ''), m."from".username) AS chat_name, m.chat.id AS chat_id
    FROM (SELECT update_id, message AS m FROM chat_updates)
    WHERE m."from" IS NOT NULL AND m.chat IS NOT NULL
)"""

# Merging into an empty object drops the null fields.
ENVELOPE_JSON_EXPR = """json_merge_patch('{}', json_object(
    'message', message, 'user_full_name', user_full_name, 'from_username', from_username, 'date', date,
    'chat_title', chat_title, 'chat_name', chat_name, 'chat_id', chat_id))::VARCHAR"""


def _rotate_left_expr(value: str, bits: int) -> str:
    return f"(({value}) * {2**bits} % {2**32} + ({value}) // {2 ** (32 - bits)})"


def tokens_cte(source: str) -> str:
    """Build the ``tokens(message, token_no, token, bucket)`` CTE for the distinct messages in ``source``.

    Buckets use Murmur3 with seed 42, mixing each tail byte after the last full block as a separate block.
    """
    return f"""
cut AS (
    SELECT message, generate_subscripts(pieces, 1)::INT - 1 AS token_no, unnest(pieces) AS token
    FROM (
        SELECT message, {CLEANED_TEXT_EXPR} AS cleaned,
               CASE WHEN regexp_full_match(cleaned, ' +') THEN []
                    ELSE string_split(rtrim(cleaned, ' '), ' ') END AS pieces
        FROM (SELECT DISTINCT message FROM {source})
    )
),
token_blocks AS MATERIALIZED (
    SELECT token, len(b) AS size,
           [b[i] + 256 * b[i + 1] + 65536 * b[i + 2] + 16777216 * b[i + 3] FOR i IN range(1, len(b) - 2, 4)]
           || [CASE WHEN x < 128 THEN x ELSE x + 4294967040 END FOR x IN b[len(b) // 4 * 4 + 1:]] AS blocks
    FROM (
        SELECT token, [('0x' || x)::INT::HUGEINT FOR x IN regexp_extract_all(hex(token), '..')] AS b
        FROM (SELECT DISTINCT token FROM cut)
    )
),
token_states AS MATERIALIZED (
    SELECT token, xor(size::HUGEINT, list_reduce(
        [42::HUGEINT] || [{_rotate_left_expr("k * 3432918353 % 4294967296", 15)} * 461845907 % 4294967296 FOR k IN blocks],
        lambda h, k: ({_rotate_left_expr("xor(h, k)", 13)} * 5 + 3864292196) % 4294967296)) AS h0
    FROM token_blocks
),
tokens AS (
    SELECT message, token_no, token, ((signed % 2000 + 2000) % 2000)::INT AS bucket
    FROM cut JOIN (
        SELECT token, xor(h0, h0 // 65536) * 2246822507 % 4294967296 AS h1,
               xor(h1, h1 // 8192) * 3266489909 % 4294967296 AS h2, xor(h2, h2 // 65536) AS h3,
               CASE WHEN h3 < 2147483648 THEN h3 ELSE h3 - 4294967296 END AS signed
        FROM token_states
    ) USING (token)
)"""


def leaves_cte(items: str, counts: str) -> str:
    """Build the ``leaves(item, model_name, tree_no, value)`` CTE by traversing each tree for each item.

    Expects the relations ``items(item)`` and ``counts(item, bucket, amount)``.
    """
    return f"""
nodes AS (SELECT model_name, tree_no, weight, unnest(nodes, recursive := true) FROM model_trees),
walk AS (
    SELECT item, nodes.* FROM {items}, nodes WHERE node_id = 1
    UNION ALL
    SELECT step.item, nodes.*
    FROM (
        SELECT item, model_name, tree_no,
               CASE WHEN coalesce(amount, 0) <= threshold THEN left_id ELSE right_id END AS node_id
        FROM walk LEFT JOIN {counts} USING (item, bucket)
    ) step JOIN nodes USING (model_name, tree_no, node_id)
),
leaves AS (SELECT item, model_name, tree_no, weight * prediction AS value FROM walk WHERE bucket IS NULL)"""


def sentiments_cte(source: str) -> str:
    """Build the ``margins`` CTE (per distinct message and model) and ``sentiments`` CTE (current model only)."""
    return f"""{tokens_cte(source)},
texts AS MATERIALIZED (
    SELECT message, row_number() OVER () AS item
    FROM (SELECT DISTINCT message FROM {source} WHERE message IS NOT NULL)
),
term_counts AS (SELECT item, bucket, count(*) AS amount FROM tokens JOIN texts USING (message) GROUP BY ALL),
{leaves_cte("texts", "term_counts")},
margins AS (
    SELECT message, model_name, margin, (margin > 0)::DOUBLE AS sentiment
    FROM (SELECT item, model_name, round(sum(value), 9) AS margin FROM leaves GROUP BY ALL) JOIN texts USING (item)
),
sentiments AS (SELECT message, margin, sentiment FROM margins WHERE model_name = 'current')"""


def words_expr(text_col: str) -> str:
    """Build an expression that normalizes the characters in ``text_col`` by script and extracts a list of words."""
    return rf"""regexp_extract_all(
        regexp_replace(regexp_replace(regexp_replace(regexp_replace(replace({text_col}, chr(1740), chr(1610)),
            '[\x{{3040}}-\x{{309F}}]', 'あ', 'g'), '[\x{{30A0}}-\x{{30FF}}]', 'ア', 'g'),
            '[\x{{AC00}}-\x{{D7AF}}]', '가', 'g'), '[\x{{1EA0}}-\x{{1EFF}}]', 'ể', 'g'),
        '[\p{{L}}\p{{M}}]+')"""


def ngrams_cte(source: str, key_col: str, text_col: str) -> str:
    """Build the ``grams(<key_col>, gram, gram_count)`` CTE of character n-gram counts."""
    return f"""
grams AS MATERIALIZED (
    SELECT {key_col}, gram, count(*) AS gram_count
    FROM (
        SELECT {key_col}, unnest([padded[i:i + n - 1] FOR i IN range(1, length(padded) - n + 2)]) AS gram
        FROM (SELECT {key_col}, ' ' || unnest({words_expr(text_col)}) || ' ' AS padded FROM {source}), range(1, 4) t(n)
    )
    WHERE gram <> ' ' GROUP BY ALL
)"""


def pruned_profiles_sql(counts: str) -> str:
    """Build a query that aggregates ``counts(lang, gram, gram_count)`` into profiles, pruning rare n-grams."""
    return f"""
    SELECT lang, gram, length(gram)::INT AS n, gram_count,
           sum(gram_count) OVER (PARTITION BY lang, length(gram))::BIGINT AS total
    FROM (
        SELECT * FROM (SELECT lang, gram, sum(gram_count)::BIGINT AS gram_count FROM {counts} GROUP BY ALL)
        QUALIFY 10000 * gram_count >= sum(gram_count) FILTER (length(gram) = 1) OVER (PARTITION BY lang)
    )"""


def language_scores_sql(key_col: str, profiles: str, grams: str = "grams") -> str:
    """Build a query returning ``<key_col>, lang, score`` for languages that match any of the key's n-grams."""
    return f"""
    SELECT {key_col}, p.lang, sum(g.gram_count * round(1e6 * ln(1 + p.gram_count / p.total / 5e-5))::BIGINT) AS score
    FROM {grams} g JOIN {profiles} p USING (gram) GROUP BY ALL"""


def best_language_sql(key_col: str, profiles: str, grams: str = "grams") -> str:
    """Build a query returning ``<key_col>, lang`` with the highest-scoring language per key."""
    return f"""
    SELECT {key_col}, first(lang ORDER BY score DESC, lang) AS lang
    FROM ({language_scores_sql(key_col, profiles, grams)}) GROUP BY ALL"""


def languages_cte(source: str, text_col: str = "message") -> str:
    """Build the ``languages(<text_col>, detected)`` CTE for the distinct texts that match a bundled profile."""
    return f"""{BUNDLED_PROFILES_CTE},
wordings AS MATERIALIZED (
    SELECT {text_col}, row_number() OVER () AS wording FROM (SELECT DISTINCT {text_col} FROM {source})
),
{ngrams_cte("wordings", "wording", text_col)},
languages AS (
    SELECT {text_col}, lang AS detected FROM ({best_language_sql("wording", "shipped")}) JOIN wordings USING (wording)
)"""


def scored(source: str) -> str:
    """Build the ``scored`` CTE, which adds ``margin`` and ``sentiment`` to ``source``."""
    return f"""{sentiments_cte(source)},
scored AS (SELECT * FROM {source} LEFT JOIN sentiments USING (message))"""


def detected(source: str, text_col: str = "message", output_col: str = "lang") -> str:
    """Build the ``detected`` CTE, which adds the detected language to ``source`` as ``output_col``."""
    return f"""{languages_cte(source, text_col)},
detected AS (
    SELECT * EXCLUDE (detected), coalesce(detected, 'unknown') AS {output_col}
    FROM {source} LEFT JOIN languages USING ({text_col})
)"""


def labelled(source: str) -> str:
    """Build the ``labelled`` CTE, which adds ``text``, ``lang`` and ``sentiment`` to ``source``."""
    return f"""{scored(source)}, {detected("scored")},
labelled AS (SELECT *, message AS text FROM detected)"""
