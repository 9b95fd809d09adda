"""DuckDB reference queries for the profile jobs."""

from chatlens.plans.shared_sql import (
    BUNDLED_PROFILES_CTE,
    best_language_sql,
    ngrams_cte,
    pruned_profiles_sql,
)

_LABELLED_NGRAMS_CTE = ngrams_cte(
    "(SELECT * FROM language_samples WHERE lang IS NOT NULL)", "lang", "text"
)

LANGUAGE_PROFILE_SCAN_SQL = (
    f"WITH {BUNDLED_PROFILES_CTE} SELECT *, gram_count / total AS share FROM shipped"
)

CHAR_NGRAM_COUNTS_SQL = (
    f"WITH {ngrams_cte('language_samples', 'sample_id', 'text')} SELECT * FROM grams"
)

BUILD_LANGUAGE_PROFILES_SQL = (
    f"WITH {_LABELLED_NGRAMS_CTE} {pruned_profiles_sql('grams')}"
)

MERGE_LANGUAGE_PROFILES_SQL = f"""
WITH {BUNDLED_PROFILES_CTE}, {_LABELLED_NGRAMS_CTE},
added AS (
    SELECT lang, gram, gram_count FROM shipped SEMI JOIN grams USING (lang) UNION ALL SELECT * FROM grams
),
merged AS (({pruned_profiles_sql("added")}) UNION ALL SELECT * FROM shipped ANTI JOIN grams USING (lang))
SELECT lang, gram, shipped.gram_count AS old_count, merged.gram_count, merged.total
FROM merged LEFT JOIN shipped USING (lang, gram)"""


def _round_labels_cte(round_no: int) -> str:
    return f"""
labels_{round_no} AS MATERIALIZED (
    SELECT {round_no} AS round_no, archive_id, coalesce(lang, 'unknown') AS lang
    FROM texts LEFT JOIN ({best_language_sql("archive_id", f"profiles_{round_no}")}) USING (archive_id)
)"""


def _round_profiles_cte(round_no: int) -> str:
    return f"""
tagged_{round_no} AS (SELECT * FROM grams JOIN labels_{round_no - 1} USING (archive_id) WHERE lang <> 'unknown'),
profiles_{round_no} AS MATERIALIZED (
    ({pruned_profiles_sql(f"tagged_{round_no}")})
    UNION ALL SELECT * FROM profiles_{round_no - 1} WHERE lang NOT IN (SELECT lang FROM labels_{round_no - 1})
), {_round_labels_cte(round_no)}"""


ADAPT_PROFILES_TO_CHATS_SQL = f"""
WITH {BUNDLED_PROFILES_CTE}, profiles_0 AS (FROM shipped),
texts AS (SELECT archive_id, message FROM chat_messages WHERE message IS NOT NULL),
{ngrams_cte("texts", "archive_id", "message")}, {_round_labels_cte(0)}, {_round_profiles_cte(1)}, {_round_profiles_cte(2)}, {_round_profiles_cte(3)}
SELECT round_no, lang, count(*) AS messages, count(*) FILTER (lang <> earlier) AS gained
FROM (
    SELECT *, lag(lang) OVER (PARTITION BY archive_id ORDER BY round_no) AS earlier
    FROM (FROM labels_0 UNION ALL FROM labels_1 UNION ALL FROM labels_2 UNION ALL FROM labels_3)
)
GROUP BY round_no, lang"""
