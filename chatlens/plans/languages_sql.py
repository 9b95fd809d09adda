"""DuckDB reference queries for the language jobs."""

from chatlens.plans.shared_sql import (
    BUNDLED_PROFILES_CTE,
    best_language_sql,
    detected,
    ngrams_cte,
    language_scores_sql,
    pruned_profiles_sql,
    words_expr,
)

DETECT_LANGUAGE_SQL = (
    f"WITH {detected('chat_messages')} SELECT archive_id, lang FROM detected"
)

LANGUAGE_CANDIDATES_SQL = f"""
WITH {BUNDLED_PROFILES_CTE}, {ngrams_cte("chat_messages", "archive_id", "message")},
found AS ({language_scores_sql("archive_id", "shipped")}),
odds AS (
    SELECT archive_id, lang, coalesce(score, 0) AS points,
           exp((points - max(score) OVER (PARTITION BY archive_id)) / 1e6) AS odds
    FROM (SELECT DISTINCT archive_id FROM found) CROSS JOIN (SELECT DISTINCT lang FROM shipped)
    LEFT JOIN found USING (archive_id, lang)
)
SELECT archive_id, lang, row_number() OVER (PARTITION BY archive_id ORDER BY points DESC, lang)::INT AS place,
       odds / sum(odds) OVER (PARTITION BY archive_id) AS probability
FROM odds QUALIFY probability >= 0.1"""

UNKNOWN_LANGUAGE_REASONS_SQL = f"""
WITH {detected("chat_messages")}
SELECT CASE WHEN message IS NULL THEN 'no_text' WHEN words = [] THEN 'no_words' ELSE 'no_known_gram' END AS reason,
       coalesce(words[1][1], '') AS first_letter, count(*) AS messages, count(DISTINCT chat_id) AS chats
FROM (SELECT *, {words_expr("message")} AS words FROM detected WHERE lang = 'unknown') GROUP BY ALL"""

LANGUAGE_CONFUSION_MATRIX_SQL = f"""
WITH {detected("language_samples", "text", "detected_lang")}
SELECT *, samples / sum(samples) OVER (PARTITION BY tagged_lang) AS share_of_tagged,
       samples / sum(samples) OVER (PARTITION BY detected_lang) AS share_of_detected
FROM (
    SELECT lang AS tagged_lang, detected_lang, count(*) AS samples FROM detected WHERE lang IS NOT NULL GROUP BY ALL
)"""

LANGUAGE_ACCURACY_BY_LENGTH_SQL = f"""
WITH {detected("language_samples", "text", "found")}
SELECT coalesce(list_max([1::BIGINT << k FOR k IN range(40) IF 1::BIGINT << k <= size]), 0) AS min_words,
       count(*) AS samples, count(*) FILTER (found = lang) AS correct,
       count(*) FILTER (found = 'unknown') AS undetected, correct / samples AS accuracy
FROM (SELECT *, len({words_expr("text")}) AS size FROM detected)
WHERE text IS NOT NULL AND lang IN (SELECT lang FROM shipped) GROUP BY min_words"""


def _holdout_predictions_sql(fold: int) -> str:
    train_ngrams = (
        f"(SELECT * FROM grams JOIN tagged USING (sample_id) WHERE fold <> {fold})"
    )
    holdout_ngrams = (
        f"(SELECT grams.* FROM grams JOIN tagged USING (sample_id) WHERE fold = {fold})"
    )
    return best_language_sql(
        "sample_id", f"({pruned_profiles_sql(train_ngrams)})", holdout_ngrams
    )


CROSS_VALIDATE_LANGUAGE_PROFILES_SQL = f"""
WITH tagged AS (
    SELECT *, (sample_id % 5 + 5) % 5 AS fold FROM language_samples WHERE lang IS NOT NULL AND text IS NOT NULL
),
{ngrams_cte("tagged", "sample_id", "text")},
held_out AS (
    SELECT tagged.lang, coalesce(best.lang, 'unknown') AS found
    FROM tagged LEFT JOIN ({" UNION ALL ".join(map(_holdout_predictions_sql, range(5)))}) best USING (sample_id)
)
SELECT lang, count(*) AS samples, count(*) FILTER (found = lang) AS correct,
       count(*) FILTER (found = 'unknown') AS undetected,
       (SELECT count(*) FROM held_out claims WHERE claims.found = tags.lang) AS claimed, correct / samples AS recall
FROM held_out tags GROUP BY lang"""
