"""DuckDB reference queries for the evaluation jobs."""

from chatlens.plans.shared_sql import CLEANED_TEXT_EXPR, EXAMPLES_CTE, scored

_SCORED_EXAMPLES_CTE = f"WITH RECURSIVE {EXAMPLES_CTE}, {scored('examples')}"

SAVED_MODEL_REPORT_SQL = f"""
{_SCORED_EXAMPLES_CTE},
tallies AS (
    SELECT model_name, label, count(sentiment) AS total, count(*) FILTER (sentiment = label) AS correct
    FROM (SELECT DISTINCT model_name, unnest([0, 1]) AS label FROM model_trees)
    LEFT JOIN (FROM examples JOIN margins USING (message)) USING (model_name, label)
    GROUP BY model_name, label
)
SELECT *, correct / nullif(total, 0) AS recall,
       sum(total - correct) OVER model / nullif(sum(total) OVER model, 0) AS model_error
FROM tallies WINDOW model AS (PARTITION BY model_name)"""

BOOSTING_ROUND_ERRORS_SQL = f"""
{_SCORED_EXAMPLES_CTE},
stages AS (
    SELECT item, model_name, tree_no,
           round(sum(value) OVER (PARTITION BY item, model_name ORDER BY tree_no), 9) AS margin
    FROM leaves
)
SELECT model_name, tree_no AS tree_count, count(label) AS examples,
       count(*) FILTER ((margin > 0)::INT <> label) AS wrong, wrong / nullif(count(label), 0) AS error,
       avg(2 * ln(1 + exp(-2 * (2 * label - 1) * margin))) AS log_loss
FROM model_trees
LEFT JOIN (FROM examples JOIN texts USING (message) JOIN stages USING (item)) USING (model_name, tree_no)
GROUP BY model_name, tree_no"""

PREDICTION_SAMPLE_SQL = f"""
{_SCORED_EXAMPLES_CTE}
SELECT post_id, label, sentiment AS prediction, rtrim({CLEANED_TEXT_EXPR}, ' ') AS text
FROM scored ORDER BY post_id LIMIT 100"""

WORST_MISTAKES_SQL = f"""
{_SCORED_EXAMPLES_CTE}
SELECT label, row_number() OVER (PARTITION BY label ORDER BY abs(margin) DESC, post_id)::INT AS place, post_id,
       margin, message
FROM scored WHERE sentiment <> label QUALIFY place <= 50"""

ROC_CURVE_SQL = f"""
{_SCORED_EXAMPLES_CTE},
ranked AS (
    SELECT label, rank() OVER (ORDER BY margin) + (count(*) OVER (PARTITION BY margin) - 1) / 2 AS middle_rank
    FROM scored
),
overall AS (
    SELECT nullif(sum(label), 0) AS ones, nullif(sum(1 - label), 0) AS zeros,
           (sum(label * middle_rank) - ones * (ones + 1) / 2) / (ones * zeros) AS auc
    FROM ranked
)
SELECT DISTINCT margin AS threshold, sum(label) OVER falling::BIGINT AS true_positives,
       sum(1 - label) OVER falling::BIGINT AS false_positives, true_positives / ones AS true_rate,
       false_positives / zeros AS false_rate, auc
FROM scored, overall WINDOW falling AS (ORDER BY margin DESC)"""
