"""DuckDB SQL for the expected output of each streaming job once all input is processed."""

from foldwise.plans.preprocessing_sql import SCALER_SQL
from foldwise.plans.scoring_sql import MODEL_INPUTS
from foldwise.plans.shared_sql import (
    CONFUSION_MATRIX_AGGS,
    HAS_COMPLETE_FEATURES,
    DISTINCT_PREDICTIONS_CTE,
    PARSED_LINES_CTE,
    RATE_METRIC_AGGS,
    HAS_VALID_CODES,
)

CLEAN_RECORDS_SQL = f"""
WITH {PARSED_LINES_CTE} SELECT * EXCLUDE (line_no, status) FROM parsed WHERE {HAS_VALID_CODES}
"""

DAILY_CLEANING_COUNTS_SQL = f"""
SELECT make_timestamp(epoch_us(coalesce(taken_at, received_at)))::DATE AS exam_day,
    count(*) AS n_before, count(*) FILTER ({HAS_VALID_CODES}) AS n_after,
    count(*) FILTER (epoch_us(received_at) - epoch_us(taken_at) > 86400000000) AS n_late
FROM exams GROUP BY 1
"""

FEATURE_STATISTICS_SQL = f"SELECT * FROM ({SCALER_SQL}) WHERE n > 0"

LATEST_LOGISTIC_SCORES_SQL = f"""
WITH model AS (
    FROM saved_models WHERE kind = 'logistic' ORDER BY saved_at DESC, model_id DESC LIMIT 1),
scored AS (
    SELECT exam_id, 1 / (1 + exp(-intercept - list_dot_product(weights, {MODEL_INPUTS}))) AS score
    FROM (FROM exams WHERE {HAS_VALID_CODES} AND {HAS_COMPLETE_FEATURES}), model)
SELECT exam_id, model_id,
    CASE WHEN score IS NOT NULL THEN 'scored' WHEN {HAS_VALID_CODES} THEN 'incomplete'
        ELSE 'invalid' END AS status,
    score, (score > 0.5)::INT AS prediction
FROM exams LEFT JOIN scored USING (exam_id), model
"""

RUN_CONFUSION_RATES_SQL = f"WITH {DISTINCT_PREDICTIONS_CTE} SELECT run_id, {CONFUSION_MATRIX_AGGS}, {RATE_METRIC_AGGS} FROM kept GROUP BY run_id"
