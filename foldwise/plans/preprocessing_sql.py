"""DuckDB reference queries that define the expected output of the preprocessing jobs."""

from foldwise.exams import FEATURES
from foldwise.plans.shared_sql import (
    CLEAN_EXAMS_CTE,
    HAS_COMPLETE_FEATURES,
    FOLD_ASSIGNMENT_CTE,
    TRAINING_EXAMS_CTE,
    HAS_VALID_CODES,
    build_unpivot_subquery,
)

_SCALER_AGGS = (
    "count(x) AS n, avg(x) AS mean, IF(min(x) = max(x), 1, stddev_pop(x)) AS scale"
)
_CUTOFF_TIMESTAMP = "TIMESTAMPTZ '2024-10-01 00:00:00+00'"
_FEATURE_SCALER_AGGS = ", ".join(
    f"avg({x}) AS {x}_mean, IF(min({x}) = max({x}), 1, stddev_pop({x})) AS {x}_scale"
    for x in FEATURES
)
_STANDARDIZED_COLUMNS = ", ".join(
    f"({x} - {x}_mean) / {x}_scale AS {x}" for x in FEATURES
)

SITE_CLEANING_COUNTS_SQL = """
SELECT site_id, count(*) AS n_before,
    count(*) FILTER (NOT vessels) AS fail_vessels,
    count(*) FILTER (NOT thal) AS fail_thalassemia,
    count(*) FILTER (NOT vessels AND NOT thal) AS fail_both,
    count(*) FILTER (vessels AND thal) AS n_after
FROM (
    SELECT site_id, (num_major_vessels < 4) IS TRUE AS vessels, (thalassemia > 0) IS TRUE AS thal
    FROM exams)
GROUP BY site_id
"""

REJECTED_EXAMS_SQL = f"""
SELECT exam_id, site_id, IF({HAS_VALID_CODES}, 'training', 'cleaning') AS stage,
    concat_ws(',', IF(num_major_vessels < 4, NULL, 'vessels'),
        IF(thalassemia > 0, NULL, 'thalassemia'), IF({HAS_COMPLETE_FEATURES}, NULL, 'features'),
        IF(risk IN (0, 1), NULL, 'label')) AS reasons
FROM exams WHERE reasons != ''
"""

CONSECUTIVE_FOLDS_SQL = f"""
WITH {FOLD_ASSIGNMENT_CTE}
SELECT exam_id, risk, row_number() OVER (ORDER BY exam_id) - 1 AS pos, fold FROM folded
"""

FOLD_SPLIT_SUMMARY_SQL = f"""
WITH {FOLD_ASSIGNMENT_CTE}
SELECT split::INT AS fold, IF(folded.fold = split, 'validation', 'training') AS side, risk,
    count(*) AS n, min(exam_id) AS first_exam_id, max(exam_id) AS last_exam_id,
    sum(age)::BIGINT AS age_sum
FROM folded, range(5) splits(split) GROUP BY 1, 2, 3
"""

BALANCED_WEIGHTS_SQL = f"""
WITH {TRAINING_EXAMS_CTE}
SELECT exam_id, risk,
    count(*) OVER () / (count(DISTINCT risk) OVER () * count(*) OVER (PARTITION BY risk)) AS weight
FROM training
"""

SCALER_SQL = f"""
WITH {CLEAN_EXAMS_CTE}
SELECT column_name AS feature, {_SCALER_AGGS}
FROM unnest({list(FEATURES)}) listed(column_name)
LEFT JOIN {build_unpivot_subquery("clean", FEATURES)} USING (column_name) GROUP BY 1
"""

FOLD_SCALERS_SQL = f"""
WITH {FOLD_ASSIGNMENT_CTE}
SELECT split::INT AS fold, column_name AS feature, {_SCALER_AGGS}
FROM {build_unpivot_subquery("folded", FEATURES, "fold AS own")} JOIN range(5) splits(split) ON own != split
GROUP BY 1, 2
"""

SCALED_LATER_EXAMS_SQL = f"""
WITH {CLEAN_EXAMS_CTE}
SELECT exam_id, {_STANDARDIZED_COLUMNS}
FROM clean, (SELECT {_FEATURE_SCALER_AGGS} FROM clean WHERE received_at < {_CUTOFF_TIMESTAMP})
WHERE received_at >= {_CUTOFF_TIMESTAMP}
"""

SCALED_FEATURES_SQL = f"""
WITH {CLEAN_EXAMS_CTE}
SELECT exam_id, {_STANDARDIZED_COLUMNS}, risk::DOUBLE AS risk FROM clean, (SELECT {_FEATURE_SCALER_AGGS} FROM clean)
"""
