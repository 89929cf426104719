"""DuckDB SQL common table expressions shared by the SQL equivalents of several jobs."""

from collections.abc import Sequence

from foldwise.exams import FEATURES, MEASUREMENT_COLUMNS

WHITESPACE_CHARS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
NUMBER_PATTERN = r"'-?[0-9]+(\.[0-9]+)?'"
HAS_VALID_CODES = "num_major_vessels < 4 AND thalassemia > 0"
HAS_COMPLETE_FEATURES = " AND ".join(f"isfinite({name}::DOUBLE)" for name in FEATURES)

PARSED_LINES_CTE = f"""
split_lines AS (
    SELECT *, list_transform(string_split(line_text, ','), lambda f: trim(f, {WHITESPACE_CHARS})) AS fields
    FROM exam_lines WHERE line_no != 1 AND trim(line_text, {WHITESPACE_CHARS}) != ''),
parsed AS (
    SELECT line_id, file_id, line_no,
        CASE WHEN len(fields) != 14 THEN 'wrong_width'
            WHEN len(list_filter(fields, lambda f: f != '' AND NOT regexp_full_match(f, {NUMBER_PATTERN})))
                > 0 THEN 'bad_number'
            ELSE 'ok' END AS status,
        {", ".join(
            f"IF(status = 'ok', try_cast(fields[{i}] AS DOUBLE), NULL) AS {name}"
            for i, name in enumerate(MEASUREMENT_COLUMNS, 1)
        )}
    FROM split_lines)"""

CLEAN_EXAMS_CTE = f"""
clean AS (
    SELECT * REPLACE (IF(isfinite(st_depression), st_depression, NULL) AS st_depression)
    FROM exams WHERE {HAS_VALID_CODES})"""

TRAINING_EXAMS_CTE = f"training AS (FROM exams WHERE {HAS_VALID_CODES} AND {HAS_COMPLETE_FEATURES} AND risk IN (0, 1))"

# Fold numbers are allocated round-robin, then sorted and assigned to each class's rows in order.
FOLD_ASSIGNMENT_CTE = f"""{TRAINING_EXAMS_CTE},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY risk ORDER BY exam_id) AS class_rank,
        (row_number() OVER (ORDER BY first_id, exam_id) - 1) % 5 AS dealt
    FROM (SELECT *, min(exam_id) OVER (PARTITION BY risk) AS first_id FROM training)),
folded AS (
    FROM numbered JOIN (
        SELECT risk, dealt::INT AS fold,
            row_number() OVER (PARTITION BY risk ORDER BY dealt) AS class_rank
        FROM numbered) USING (risk, class_rank))"""

# Detect NaN by casting to a string: Parquet min/max statistics exclude NaN, and DuckDB optimizes
# away an `isnan` or range predicate that those statistics appear to resolve.
DISTINCT_PREDICTIONS_CTE = """
kept AS (
    SELECT DISTINCT run_id, exam_id, fold, risk, score,
        IF(margin::VARCHAR NOT LIKE '%nan', margin > 0, score > 0.5)::INT AS prediction
    FROM predictions
    WHERE risk IN (0, 1) AND score BETWEEN 0 AND 1 AND score::VARCHAR NOT LIKE '%nan')"""

RATE_METRIC_AGGS = """avg((risk = prediction)::INT) AS accuracy,
    coalesce(avg(risk) FILTER (prediction = 1), 0) AS "precision",
    coalesce(avg(prediction) FILTER (risk = 1), 0) AS recall,
    coalesce(2 * sum(risk * prediction) / nullif(sum(risk + prediction), 0), 0) AS f1_score"""

CONFUSION_MATRIX_AGGS = """count(*) FILTER (risk = 1 AND prediction = 1) AS tp,
    count(*) FILTER (risk = 0 AND prediction = 1) AS fp,
    count(*) FILTER (risk = 0 AND prediction = 0) AS tn,
    count(*) FILTER (risk = 1 AND prediction = 0) AS fn"""

METRIC_COLUMNS = 'accuracy, "precision", recall, f1_score, roc_auc'


def build_unpivot_subquery(
    source: str, columns: Sequence[str], id_columns: str = ""
) -> str:
    """Build a subquery that unpivots `columns` into `column_name` and `x`, keeping `id_columns`."""
    selects = (
        f"SELECT '{name}' AS column_name, {name}::DOUBLE AS x, {id_columns} FROM {source}"
        for name in columns
    )
    return f"({' UNION ALL '.join(selects)})"


def build_metrics_subquery(keys: str, source: str = "kept") -> str:
    """Build a subquery of per-group metrics, computing ROC AUC from the positives' midranks."""
    return f"""(
    SELECT {keys}, count(*) AS n, sum(risk)::BIGINT AS positives, {RATE_METRIC_AGGS},
        (sum(risk * midrank) - positives * (positives + 1) / 2)
            / nullif(positives * (n - positives), 0) AS roc_auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY score)
            + (count(*) OVER (PARTITION BY {keys}, score) - 1) / 2 AS midrank
        FROM {source})
    GROUP BY {keys})"""
