"""DuckDB reference queries that define the expected output of the evaluation jobs."""

from foldwise.plans.shared_sql import (
    CONFUSION_MATRIX_AGGS,
    DISTINCT_PREDICTIONS_CTE,
    METRIC_COLUMNS,
    RATE_METRIC_AGGS,
    build_metrics_subquery,
)

_UNPIVOT_METRICS = f"UNPIVOT INCLUDE NULLS (figure FOR metric IN ({METRIC_COLUMNS}))"

ALIGNMENT_SQL = """
SELECT DISTINCT p.run_id, p.exam_id, p.fold, p.risk AS run_risk, e.site_id, e.risk AS exam_risk,
    CASE WHEN e.exam_id IS NULL THEN 'no_exam' WHEN p.risk = e.risk THEN 'paired'
        WHEN p.risk != e.risk THEN 'label_differs' ELSE 'label_missing' END AS status
FROM predictions p LEFT JOIN exams e ON p.exam_id = e.exam_id
"""

POOLED_PREDICTIONS_SQL = f"""
WITH {DISTINCT_PREDICTIONS_CTE}
SELECT run_id, exam_id, row_number() OVER (PARTITION BY run_id ORDER BY fold, exam_id) - 1 AS pos,
    fold, risk, score, (score > 0.5)::INT AS score_class, prediction
FROM kept
"""

FOLD_METRICS_SQL = f"WITH {DISTINCT_PREDICTIONS_CTE} SELECT * FROM {build_metrics_subquery('run_id, fold')}"

POOLED_AND_FOLD_METRICS_SQL = f"""
WITH {DISTINCT_PREDICTIONS_CTE}
SELECT run_id, metric, whole.figure AS pooled, count(part.figure)::INT AS folds,
    avg(part.figure) AS fold_mean, min(part.figure) AS fold_min, max(part.figure) AS fold_max
FROM (FROM {build_metrics_subquery("run_id")} {_UNPIVOT_METRICS}) whole
JOIN (FROM {build_metrics_subquery("run_id, fold")} {_UNPIVOT_METRICS}) part USING (run_id, metric)
GROUP BY ALL
"""

CONFUSION_MATRICES_SQL = f"""
WITH {DISTINCT_PREDICTIONS_CTE}
SELECT run_id, cell.risk, cell.prediction,
    count(*) FILTER (kept.risk = cell.risk AND kept.prediction = cell.prediction) AS n
FROM kept, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cell(risk, prediction) GROUP BY ALL
"""

ROC_CURVES_SQL = f"""
WITH {DISTINCT_PREDICTIONS_CTE},
steps AS (
    SELECT run_id, score, count(*) FILTER (risk = 0) AS dx, count(*) FILTER (risk = 1) AS dy
    FROM kept GROUP BY 1, 2),
corners AS (
    SELECT run_id, score AS threshold, (sum(dx) OVER run)::BIGINT fp, (sum(dy) OVER run)::BIGINT tp
    FROM steps WINDOW run AS (PARTITION BY run_id ORDER BY score DESC)
    QUALIFY row_number() OVER run = 1
        OR (dx = lead(dx) OVER run AND dy = lead(dy) OVER run) IS NOT TRUE
    UNION ALL SELECT DISTINCT run_id, NULL, 0, 0 FROM steps),
points AS (
    SELECT *, fp / max(fp) OVER run AS fpr, tp / max(tp) OVER run AS tpr
    FROM corners WINDOW run AS (PARTITION BY run_id)
    QUALIFY max(fp) OVER run > 0 AND max(tp) OVER run > 0),
strips AS (
    SELECT *, row_number() OVER run - 1 AS point_no,
        coalesce((fpr - lag(fpr) OVER run) * (tpr + lag(tpr) OVER run) / 2, 0) AS strip
    FROM points WINDOW run AS (PARTITION BY run_id ORDER BY fp, tp))
SELECT run_id, point_no, threshold, fp, tp, fpr, tpr,
    sum(strip) OVER (PARTITION BY run_id ORDER BY point_no) AS area
FROM strips
"""

LOG_LOSSES_SQL = f"""
WITH {DISTINCT_PREDICTIONS_CTE},
losses AS (
    SELECT *, least(greatest(score, 1e-7), 1 - 1e-7) AS p, -ln(IF(risk = 1, p, 1 - p)) AS loss
    FROM kept)
SELECT run_id, fold, count(*) AS n, avg(loss) AS log_loss, any_value(run_loss) AS run_log_loss
FROM (SELECT *, avg(loss) OVER (PARTITION BY run_id) AS run_loss FROM losses) GROUP BY 1, 2
"""

THRESHOLD_SWEEP_SQL = f"""
WITH {DISTINCT_PREDICTIONS_CTE}
SELECT run_id, step_no::INT AS step_no, step_no / 20 AS threshold, {CONFUSION_MATRIX_AGGS}, {RATE_METRIC_AGGS}
FROM (
    SELECT run_id, step_no, risk, (score > step_no / 20)::INT AS prediction
    FROM kept, range(1, 20) steps(step_no))
GROUP BY run_id, step_no
"""

SITE_METRICS_SQL = f"""
WITH {DISTINCT_PREDICTIONS_CTE},
placed AS (
    SELECT kept.*, kind, site_id FROM kept JOIN runs USING (run_id) JOIN exams USING (exam_id))
SELECT * EXCLUDE (positives) FROM {build_metrics_subquery("kind, site_id", "placed")}
"""

LEADERBOARD_SQL = f"""
WITH {DISTINCT_PREDICTIONS_CTE}
SELECT *, rank() OVER (ORDER BY accuracy DESC)::INT AS place
FROM (
    SELECT model_name, run_id, n, {METRIC_COLUMNS}
    FROM {build_metrics_subquery("run_id")} JOIN runs USING (run_id)
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY started_at DESC, run_id DESC) = 1)
"""
