"""DuckDB reference queries that define the expected output of the run tracking jobs."""

from foldwise.plans.shared_sql import (
    DISTINCT_PREDICTIONS_CTE,
    METRIC_COLUMNS,
    build_metrics_subquery,
)

_IS_LATEST = "row_number() OVER (PARTITION BY model_name ORDER BY started_at DESC, run_id DESC) = 1"
_EVALUATED_RUNS_CTE = f"{DISTINCT_PREDICTIONS_CTE}, evaluated AS (FROM runs JOIN {build_metrics_subquery('run_id')} USING (run_id))"

LATEST_PARAMS_SQL = f"""
SELECT model_name, entry.param, run_id, entry.setting
FROM (SELECT *, unnest(params) AS entry FROM (FROM runs WHERE len(params) > 0 QUALIFY {_IS_LATEST}))
"""

RUN_METRICS_SQL = f"""
WITH {DISTINCT_PREDICTIONS_CTE}
SELECT run_id, model_name, n, {METRIC_COLUMNS}
FROM {build_metrics_subquery("run_id")} LEFT JOIN runs USING (run_id)
"""

METRICS_HISTORY_SQL = f"""
WITH {_EVALUATED_RUNS_CTE}
SELECT IF(started_at < TIMESTAMPTZ '2025-02-15 00:00:00+00', 1, 2) AS call_no, run_id, model_name,
    {METRIC_COLUMNS}
FROM evaluated
UNION ALL
SELECT 3, run_id, model_name, {METRIC_COLUMNS} FROM evaluated QUALIFY {_IS_LATEST}
"""

LEDGER_SQL = f"""
WITH {_EVALUATED_RUNS_CTE}
SELECT run_id, 'param' AS entry_kind, entry.param AS entry_name, experiment, entry.setting,
    NULL::DOUBLE AS metric_value
FROM (SELECT *, unnest(params) AS entry FROM runs)
UNION ALL
SELECT run_id, 'metric', metric, experiment, NULL, figure
FROM evaluated UNPIVOT INCLUDE NULLS (figure FOR metric IN ({METRIC_COLUMNS}))
"""
