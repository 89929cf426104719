"""DuckDB reference queries that define the expected output of the hyperparameter search jobs."""

_EARLY_STOPPING_CTE = """
epochs AS (
    SELECT DISTINCT trial_id, execution, epoch_no, IF(isfinite(val_loss), val_loss, NULL) AS loss
    FROM epoch_logs),
marked AS (
    SELECT *, row_number() OVER run AS step, loss < coalesce(
        min(loss) OVER (run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 'inf') AS improves
    FROM epochs WINDOW run AS (PARTITION BY trial_id, execution ORDER BY epoch_no)),
waited AS (
    SELECT *, step - max(IF(improves, step, 0))
        OVER (PARTITION BY trial_id, execution ORDER BY step) AS stale
    FROM marked),
stops AS (
    SELECT trial_id, execution, count(*) AS epochs_run, max(epoch_no) AS last_epoch,
        bool_or(stale = 10 OR epoch_no >= 200) AS stopped,
        max(epoch_no) FILTER (improves) AS best_epoch, min(loss) AS best_loss,
        arg_max(stale, step)::INT AS stale_epochs
    FROM (
        FROM waited QUALIFY step <= coalesce(min(IF(stale = 10 OR epoch_no >= 200, step, NULL))
            OVER (PARTITION BY trial_id, execution), step))
    GROUP BY 1, 2)"""

_RANKED_TRIALS_CTE = """
ranked AS (
    SELECT trial_id, search_id, fold, executions, objective, best_execution,
        row_number() OVER (PARTITION BY search_id, fold ORDER BY objective, trial_id)::INT AS place
    FROM trials JOIN (
        SELECT trial_id, count(*)::INT AS executions, round(avg(loss), 9) AS objective,
            first(execution ORDER BY loss, execution) AS best_execution
        FROM (
            SELECT trial_id, execution, min(val_loss) AS loss
            FROM epoch_logs WHERE isfinite(val_loss) GROUP BY 1, 2)
        GROUP BY 1) USING (trial_id))"""

_PARAM_ENTRIES_CTE = (
    "entries AS (SELECT trial_id, unnest(params, recursive := true) FROM trials)"
)

_IS_PARAM_USED = """(try_cast(regexp_extract(param, '^(?:units|dropout)_([0-9]+)$', 1) AS HUGEINT)
    >= try_cast(regexp_extract(num_layers, '^[0-9]+$') AS HUGEINT)) IS NOT TRUE"""
_NUM_LAYERS = "max(IF(param = 'num_layers', setting, NULL))"

STOPPING_POINTS_SQL = (
    f"WITH {_EARLY_STOPPING_CTE} SELECT * EXCLUDE (stale_epochs) FROM stops"
)

PENDING_EXECUTIONS_SQL = f"""
WITH {_EARLY_STOPPING_CTE}
SELECT trial_id, execution, search_id, fold, coalesce(last_epoch, 0) + 1 AS next_epoch,
    coalesce(stale_epochs, 0) AS stale_epochs
FROM (SELECT *, unnest([0, 1, 2]) AS execution FROM trials)
LEFT JOIN stops USING (trial_id, execution) WHERE stopped IS NOT TRUE
"""

TRIAL_RANKING_SQL = f"WITH {_RANKED_TRIALS_CTE} SELECT * FROM ranked"

USED_PARAMS_SQL = f"""
WITH {_PARAM_ENTRIES_CTE}
SELECT trial_id, param, setting
FROM (SELECT *, {_NUM_LAYERS} OVER (PARTITION BY trial_id) AS num_layers FROM entries)
WHERE {_IS_PARAM_USED}
"""

VOTED_PARAMS_SQL = f"""
WITH {_RANKED_TRIALS_CTE}, {_PARAM_ENTRIES_CTE},
elected AS (
    SELECT search_id, param, setting, count(*)::INT AS votes,
        (sum(count(*)) OVER (PARTITION BY search_id, param))::INT AS voters
    FROM ranked JOIN entries USING (trial_id) WHERE place = 1 AND setting IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY search_id, param ORDER BY votes DESC, min(fold)) = 1)
SELECT * EXCLUDE (num_layers)
FROM (SELECT *, {_NUM_LAYERS} OVER (PARTITION BY search_id) AS num_layers FROM elected)
WHERE {_IS_PARAM_USED}
"""
