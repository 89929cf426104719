"""DuckDB reference queries that define the expected output of the scoring jobs."""

from foldwise.exams import FEATURES
from foldwise.plans.shared_sql import HAS_COMPLETE_FEATURES, HAS_VALID_CODES

# An exam's standardized features, ordered to match the saved model's inputs.
MODEL_INPUTS = f"""list_transform(inputs, lambda entry:
    ([{", ".join(FEATURES)}][list_position({list(FEATURES)}, entry.feature)] - entry.center)
        / entry.spread)"""

_SCORABLE_EXAMS_SUBQUERY = (
    f"(FROM exams WHERE {HAS_VALID_CODES} AND {HAS_COMPLETE_FEATURES})"
)

LINEAR_SCORES_SQL = f"""
SELECT model_id, exam_id, margin,
    1 / (1 + exp(IF(kind = 'svm', platt[1] * margin + platt[2], -margin))) AS score,
    (margin > 0)::INT AS prediction
FROM (
    SELECT *, intercept + list_dot_product(weights, {MODEL_INPUTS}) AS margin
    FROM {_SCORABLE_EXAMS_SUBQUERY}, saved_models WHERE kind IN ('logistic', 'svm'))
"""

TREE_SCORES_SQL = f"""
WITH RECURSIVE
models AS (FROM saved_models WHERE kind = 'boosted_trees'),
scaled AS (SELECT model_id, exam_id, intercept, {MODEL_INPUTS} AS x FROM {_SCORABLE_EXAMS_SUBQUERY}, models),
nodes AS (
    SELECT model_id, tree_no, features, unnest(tree) AS node,
        generate_subscripts(tree, 1) - 1 AS node_no
    FROM (
        SELECT model_id, list_transform(inputs, lambda entry: entry.feature) AS features,
            unnest(trees) AS tree, generate_subscripts(trees, 1) AS tree_no
        FROM models)),
visits AS (
    SELECT model_id, exam_id, tree_no, node_no
    FROM scaled JOIN nodes USING (model_id) WHERE node_no = 0
    UNION ALL
    SELECT model_id, exam_id, tree_no,
        IF(x[list_position(features, node.feature)] < node.cut, node.low, node.high)
    FROM visits JOIN nodes USING (model_id, tree_no, node_no) JOIN scaled USING (model_id, exam_id)
    WHERE node.feature IS NOT NULL),
leaves AS (
    SELECT model_id, exam_id, sum(node.leaf) AS total
    FROM visits JOIN nodes USING (model_id, tree_no, node_no)
    WHERE node.feature IS NULL GROUP BY 1, 2)
SELECT model_id, exam_id, intercept + coalesce(total, 0) AS margin,
    1 / (1 + exp(-margin)) AS score, (score > 0.5)::INT AS prediction
FROM scaled LEFT JOIN leaves USING (model_id, exam_id)
"""

LATEST_MODELS_SQL = """
SELECT kind, model_id,
    array_to_string(list_transform(inputs, lambda entry: entry.feature), ',') AS input_schema,
    len(weights) + len(flatten(
        list_transform(layers, lambda layer: flatten(layer.kernel) || layer.bias))) AS n_weights,
    len(flatten(trees)) AS n_nodes
FROM saved_models
QUALIFY row_number() OVER (PARTITION BY kind ORDER BY saved_at DESC, model_id DESC) = 1
"""
