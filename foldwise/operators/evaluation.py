"""Exact binary classification metrics, computed for any number of models or folds at once.

A prediction table has a `label` (0 or 1), a `score` (the probability of class 1) and a
`prediction` (0 or 1), in addition to its grouping columns.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.classification import CONFUSION_RATES, cross_entropy
from foldwise.functions.columns import array, number
from foldwise.operators.ordering import OrderedRows, order_groups, union_all
from foldwise.runtime import materialize

METRICS = ("accuracy", "precision", "recall", "f1_score", "roc_auc")

# The cells of a confusion matrix, as (label, prediction).
_CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}

# Per ranked score: pairs in which a positive outscores one of its negatives; ties count as half.
CONCORDANT_PAIRS = "negatives * (positives_before + positives / 2)"


@dataclass(frozen=True)
class RankedScores:
    """Predictions aggregated by group and distinct score, so ties are merged before sorting.

    Each row of `table` holds a score's confusion counts and its `positives` and `negatives`,
    along with their group totals and their cumulative sums over higher scores.
    """

    by: Sequence[str]
    table: DataFrame

    @classmethod
    def of(
        cls,
        predictions: DataFrame,
        group_cols: Sequence[str] = (),
        id_cols: Sequence[str] = (),
        for_curves: bool = False,
    ) -> Self:
        """Rank predictions by score, deduplicating on `id_cols` within each group.

        `for_curves` adds the columns required by `roc_curve` in the same shuffle.
        """

        def aggregate_by_score(df: DataFrame) -> DataFrame:
            counts = confusion_counts(
                deduplicate_predictions(df, group_cols, id_cols), [*group_cols, "score"]
            )
            return counts.selectExpr(
                "*", "tp + fn AS positives", "fp + tn AS negatives"
            )

        parts = order_groups(
            predictions,
            group_cols,
            ["score"],
            descending=True,
            condense=aggregate_by_score,
            identity=id_cols,
        )
        ranked = (part.running_totals("positives", "negatives") for part in parts)
        return cls(
            group_cols,
            union_all(map(_mark_roc_corners, ranked) if for_curves else ranked),
        )

    def materialized(self) -> Self:
        """Materialize the ranking so that multiple reports can reuse it."""
        return replace(self, table=materialize(self.table))


def deduplicate_predictions(
    predictions: DataFrame, group_cols: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate on `id_cols` within each group; keep all rows if `id_cols` is empty."""
    if not id_cols:
        return predictions
    return predictions.dropDuplicates(list(dict.fromkeys([*group_cols, *id_cols])))


def confusion_counts(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count true and false positives and negatives per group. Supports streaming DataFrames."""
    return predictions.groupBy(*group_cols).agg(
        *(
            F.expr(f"count_if(label = {label} AND prediction = {predicted}) AS {cell}")
            for cell, (label, predicted) in _CONFUSION_CELLS.items()
        )
    )


def confusion_matrix(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate `confusion_counts` into four rows per group, including zero-count cells."""
    cells = array(
        f"struct({label} AS label, {predicted} AS prediction, coalesce(sum({cell}), 0) AS n)"
        for cell, (label, predicted) in _CONFUSION_CELLS.items()
    )
    return (
        counts.groupBy(*group_cols)
        .agg(F.expr(cells).alias("cells"))
        .select(*group_cols, F.inline("cells"))
    )


def report_totals(scores: RankedScores) -> DataFrame:
    """Return each group's confusion counts and an upper bound on its ROC curve's `points`.

    The scores must be ranked with `for_curves=True`.
    """
    cell_sums = (F.sum(cell).alias(cell) for cell in _CONFUSION_CELLS)
    return scores.table.groupBy(*scores.by).agg(
        *cell_sums, F.expr("sum(kept) + 1 AS points")
    )


def metrics(scores: RankedScores) -> DataFrame:
    """Compute `n`, `positives`, the confusion counts and METRICS for each group.

    `roc_auc` is the probability that a positive outscores a negative, with ties counting as
    half. It is null if the group has only one class.
    """
    totals = scores.table.groupBy(*scores.by).agg(
        *(F.expr(f"coalesce(sum({cell}), 0) AS {cell}") for cell in _CONFUSION_CELLS),
        F.expr(f"sum({CONCORDANT_PAIRS}) AS pairs_won"),
    )
    return totals.selectExpr(
        "* EXCEPT (pairs_won)",
        "tp + fp + tn + fn AS n",
        "tp + fn AS positives",
        *CONFUSION_RATES,
        "try_divide(pairs_won, double(tp + fn) * (fp + tn)) AS roc_auc",
    )


def roc_curve(scores: RankedScores) -> DataFrame:
    """Compute each two-class group's ROC curve, including the origin and the cumulative `area`.

    An intermediate point is dropped when its incoming and outgoing steps are identical.
    """
    if "kept" not in scores.table.columns:
        raise ValueError("rank the scores with for_curves=True")
    origin = "struct(0L AS point_no, double(NULL) AS threshold, 0L AS fp, 0L AS tp, 0D AS won)"
    point = """struct(kept_before + 1 AS point_no, score AS threshold,
        negatives_before + negatives AS fp, positives_before + positives AS tp,
        won_before + won AS won)"""
    return (
        scores.table.filter("kept = 1 AND positives_total > 0 AND negatives_total > 0")
        .select(
            *scores.by,
            "positives_total",
            "negatives_total",
            F.inline(
                F.expr(f"IF(kept_before = 0, array({origin}, {point}), array({point}))")
            ),
        )
        .selectExpr(
            "* EXCEPT (positives_total, negatives_total, won)",
            "fp / negatives_total AS fpr",
            "tp / positives_total AS tpr",
            "won / (double(positives_total) * negatives_total) AS area",
        )
    )


def curve_area(
    points: DataFrame, x_col: str, y_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the trapezoidal `area` under each group's curve, ordering points by `point_no`."""
    vertices = points.select(
        *group_cols,
        "point_no",
        F.struct(F.col(x_col).alias("x"), F.col(y_col).alias("y")).alias("corner"),
    )
    segments = union_all(
        part.with_next("corner")
        for part in order_groups(vertices, group_cols, ["point_no"])
    )
    area_expr = (
        "coalesce(sum((corner_next.x - corner.x) * (corner_next.y + corner.y) / 2), 0D)"
    )
    return segments.groupBy(*group_cols).agg(F.expr(area_expr).alias("area"))


def pooled_and_fold_metrics(
    predictions: DataFrame, group_cols: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each `metric` per group, pooled over all rows and as mean, min and max over folds."""
    expanded_df = predictions.withColumn(
        "fold", F.explode(F.array("fold", F.lit(None)))
    )
    metrics_df = metrics(RankedScores.of(expanded_df, [*group_cols, "fold"], id_cols))
    fold_value = "IF(fold IS NULL, NULL, value)"
    return (
        metrics_df.unpivot([*group_cols, "fold"], list(METRICS), "metric", "value")
        .groupBy(*group_cols, "metric")
        .agg(
            F.expr("max(IF(fold IS NULL, value, NULL)) AS pooled"),
            F.expr(f"int(count({fold_value})) AS folds"),
            F.expr(f"avg({fold_value}) AS fold_mean"),
            F.expr(f"min({fold_value}) AS fold_min"),
            F.expr(f"max({fold_value}) AS fold_max"),
        )
    )


def log_loss(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the row count `n` and the mean cross-entropy for each group."""
    loss = F.avg(F.expr(cross_entropy("label", "score")))
    return predictions.groupBy(*group_cols).agg(
        F.count("*").alias("n"), loss.alias("log_loss")
    )


def fold_log_losses(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute `log_loss` per group and fold, plus `pooled_log_loss` over all rows of the group."""
    window = Window.partitionBy(*group_cols)
    pooled_loss = F.sum(F.col("n") * F.col("log_loss")).over(window) / F.sum("n").over(
        window
    )
    return log_loss(predictions, [*group_cols, "fold"]).withColumn(
        "pooled_log_loss", pooled_loss
    )


def sweep_thresholds(
    predictions: DataFrame, group_cols: Sequence[str], num_steps: int = 20
) -> DataFrame:
    """Compute confusion counts and rates at thresholds 1 / num_steps, 2 / num_steps and so on.

    A row is predicted as class 1 when its score is strictly above the threshold.
    """
    sweep_expr = array(
        f"""struct({step} AS step_no, {number(step / num_steps)} AS threshold,
            count_if(label = 1 AND score > {number(step / num_steps)}) AS tp,
            count_if(label = 0 AND score > {number(step / num_steps)}) AS fp)"""
        for step in range(1, num_steps)
    )
    return (
        predictions.groupBy(*group_cols)
        .agg(
            F.expr("count_if(label = 1) AS positives"),
            F.expr("count_if(label = 0) AS negatives"),
            F.expr(sweep_expr).alias("sweep"),
        )
        .select(*group_cols, "positives", "negatives", F.inline("sweep"))
        .selectExpr(
            "* EXCEPT (positives, negatives)", "negatives - fp tn", "positives - tp fn"
        )
        .selectExpr("*", *CONFUSION_RATES)
    )


def with_rank(results: DataFrame, metric_col: str) -> DataFrame:
    """Add `place`, the descending rank by `metric_col`. Ties share a rank, as in SQL `RANK`."""
    results = materialize(results)
    value_counts = results.groupBy(metric_col).agg(F.count("*").alias("rivals"))
    [ordered] = order_groups(value_counts, (), [metric_col], descending=True)
    ranks = ordered.running_totals("rivals").rows.select(
        metric_col, F.expr("int(rivals_before + 1) AS place")
    )
    return results.join(ranks, metric_col).select(*results.columns, "place")


def _mark_roc_corners(ranked: OrderedRows) -> OrderedRows:
    """Flag retained ROC points as `kept`, and add running totals of those and concordant pairs."""
    is_corner = "positives_before + negatives_before = 0 OR NOT step <=> step_next"
    return (
        ranked.select("*", "struct(negatives, positives) AS step")
        .with_next("step")
        .select(
            "* EXCEPT (step, step_next)",
            f"int({is_corner}) AS kept",
            f"{CONCORDANT_PAIRS} AS won",
        )
        .running_totals("kept", "won")
    )
