"""Approximate ROC AUC and curves with bounded error, without sorting the scores of large groups.

Each group's scores are counted in narrow bins, which loses only the order within a bin. A bin that
holds enough of both classes for that order to matter is expanded into its exact scores. A group's
result therefore depends only on its own rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.columns import number
from foldwise.operators.evaluation import CONCORDANT_PAIRS, deduplicate_predictions
from foldwise.operators.joins import broadcast_if_small
from foldwise.operators.ordering import OrderedRows, order_groups, union_all
from foldwise.runtime import materialize

DEFAULT_TOLERANCE = 0.005
_NUM_BINS = 4096


def build_score_sketch(
    predictions_df: DataFrame,
    by: Sequence[str],
    dedup_keys: Sequence[str] = (),
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Bucket each group's scores into levels fine enough for ROC results within `tolerance`.

    Each level has its `positives` and `negatives` counts, their running totals in descending score
    order, and a `mixed` flag that is true if it holds several distinct scores in unknown order.
    """
    binned_df = predictions_df.withColumn("bin", F.floor(F.col("score") * _NUM_BINS))
    max_fraction = number(tolerance / 2)
    is_dense = F.expr(
        f"mixed AND positives > {max_fraction} * positives_total AND negatives > {max_fraction} * negatives_total"
    )
    bins_df = materialize(
        _union_with_running_totals(
            _aggregate_score_levels(binned_df, by, dedup_keys, "bin")
        )
    )
    bin_key = F.struct(*by, F.floor(F.col("score") * _NUM_BINS).alias("bin")).alias(
        "cell"
    )
    dense_bins_df = broadcast_if_small(bins_df.filter(is_dense).select(bin_key))
    dense_rows_df = predictions_df.select("*", bin_key).join(
        dense_bins_df, "cell", "left_semi"
    )
    exact_df = _aggregate_score_levels(dense_rows_df, by, dedup_keys, "score").rows
    levels_df = materialize(
        bins_df.filter(~is_dense).select(*exact_df.columns).unionByName(exact_df)
    )
    return _union_with_running_totals(
        *order_groups(levels_df, by, ["score"], descending=True)
    )


def compute_auc_bounds(sketch_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's class counts, estimated `roc_auc`, and bounds on the exact AUC."""
    totals_df = sketch_df.groupBy(*by).agg(
        F.expr("sum(positives) AS positives"),
        F.expr("sum(negatives) AS negatives"),
        F.expr(f"sum({CONCORDANT_PAIRS}) AS won"),
        F.expr("sum(IF(mixed, negatives * (positives / 2), 0D)) AS doubt"),
    )
    pair_count_sql = "double(positives) * negatives"
    return totals_df.selectExpr(
        "* EXCEPT (won, doubt)",
        f"try_divide(won, {pair_count_sql}) AS roc_auc",
        f"try_divide(won - doubt, {pair_count_sql}) AS auc_low",
        f"try_divide(won + doubt, {pair_count_sql}) AS auc_high",
    )


def compute_roc_on_grid(
    sketch_df: DataFrame, by: Sequence[str], num_steps: int = 100
) -> DataFrame:
    """Return the best TPR at evenly spaced FPR values for each group that has both classes.

    Each level emits the grid points within the FPR interval that its negatives span; at those
    points, every threshold above the level is feasible. The lowest level also emits the end point.
    """

    def ceil_to_step_sql(false_positives: str) -> str:
        return f"int(({num_steps} * ({false_positives}) + negatives_total - 1) div negatives_total)"

    intervals_df = sketch_df.filter(
        "positives_total > 0 AND negatives_total > 0"
    ).selectExpr(
        "*",
        f"{ceil_to_step_sql('negatives_before')} AS entry",
        f"{ceil_to_step_sql('negatives_before + negatives')} AS exit",
    )
    is_lowest_level = """positives_before + positives = positives_total
        AND negatives_before + negatives = negatives_total"""
    grid_steps_sql = f"""concat(IF(entry < exit, sequence(entry, exit - 1), array()),
        IF({is_lowest_level}, array({num_steps}), array()))"""
    return intervals_df.withColumn("step_no", F.explode(F.expr(grid_steps_sql))).select(
        *by,
        "step_no",
        F.expr(f"step_no / {num_steps} AS fpr"),
        F.expr(
            f"IF(step_no = {num_steps}, 1D, positives_before / positives_total) AS tpr"
        ),
    )


def _aggregate_score_levels(
    df: DataFrame, by: Sequence[str], dedup_keys: Sequence[str], level_col: str
) -> OrderedRows:
    levels_df = (
        deduplicate_predictions(df, by, dedup_keys)
        .groupBy(*by, F.col(level_col).alias("level"))
        .agg(
            F.expr("min(score) AS score"),
            F.expr("min(score) < max(score) AS mixed"),
            F.expr("count_if(label = 1) AS positives"),
            F.expr("count_if(label = 0) AS negatives"),
        )
    )
    return OrderedRows(levels_df.drop("level"), by, ["score"], descending=True)


def _union_with_running_totals(*parts: OrderedRows) -> DataFrame:
    return union_all(part.running_totals("positives", "negatives") for part in parts)
