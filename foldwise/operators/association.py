"""Pairwise column statistics: Pearson correlations and 2D histograms."""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.columns import (
    array,
    equal_width_bin,
    finite_or_null,
    name_at,
    number,
    text,
)
from foldwise.operators.profiling import NUM_BINS
from foldwise.runtime import create_small_dataframe


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the full Pearson correlation matrix using pairwise-complete rows.

    `r` is null where either column is constant over those rows. `lower_triangle` flags the
    cells below the diagonal, which cover each pair of distinct columns exactly once.
    """
    indices = range(len(columns))
    pairs = list(combinations_with_replacement(indices, 2))
    pairs_expr = array(f"struct(v{x} AS x, v{y} AS y)" for x, y in pairs)
    pair_stats = (
        _select_indexed_values(df, columns)
        .selectExpr(f"posexplode({pairs_expr}) AS (pair_no, pair)")
        .select("pair_no", "pair.*")
        .dropna()
        .groupBy("pair_no")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("min(x) < max(x) AND min(y) < max(y) AS varies"),
            F.expr("try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)) AS r"),
        )
    )
    matrix_cells = create_small_dataframe(
        df.sparkSession,
        [
            (pairs.index((min(x, y), max(x, y))), columns[x], columns[y], x > y)
            for x, y in product(indices, indices)
        ],
        "pair_no int, row_name string, column_name string, lower_triangle boolean",
    )
    return matrix_cells.join(F.broadcast(pair_stats), "pair_no", "left").selectExpr(
        "row_name",
        "column_name",
        "coalesce(n, 0) AS n",
        "IF(varies, IF(row_name = column_name OR abs(r) > 1, sign(r), r), NULL) AS r",
        "lower_triangle",
    )


def find_strongest_correlations(matrix: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each column, find the other column with the highest absolute correlation.

    Only the lower triangle of `correlations` is needed. Ties are broken by order in `columns`.
    """
    symmetric_pairs = matrix.filter("lower_triangle AND r IS NOT NULL").selectExpr(
        "stack(2, row_name, column_name, column_name, row_name) AS (subject, partner)",
        "r AS partner_r",
    )
    position_expr = f"array_position({array(map(text, columns))}, partner)"
    strongest = F.expr(
        f"min_by(struct(partner, partner_r), struct(-abs(partner_r), {position_expr})) AS best"
    )
    return (
        symmetric_pairs.groupBy("subject")
        .agg(strongest)
        .selectExpr("subject AS column_name", "best.*")
    )


def pair_bins(
    df: DataFrame, columns: Sequence[str], label_col: str, num_bins: int = NUM_BINS
) -> DataFrame:
    """Compute an equal-width 2D histogram per class and column pair, omitting empty bins."""
    indices = range(len(columns))
    values_df = _select_indexed_values(
        df.filter(F.col(label_col).isNotNull()), columns, label_col
    )
    bounds = values_df.selectExpr(
        *(f"array(min(v{i}), max(v{i}))" for i in indices)
    ).first()
    binned_df = values_df.select(
        label_col,
        *(
            F.expr(equal_width_bin(f"v{i}", number(low), number(high), num_bins)).alias(
                f"b{i}"
            )
            for i, (low, high) in enumerate(bounds)
        ),
    )
    bin_pairs_expr = array(
        f"struct({x} AS x, {y} AS y, b{x} AS x_bin, b{y} AS y_bin)"
        for x, y in combinations(indices, 2)
    )
    return (
        binned_df.select(label_col, F.inline(F.expr(bin_pairs_expr)))
        .filter("x_bin IS NOT NULL AND y_bin IS NOT NULL")
        .groupBy("x", "y", label_col, "x_bin", "y_bin")
        .agg(F.count("*").alias("n"))
        .withColumns({axis: F.expr(name_at(columns, axis)) for axis in "xy"})
        .withColumnsRenamed({"x": "x_column", "y": "y_column"})
    )


def _select_indexed_values(
    df: DataFrame, columns: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    value_cols = (
        F.expr(f"{finite_or_null(name)} AS v{i}") for i, name in enumerate(columns)
    )
    return df.select(*passthrough_cols, *value_cols)
