"""The Shapiro-Wilk test of normality (Royston 1995, algorithm AS R94) for samples of any size.

The statistic correlates the sorted values with normal scores. Each distinct value covers a range
of ranks, so the ranges are split into fixed-size chunks, repartitioned and summed in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.columns import (
    array,
    finite_or_null,
    number,
    quoted,
    seeded_hash,
)
from foldwise.functions.normal import (
    normal_quantile,
    normal_upper_tail,
    polynomial,
    quantile_argument,
)
from foldwise.operators.profiling import Profile, unpivot_columns, with_column_names
from foldwise.runtime import SEED, materialize, get_task_count

# The largest sample for which the p-value formulas were calibrated.
MAX_RELIABLE_SAMPLE_SIZE = 5000

_RANKS_PER_CHUNK = 8192

# Royston's polynomial coefficients, lowest power first: corrections of the two outermost weights
# in 1 / sqrt(n), then the distribution of the transformed statistic in n (up to 11) or in ln(n).
_OUTER_WEIGHT_COEFFS = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
_INNER_WEIGHT_COEFFS = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
_SMALL_N_BOUND_COEFFS = (-2.273, 0.459)
_SMALL_N_MEAN_COEFFS = (0.5440, -0.39978, 0.025054, -0.0006714)
_SMALL_N_LOG_STD_COEFFS = (1.3822, -0.77857, 0.062767, -0.0020322)
_LARGE_N_MEAN_COEFFS = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LARGE_N_LOG_STD_COEFFS = (-0.4803, -0.082676, 0.0030302)


def normality_tests(profile: Profile) -> DataFrame:
    """Return the size `n`, `shapiro_w`, `p_value` and `p_reliable` of each non-empty sample.

    The statistic and p-value are null for fewer than three values or a constant sample, and a
    p-value below 1e-9 is reported as 0.
    """
    chunk_starts_sql = (
        f"sequence(times_before + 1, times_before + times, {_RANKS_PER_CHUNK})"
    )
    ranks_sql = (
        f"sequence(first, least(first + {_RANKS_PER_CHUNK - 1}, times_before + times))"
    )
    ranked_df = (
        profile.ranked.withColumn("first", F.explode(F.expr(chunk_starts_sql)))
        .repartition(
            get_task_count(profile.ranked.sparkSession), *profile.keys, "first"
        )
        .withColumn("rank", F.explode(F.expr(ranks_sql)))
    )
    return _shapiro_wilk(ranked_df, profile.keys)


def distribution_shapes(profile: Profile) -> DataFrame:
    """Return each column's normality test result, population skewness and excess kurtosis."""
    results_df = normality_tests(profile).drop("n")
    return profile.figures.join(results_df, profile.keys, "left").select(
        *profile.keys,
        "n",
        "shapiro_w",
        "p_value",
        F.expr("p_reliable IS TRUE AS p_reliable"),
        "skewness",
        "kurtosis",
    )


def sampled_normality_tests(
    df: DataFrame,
    id_col: str,
    columns: Sequence[str],
    sample_size: int = MAX_RELIABLE_SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Sample up to `sample_size` values per column without replacement and test for normality.

    Returns one row per sampled value, with its `draw_no`, row ID and `measured` value, the sample
    size `n`, the column's `total` count of finite values and the sample's test result.
    """
    if not 0 < sample_size <= MAX_RELIABLE_SAMPLE_SIZE:
        raise ValueError(f"a sample holds from 1 to {MAX_RELIABLE_SAMPLE_SIZE} values")
    sample_df = materialize(_sample_values(df, id_col, columns, sample_size, seed))
    window = Window.partitionBy("column_name")
    ranked_df = sample_df.withColumns(
        {
            "rank": F.row_number().over(window.orderBy("value")),
            "mean": F.avg("value").over(window),
        }
    )
    results_df = _shapiro_wilk(ranked_df, ["column_name"]).drop("n")
    return sample_df.join(F.broadcast(results_df), "column_name").select(
        "column_name",
        "draw_no",
        "n",
        "total",
        id_col,
        F.col("value").alias("measured"),
        "shapiro_w",
        "p_value",
    )


def _sample_values(
    df: DataFrame, id_col: str, columns: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Select the `sample_size` values with the lowest seeded hash (`ticket`) in each column.

    A pre-filter on the hash limits the shuffle and sort to about `2 * sample_size + 200` rows per
    column; the probability that too few rows pass is below 1e-80.
    """
    counts = df.selectExpr(
        *(f"count({finite_or_null(name)})" for name in columns)
    ).first()
    hash_sql = f"shiftrightunsigned({seeded_hash(seed, 'sample', 'column_no', quoted(id_col))}, 1)"
    window = Window.partitionBy("column_no").orderBy("ticket", id_col)
    sample_df = (
        unpivot_columns(df, columns, id_col)
        .selectExpr(
            "*",
            f"{hash_sql} AS ticket",
            f"{array(f'{n}L' for n in counts)}[column_no] AS total",
        )
        .filter(
            f"value IS NOT NULL AND ticket / {number(2**63)} * total <= {2 * sample_size + 200}"
        )
        .withColumn("draw_no", F.row_number().over(window))
        .filter(F.col("draw_no") <= sample_size)
        .withColumn("n", F.least("total", F.lit(sample_size)))
    )
    return with_column_names(sample_df, columns)


def _shapiro_wilk(ranked_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run the Shapiro-Wilk test on each sample identified by `keys`.

    Expects one row per observation, with its `value` and `rank` and the sample's `n` and `mean`.
    """
    sums_df = (
        ranked_df.selectExpr(
            "*", "value - mean AS x", "(rank - 0.375D) / (n + 0.25D) AS share"
        )
        .withColumn("argument", F.expr(quantile_argument("share")))
        .withColumn("score", F.expr(normal_quantile("share", "argument")))
        .groupBy(*keys, "n")
        .agg(
            F.expr("n >= 3 AND min(value) < max(value) AS testable"),
            F.expr("sum(x * x) AS squares"),
            F.expr("sum(score * score) AS score_squares"),
            F.expr("sum(score * x) AS products"),
            F.expr("max(score) AS outer_score"),
            F.expr("max(IF(rank < n, score, NULL)) AS inner_score"),
            F.expr("max(x) - min(x) AS outer_span"),
            F.expr(
                "max(IF(rank < n, x, NULL)) - min(IF(rank > 1, x, NULL)) AS inner_span"
            ),
        )
    )
    return _with_p_value(_with_statistic(sums_df)).select(
        *keys,
        "n",
        "shapiro_w",
        F.expr("IF(p_value < 1e-9D, 0D, p_value) AS p_value"),
        F.expr(
            f"shapiro_w IS NOT NULL AND n <= {MAX_RELIABLE_SAMPLE_SIZE} AS p_reliable"
        ),
    )


def _with_statistic(sums_df: DataFrame) -> DataFrame:
    """Add the W statistic as `shapiro_w`.

    Royston's correction applies to the outermost pair of weights, and to the next pair when
    n >= 6. The remaining weights are rescaled.
    """
    outer_sql = f"try_divide(outer_score, sqrt(score_squares)) + {polynomial(_OUTER_WEIGHT_COEFFS, 'u')}"
    inner_sql = (
        f"inner_score / sqrt(score_squares) + {polynomial(_INNER_WEIGHT_COEFFS, 'u')}"
    )
    weighted_df = sums_df.withColumn("u", F.expr("1 / sqrt(n)")).withColumns(
        {
            "outer_weight": F.expr(f"IF(n = 3, sqrt(0.5D), {outer_sql})"),
            "inner_weight": F.expr(f"IF(n > 5, {inner_sql}, 0D)"),
            "inner_score": F.expr("IF(n > 5, inner_score, 0D)"),
        }
    )
    middle_sql = """(products - outer_score * outer_span - inner_score * inner_span)
        * sqrt((1 - 2 * pow(outer_weight, 2) - 2 * pow(inner_weight, 2))
            / (score_squares - 2 * pow(outer_score, 2) - 2 * pow(inner_score, 2)))"""
    total_sql = f"outer_weight * outer_span + inner_weight * inner_span + IF(n > 3, {middle_sql}, 0D)"
    statistic_sql = (
        f"IF(testable AND squares > 0, least(pow({total_sql}, 2) / squares, 1D), NULL)"
    )
    return weighted_df.withColumn("shapiro_w", F.expr(statistic_sql))


def _with_p_value(results_df: DataFrame) -> DataFrame:
    bound_sql = polynomial(_SMALL_N_BOUND_COEFFS, "n")
    z_score_sql = f"""IF(n <= 11,
        (-ln({bound_sql} - ln(1 - shapiro_w)) - {polynomial(_SMALL_N_MEAN_COEFFS, "n")})
            / exp({polynomial(_SMALL_N_LOG_STD_COEFFS, "n")}),
        (ln(1 - shapiro_w) - {polynomial(_LARGE_N_MEAN_COEFFS, "ln(n)")})
            / exp({polynomial(_LARGE_N_LOG_STD_COEFFS, "ln(n)")}))"""
    p_value_sql = f"""CASE WHEN shapiro_w = 1 THEN 1D
        WHEN n = 3 THEN 6 / pi() * (asin(sqrt(shapiro_w)) - pi() / 3)
        WHEN n <= 11 AND ln(1 - shapiro_w) >= {bound_sql} THEN 0D
        ELSE {normal_upper_tail("z")} END"""
    return results_df.withColumn("z", F.expr(z_score_sql)).withColumn(
        "p_value", F.expr(p_value_sql)
    )
