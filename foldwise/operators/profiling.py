"""Exact univariate statistics: summaries, histograms, box plots and category counts.

The table is scanned once and aggregated into counts per distinct value. Every report is derived
from those counts, so even a value that fills a third of the table is a single row after the first
shuffle. Null, NaN and infinite values are skipped per column.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.columns import (
    array,
    equal_width_bin,
    finite_or_null,
    name_at,
    number,
    quoted,
    text,
)
from foldwise.operators.joins import broadcast_if_small
from foldwise.operators.ordering import order_groups, union_all
from foldwise.runtime import materialize, create_small_dataframe

NUM_BINS = 30
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
SUMMARY_STATISTICS = ("n", "mean", "std", "minimum", *QUARTILES, "maximum")

_SKETCH_SIZE = 16_384

# Tukey's fences at 1.5 * IQR. The tolerance keeps a value on a fence from counting as an outlier.
_FENCES = {
    "fence_lo": "q25 - 1.5D * (q75 - q25)",
    "fence_hi": "q75 + 1.5D * (q75 - q25)",
}
_OUTLIER_SIDE = """CASE WHEN value < fence_lo - 1e-9D THEN 'low'
    WHEN value > fence_hi + 1e-9D THEN 'high' END"""


@dataclass(frozen=True)
class Profile:
    """The value distributions of a set of columns, optionally within groups.

    Attributes:
        by: The grouping columns.
        counts: The frequency (`times`) per group, `column_name` and distinct `value`.
        ranked: `counts` with the number of smaller values (`times_before`) and the column's `n`
            and `mean`.
        figures: The summary statistics, skewness and kurtosis per group and column.
    """

    by: tuple[str, ...]
    counts: DataFrame
    ranked: DataFrame
    figures: DataFrame

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> Self:
        """Profile the given columns in a single scan of `df`."""
        keys = [*by, "column_name"]
        counts_df = materialize(value_counts(df, columns, by))
        if not by:
            placeholder_rows = [(name, None, 0) for name in columns]
            schema = "column_name string, value double, times bigint"
            counts_df = counts_df.unionByName(
                create_small_dataframe(df.sparkSession, placeholder_rows, schema)
            )
        parts = order_groups(
            counts_df.selectExpr("*", "value * times AS amount"), keys, ["value"]
        )
        ranked_df = union_all(
            part.running_totals("times", "amount") for part in parts
        ).select(
            *keys,
            "value",
            "times",
            "times_before",
            F.col("times_total").alias("n"),
            F.try_divide("amount_total", "times_total").alias("mean"),
        )
        stats_df = _compute_summary_stats(ranked_df, keys)
        is_observed = F.col("times") > 0
        return cls(
            tuple(by),
            counts_df.filter(is_observed),
            ranked_df.filter(is_observed),
            stats_df,
        )

    @property
    def keys(self) -> list[str]:
        """The columns that identify one distribution."""
        return [*self.by, "column_name"]

    def materialized(self) -> Self:
        """Materialize the summary statistics so that reports can reuse them."""
        return replace(self, figures=materialize(self.figures))

    def only(self, columns: Sequence[str]) -> Self:
        """Restrict the profile to the given columns without rescanning the table."""
        is_selected = F.col("column_name").isin(*columns)
        filtered_dfs = (
            df.filter(is_selected) for df in (self.counts, self.ranked, self.figures)
        )
        return type(self)(self.by, *filtered_dfs)

    def attach(self, df: DataFrame, stats_df: DataFrame) -> DataFrame:
        """Join per-distribution statistics to `df`.

        Ungrouped statistics have one row per column, so they are always broadcast.
        """
        lookup_df = broadcast_if_small(stats_df) if self.by else F.broadcast(stats_df)
        return df.join(lookup_df, self.keys)


def unpivot_columns(df: DataFrame, columns: Sequence[str], *id_cols: str) -> DataFrame:
    """Unpivot `columns` into a zero-based `column_no` and a `value` that is null unless finite."""
    values = F.expr(array(map(finite_or_null, columns)))
    return df.select(*id_cols, F.posexplode(values).alias("column_no", "value"))


def with_column_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace `column_no` with `column_name`."""
    named_df = df.withColumn("column_no", F.expr(name_at(columns, "column_no")))
    return named_df.withColumnRenamed("column_no", "column_name")


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count each value as `times`; a column's missing values yield one null row with count 0."""
    grouped = unpivot_columns(df, columns, *by).groupBy(*by, "column_no", "value")
    return with_column_names(grouped.agg(F.count("value").alias("times")), columns)


def code_counts(counts_df: DataFrame) -> DataFrame:
    """Convert the `value_counts` of categorical columns to each observed `code` and count `n`."""
    return counts_df.filter("times > 0").withColumnsRenamed(
        {"value": "code", "times": "n"}
    )


def summary(profile: Profile) -> DataFrame:
    """Return count, mean, sample stddev, min, max and linearly interpolated quartiles."""
    return profile.figures.select(*profile.keys, *SUMMARY_STATISTICS)


def approximate_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Approximate `summary` in one pass and fixed memory, with quartile rank error within 0.1%.

    Quartiles come from a KLL sketch (Karnin, Lang and Liberty 2016), for which 0.1% is more than
    ten standard errors. Columns without values are omitted.
    """
    probabilities_sql = array(map(number, QUARTILES.values()))
    stats_sql = array(
        f"""struct({text(name)} AS column_name, count({col}) AS n, avg({col}) AS mean,
            stddev({col}) AS std, min({col}) AS minimum, max({col}) AS maximum,
            kll_sketch_agg_double({col}, {_SKETCH_SIZE}) AS sketch)"""
        for name, col in zip(columns, map(quoted, columns))
    )
    return (
        df.selectExpr(
            *(f"{finite_or_null(name)} AS {quoted(name)}" for name in columns)
        )
        .agg(F.expr(stats_sql).alias("figures"))
        .select(F.inline("figures"))
        .filter("n > 0")
        .withColumn(
            "quartiles",
            F.expr(f"kll_sketch_get_quantile_double(sketch, {probabilities_sql})"),
        )
        .withColumns({name: F.col("quartiles")[i] for i, name in enumerate(QUARTILES)})
        .withColumn("std", F.expr("IF(n > 1 AND minimum = maximum, 0D, std)"))
        .select("column_name", *SUMMARY_STATISTICS)
    )


def histograms(profile: Profile, num_bins: int = NUM_BINS) -> DataFrame:
    """Count values in equal-width bins between the minimum and maximum, including empty bins.

    For a constant column, the bins span 0.5 on either side of its value.
    """
    ranges_df = profile.figures.filter("n > 0").select(
        *profile.keys, "minimum", "maximum"
    )
    binned_df = profile.attach(profile.counts, ranges_df).withColumn(
        "bin", F.expr(equal_width_bin("value", "minimum", "maximum", num_bins))
    )
    empty_bins_df = ranges_df.selectExpr(
        "*", "0L AS times", f"explode(sequence(0, {num_bins - 1})) AS bin"
    )
    padding = F.expr("IF(minimum = maximum, 0.5D, 0D)")
    return (
        empty_bins_df.unionByName(binned_df.drop("value"))
        .groupBy(*ranges_df.columns, "bin")
        .agg(F.sum("times").alias("n"))
        .withColumns(
            {"lo": F.col("minimum") - padding, "hi": F.col("maximum") + padding}
        )
        .select(
            *profile.keys,
            "bin",
            F.expr(f"lo + bin * (hi - lo) / {num_bins} AS bin_lo"),
            F.expr(f"lo + (bin + 1) * (hi - lo) / {num_bins} AS bin_hi"),
            "n",
        )
    )


def box_plots(profile: Profile) -> DataFrame:
    """Compute quartiles, fences, whiskers and the number of outliers on each side."""
    box_stats_df = _compute_box_plot_stats(profile)
    return (
        profile.attach(profile.counts, box_stats_df)
        .withColumn("side", F.expr(_OUTLIER_SIDE))
        .groupBy(*box_stats_df.columns)
        .agg(
            F.expr("least(q25, min(value) FILTER (WHERE side IS NULL)) AS whisker_lo"),
            F.expr(
                "greatest(q75, max(value) FILTER (WHERE side IS NULL)) AS whisker_hi"
            ),
            F.expr("sum(IF(side = 'low', times, 0)) AS n_below"),
            F.expr("sum(IF(side = 'high', times, 0)) AS n_above"),
        )
    )


def outliers(
    df: DataFrame, profile: Profile, columns: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Return every value outside its column's fences, with the `id_cols` of its source row."""
    passthrough_cols = dict.fromkeys([*id_cols, *profile.by])
    values_df = with_column_names(
        unpivot_columns(df, columns, *passthrough_cols), columns
    )
    return (
        profile.attach(values_df, _compute_box_plot_stats(profile))
        .select(
            *id_cols,
            "column_name",
            F.expr("value AS measured"),
            F.expr(f"{_OUTLIER_SIDE} side"),
        )
        .filter("side IS NOT NULL")
    )


def _compute_box_plot_stats(profile: Profile) -> DataFrame:
    fence_cols = (F.expr(sql).alias(name) for name, sql in _FENCES.items())
    return profile.figures.filter("n > 0").select(
        *profile.keys, "n", *QUARTILES, *fence_cols
    )


def _quantile_sql(q: float) -> str:
    """Build SQL that interpolates between the two values around sorted position (n - 1) * q."""
    position = f"((n - 1) * {number(q)})"
    lower = f"max(IF(times_before <= floor({position}), value, NULL))"
    upper = f"max(IF(times_before <= ceil({position}), value, NULL))"
    return f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"


def _compute_summary_stats(ranked_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    moments_df = ranked_df.groupBy(*keys, "n").agg(
        F.expr("first(mean) AS centre"),
        F.expr("min(value) AS minimum"),
        F.expr("max(value) AS maximum"),
        *(F.expr(f"{_quantile_sql(q)} AS {name}") for name, q in QUARTILES.items()),
        *(
            F.expr(f"try_divide(sum(times * pow(value - mean, {k})), n) AS m{k}")
            for k in (2, 3, 4)
        ),
    )
    has_variance = "minimum < maximum"
    return moments_df.select(
        *keys,
        "n",
        F.expr(f"IF({has_variance}, centre, minimum) AS mean"),
        F.expr(
            f"CASE WHEN {has_variance} THEN sqrt(m2 * n / (n - 1)) WHEN n > 1 THEN 0D END AS std"
        ),
        "minimum",
        *QUARTILES,
        "maximum",
        F.expr(f"IF({has_variance}, try_divide(m3, pow(m2, 1.5D)), NULL) AS skewness"),
        F.expr(f"IF({has_variance}, try_divide(m4, m2 * m2) - 3, NULL) AS kurtosis"),
    )
