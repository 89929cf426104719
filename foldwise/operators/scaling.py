"""Standardization by each feature's mean and population standard deviation."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.functions.columns import finite_or_null, name_at, number, quoted
from foldwise.operators.folds import NUM_FOLDS, fold_splits
from foldwise.operators.profiling import unpivot_columns
from foldwise.runtime import create_small_dataframe

SCALER_SCHEMA = "feature string, n bigint, mean double, scale double"


class FeatureScale(NamedTuple):
    """One feature's statistics; `mean` and `scale` are None if it had no values."""

    feature: str
    n: int | None
    mean: float | None
    scale: float | None

    def standardized(self) -> str:
        """Return SQL for the standardized feature; null, NaN and infinite inputs yield null."""
        return f"(({finite_or_null(self.feature)} - {number(self.mean)}) / {number(self.scale)})"


@dataclass(frozen=True)
class Scaler:
    """A fitted scaler. Its statistics are inlined as literals, so applying it needs no join."""

    scales: tuple[FeatureScale, ...]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Self:
        """Fit a scaler to the features in one pass."""
        stats = compute_scaler_statistics(df, features).collect()
        empty_stats = [FeatureScale(name, 0, None, None) for name in features]
        return cls.from_rows(stats or empty_stats, features)

    @classmethod
    def from_rows(
        cls, stats: Iterable[Row | FeatureScale], features: Sequence[str]
    ) -> Self:
        """Build a scaler from `compute_scaler_statistics` rows, in the order of `features`."""
        stats_by_feature = {row.feature: (row.n, row.mean, row.scale) for row in stats}
        if missing := [name for name in features if name not in stats_by_feature]:
            raise ValueError(f"the scaler has no statistics for {missing}")
        return cls(
            tuple(FeatureScale(name, *stats_by_feature[name]) for name in features)
        )

    @classmethod
    def identity(cls, features: Sequence[str]) -> Self:
        """Return a scaler that leaves finite values unchanged."""
        return cls(tuple(FeatureScale(name, None, 0.0, 1.0) for name in features))

    @property
    def features(self) -> list[str]:
        """The feature names, in order."""
        return [scale.feature for scale in self.scales]

    def acts_like(self, other: Self) -> bool:
        """Return whether both scalers apply the same transformation.

        Counts are ignored because they are not persisted with a model.
        """
        return all(
            left._replace(n=None) == right._replace(n=None)
            for left, right in zip(self.scales, other.scales, strict=True)
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the statistics as a DataFrame with one row per feature."""
        return create_small_dataframe(spark, self.scales, SCALER_SCHEMA)

    def require_features(self, df: DataFrame) -> None:
        """Raise ValueError if `df` is missing any feature column."""
        if missing := [name for name in self.features if name not in df.columns]:
            raise ValueError(f"the input lacks the features {missing}")

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its standardized value, leaving other columns unchanged."""
        self.require_features(df)
        scaled_exprs = {scale.feature: scale.standardized() for scale in self.scales}
        return df.selectExpr(
            *(
                f"{scaled_exprs.get(name, quoted(name))} AS {quoted(name)}"
                for name in df.columns
            )
        )


def compute_scaler_statistics(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the count, mean and scale of each feature's finite values. Supports streaming."""
    return _moments_to_scaler_statistics(_compute_feature_moments(df, features))


def compute_fold_scaler_statistics(
    folds_df: DataFrame, features: Sequence[str], num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Compute each fold's scaler statistics from its training rows (all other folds).

    Per-fold moments are computed in one pass and then pooled, leaving out one fold at a time.
    Nothing is subtracted from a global total, so a fold's values cannot leak into its own scaler.
    """
    train_moments_df = fold_splits(
        _compute_feature_moments(folds_df, features, "fold"), num_folds
    ).filter("side = 'training' AND n > 0")
    window = Window.partitionBy("fold", "feature")
    pooled_mean = F.sum(F.col("n") * F.col("mean")).over(window) / F.sum("n").over(
        window
    )
    pooled_df = (
        train_moments_df.withColumn("pooled_mean", pooled_mean)
        .groupBy("fold", "feature")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("first(pooled_mean) AS mean"),
            F.expr(
                "sum(n * (variance + pow(mean - pooled_mean, 2))) / sum(n) AS variance"
            ),
            F.expr("min(low) AS low"),
            F.expr("max(high) AS high"),
        )
    )
    return _moments_to_scaler_statistics(pooled_df, "fold")


def fit_fold_scalers(
    folds_df: DataFrame, features: Sequence[str], num_folds: int = NUM_FOLDS
) -> list[Scaler]:
    """Return one scaler per fold, in fold order, built from `compute_fold_scaler_statistics`."""
    rows = compute_fold_scaler_statistics(folds_df, features, num_folds).collect()
    stats_by_fold = (
        [row for row in rows if row.fold == fold] for fold in range(num_folds)
    )
    return [Scaler.from_rows(stats, features) for stats in stats_by_fold]


def _compute_feature_moments(
    df: DataFrame, features: Sequence[str], *by: str
) -> DataFrame:
    moments_df = (
        unpivot_columns(df, features, *by)
        .groupBy(*by, "column_no")
        .agg(
            F.expr("count(value) AS n"),
            F.expr("avg(value) AS mean"),
            F.expr("var_pop(value) AS variance"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
        )
    )
    return moments_df.withColumn("feature", F.expr(name_at(features, "column_no")))


def _moments_to_scaler_statistics(moments_df: DataFrame, *by: str) -> DataFrame:
    """Convert moments to each feature's count, mean and scale.

    Constant features are detected by min = max, since rounding error can make the variance nonzero.
    """
    return moments_df.selectExpr(
        *by,
        "feature",
        "n",
        "IF(low = high, low, mean) AS mean",
        "IF(low = high OR variance = 0, 1D, sqrt(variance)) AS scale",
    )
