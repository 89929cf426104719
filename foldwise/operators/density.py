"""Gaussian kernel density estimation (KDE) with Scott's rule. Constant samples yield no curve."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.normal import normal_density
from foldwise.operators.joins import broadcast_if_small
from foldwise.operators.profiling import NUM_BINS, Profile
from foldwise.runtime import materialize

GRID_POINTS = 200

# Grid padding beyond a class's minimum and maximum, in bandwidths.
_CLASS_GRID_MARGIN = 3
# Beyond this many bandwidths, a kernel is below 1e-42 of its peak, negligible in double precision.
_KERNEL_CUTOFF = 14
# Linear binning at this resolution changes a kernel by less than 0.6% within the cutoff.
_KNOTS_PER_BANDWIDTH = 64

_FLOORED_DENSITY = "IF(density < 1e-12D, 0D, density)"


def density_curves(
    profile: Profile, num_points: int = GRID_POINTS, num_bins: int = NUM_BINS
) -> DataFrame:
    """Estimate each column's density over its range, with `scaled_count` for histogram overlays."""
    grids = _build_grids(profile.figures, profile.keys, num_points, margin=0)
    curves = _evaluate_kde(profile.attach(profile.counts, grids), grids, num_points)
    return curves.withColumn("density", F.expr(_FLOORED_DENSITY)).select(
        *profile.keys,
        "point_no",
        "grid_x",
        "density",
        F.expr(f"density * n * width / {num_bins} AS scaled_count"),
    )


def class_density_curves(
    df: DataFrame, columns: Sequence[str], label_col: str, num_points: int = GRID_POINTS
) -> DataFrame:
    """Estimate each column's density per class, weighted by the class's share of labelled values."""
    profile = Profile.of(
        df.filter(F.col(label_col).isNotNull()), columns, [label_col]
    ).materialized()
    grids = _build_grids(profile.figures, profile.keys, num_points, _CLASS_GRID_MARGIN)
    column_totals = profile.figures.groupBy("column_name").agg(
        F.sum("n").alias("all_classes")
    )
    return (
        _evaluate_kde(profile.attach(profile.counts, grids), grids, num_points)
        .join(F.broadcast(column_totals), "column_name")
        .withColumn("density", F.expr("density * n / all_classes"))
        .select(
            "column_name",
            label_col,
            "point_no",
            "grid_x",
            F.expr(f"{_FLOORED_DENSITY} density"),
        )
    )


def binned_density_curves(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    num_points: int = GRID_POINTS,
) -> DataFrame:
    """Approximate a column's density per group to within 1%, regardless of its cardinality.

    Each value's weight is split between the two adjacent knots of a fine grid (linear binning,
    Wand 1994), and kernels are summed over the knots. Values must be finite. `df` is read twice.
    """
    values_df = df.select(*group_cols, F.col(value_col).alias("value"))
    stats = values_df.groupBy(*group_cols).agg(
        F.expr("count(*) AS n"),
        F.expr("stddev(value) AS std"),
        F.expr("min(value) AS minimum"),
        F.expr("max(value) AS maximum"),
    )
    grids = materialize(_build_grids(stats, group_cols, num_points, _CLASS_GRID_MARGIN))
    bin_counts = (
        values_df.join(broadcast_if_small(grids), list(group_cols))
        .withColumn(
            "place", F.expr(f"(value - origin) / bandwidth * {_KNOTS_PER_BANDWIDTH}")
        )
        .groupBy(*grids.columns, F.floor("place").alias("knot"))
        .agg(
            F.expr("count(*) AS size"),
            F.expr("sum(place - floor(place)) AS upper_share"),
        )
    )
    knot_weights = bin_counts.select(
        *grids.columns,
        "knot",
        F.expr("posexplode(array(size - upper_share, upper_share))"),
    ).select(
        *grids.columns,
        F.expr(f"origin + (knot + pos) * bandwidth / {_KNOTS_PER_BANDWIDTH} AS value"),
        F.expr("col AS times"),
    )
    return _evaluate_kde(knot_weights, grids, num_points).select(
        *group_cols, "point_no", "n", "grid_x", "density"
    )


def _build_grids(
    stats: DataFrame, keys: Sequence[str], num_points: int, margin: int
) -> DataFrame:
    """Return the size, bandwidth, grid origin and grid width of each non-constant sample."""
    if num_points < 2:
        raise ValueError("a curve needs at least two points")
    return (
        stats.filter("minimum < maximum AND std > 0")
        .withColumn("bandwidth", F.expr("std * pow(n, -0.2D)"))
        .select(
            *keys,
            "n",
            "bandwidth",
            F.expr(f"minimum - {margin} * bandwidth AS origin"),
            F.expr(f"maximum - minimum + {2 * margin} * bandwidth AS width"),
        )
    )


def _evaluate_kde(
    value_counts: DataFrame, grids: DataFrame, num_points: int
) -> DataFrame:
    """Evaluate the KDE at each grid point by summing count-weighted kernels within the cutoff."""
    last_idx = num_points - 1
    grid_x = f"origin + point_no * width / {last_idx}"
    lower_idx = (
        f"floor((value - origin - {_KERNEL_CUTOFF} * bandwidth) / width * {last_idx})"
    )
    upper_idx = (
        f"ceil((value - origin + {_KERNEL_CUTOFF} * bandwidth) / width * {last_idx})"
    )
    point_indices = (
        f"sequence(int(greatest({lower_idx}, 0)), int(least({upper_idx}, {last_idx})))"
    )
    kernel = normal_density(f"({grid_x} - value) / bandwidth")
    contributions = value_counts.withColumn(
        "point_no", F.explode(F.expr(point_indices))
    ).select(*grids.columns, "point_no", F.expr(f"times * {kernel} AS height"))
    baseline = grids.selectExpr(
        "*", f"explode(sequence(0, {last_idx})) AS point_no", "0D AS height"
    )
    return (
        contributions.unionByName(baseline)
        .groupBy(*grids.columns, "point_no")
        .agg(F.expr("sum(height) / (n * bandwidth) AS density"))
        .withColumn("grid_x", F.expr(grid_x))
    )
