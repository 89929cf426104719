"""Stratified cross-validation folds and class weights.

Within each class, folds are contiguous ranges of a sort key, so a few boundary keys determine
the whole assignment. The boundaries are found with histogram counts and the fold is computed as
a column expression, so the table itself is never sorted or shuffled.
"""

from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from foldwise.functions.columns import quoted, seeded_hash

NUM_FOLDS = 5
MAX_CLASSES = 16
_BUCKET_BITS = 11


@dataclass(frozen=True)
class FoldAssignment:
    """The expression that computes a row's fold, and the row counts per class and fold."""

    count: int
    column: Column
    sizes: Mapping[Hashable, Sequence[int]]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the `fold` column."""
        return df.withColumn("fold", self.column)

    def validation_rows(self, fold: int) -> int:
        """Return the number of rows in the fold."""
        return sum(fold_sizes[fold] for fold_sizes in self.sizes.values())

    def training_rows(self, held_out_fold: int | None = None) -> dict[Hashable, int]:
        """Return row counts per class, excluding `held_out_fold` if given; omit empty classes."""
        counts = {
            label: sum(
                size for fold, size in enumerate(fold_sizes) if fold != held_out_fold
            )
            for label, fold_sizes in self.sizes.items()
        }
        return {label: count for label, count in counts.items() if count}


class _RankSearch(NamedTuple):
    """A search for the key at zero-based `rank` among a class's `size` keys in [`low`, `high`]."""

    class_no: int
    low: int
    high: int
    size: int
    rank: int

    @property
    def span(self) -> tuple[int, int, int, int]:
        """The class and key range to count next, and the bit shift that limits the bucket count."""
        shift = max(0, (self.high - self.low).bit_length() - _BUCKET_BITS)
        return (
            self.class_no,
            self.low,
            self.high,
            shift if self.size > 2**_BUCKET_BITS else 0,
        )

    @property
    def found(self) -> bool:
        return self.rank == 0 or self.low == self.high


def plan_stratified_folds(
    df: DataFrame,
    id_col: str,
    label_col: str,
    num_folds: int = NUM_FOLDS,
    seed: int | None = None,
) -> FoldAssignment:
    """Plan `num_folds` stratified folds for labelled rows with unique integer ids.

    Each class's fold sizes come from a round-robin allocation that continues across classes,
    ordered by their minimum id. Rows then fill the folds in id order or, if `seed` is given, in
    a reproducible random order.
    """
    if num_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    sort_key = f"bigint({quoted(id_col)})"
    if seed is not None:
        sort_key = seeded_hash(seed, "folds", sort_key)
    class_stats = _collect_class_stats(
        df,
        label_col,
        f"min({quoted(id_col)}) AS first",
        f"min({sort_key}) AS low",
        f"max({sort_key}) AS high",
    )
    classes = sorted(class_stats, key=lambda row: row.first)
    if not classes:
        return FoldAssignment(num_folds, F.lit(0), {})

    sizes_by_class, searches, offset = {}, [], 0
    for class_no, row in enumerate(classes):
        fold_sizes = [
            len(range((fold - offset) % num_folds, row.n, num_folds))
            for fold in range(num_folds)
        ]
        boundary_ranks = [rank for rank in accumulate(fold_sizes) if rank < row.n]
        searches += [
            _RankSearch(class_no, row.low, row.high, row.n, rank)
            for rank in boundary_ranks
        ]
        sizes_by_class[row.label] = fold_sizes
        offset += row.n

    class_index = _case_by_class(
        label_col, {row.label: F.lit(i) for i, row in enumerate(classes)}
    )
    keys_df = df.select(class_index.alias("class_no"), F.expr(sort_key).alias("key"))
    while not all(search.found for search in searches):
        searches = _narrow_search_ranges(keys_df, searches)

    fold_exprs = {row.label: "0" for row in classes}
    for search in searches:
        fold_exprs[
            classes[search.class_no].label
        ] += f" + int({sort_key} >= {search.low}L)"
    fold_column = _case_by_class(
        label_col, {label: F.expr(expr) for label, expr in fold_exprs.items()}
    )
    return FoldAssignment(num_folds, fold_column, sizes_by_class)


def fold_splits(df: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Replicate each row per fold, with `side` as validation in its own fold and training elsewhere."""
    replicated_df = df.withColumnRenamed("fold", "_own").selectExpr(
        "*", f"explode(sequence(0, {num_folds - 1})) AS fold"
    )
    side = F.expr("IF(fold = _own, 'validation', 'training')")
    return replicated_df.withColumn("side", side).drop("_own")


def compute_class_weights(class_sizes: Mapping[Hashable, int]) -> dict[Hashable, float]:
    """Return balanced class weights: equal total weight per class and a mean row weight of 1."""
    total = sum(class_sizes.values())
    return {
        label: total / (len(class_sizes) * size) for label, size in class_sizes.items()
    }


def with_balanced_weights(df: DataFrame, label_col: str) -> DataFrame:
    """Add a `weight` column with each row's class weight from `compute_class_weights`."""
    weights = compute_class_weights(
        {row.label: row.n for row in _collect_class_stats(df, label_col)}
    )
    weight_column = _case_by_class(
        label_col, {label: F.lit(weight) for label, weight in weights.items()}
    )
    return df.withColumn("weight", weight_column.cast("double"))


def _collect_class_stats(df: DataFrame, label_col: str, *agg_exprs: str) -> list[Row]:
    grouped = df.groupBy(F.col(quoted(label_col)).alias("label"))
    classes = grouped.agg(F.count("*").alias("n"), *map(F.expr, agg_exprs)).take(
        MAX_CLASSES + 1
    )
    if len(classes) > MAX_CLASSES or any(row.label is None for row in classes):
        raise ValueError(
            f"{label_col} must hold at most {MAX_CLASSES} classes and no null"
        )
    return classes


def _case_by_class(label_col: str, exprs_by_label: Mapping[Hashable, Column]) -> Column:
    case_expr = F.lit(None)
    for label, expr in exprs_by_label.items():
        case_expr = F.when(F.col(quoted(label_col)) == label, expr).otherwise(case_expr)
    return case_expr


def _narrow_search_ranges(
    keys_df: DataFrame, searches: Sequence[_RankSearch]
) -> list[_RankSearch]:
    """Count keys in 2,048 buckets per unresolved range, and narrow each search to its bucket."""
    spans = sorted({search.span for search in searches if not search.found})
    when_clauses = " ".join(
        f"WHEN class_no = {class_no} AND key BETWEEN {low}L AND {high}L THEN "
        f"struct({span_no} AS span_no, shiftright(key, {shift}) AS bucket)"
        for span_no, (class_no, low, high, shift) in enumerate(spans)
    )
    histogram = (
        keys_df.selectExpr("key", f"CASE {when_clauses} END AS cell")
        .groupBy("cell.span_no", "cell.bucket")
        .agg(F.min("key"), F.max("key"), F.count("*"))
    )
    buckets = defaultdict(list)
    bucket_rows = (row for row in histogram.collect() if row[0] is not None)
    for span_no, _, low, high, size in sorted(bucket_rows):
        buckets[spans[span_no]].append((low, high, size))

    def narrow_to_bucket(search: _RankSearch) -> _RankSearch:
        rank = search.rank
        for low, high, size in buckets[search.span]:
            if rank < size:
                return _RankSearch(search.class_no, low, high, size, rank)
            rank -= size
        raise RuntimeError("the rows changed while their folds were being planned")

    return [search if search.found else narrow_to_bucket(search) for search in searches]
