"""Skew-tolerant running totals and row numbers within groups of any size.

A window function sends each group to a single task, which fails when a group is a third of the
table or all of it. This module range-partitions such skewed groups into slices by sort key. Windows
run within each slice, and the offset from preceding slices comes from a lookup table with one row
per slice. The range boundaries only affect load balancing, never the results.

Groups and slices are repartitioned by row count. By default Spark sizes tasks by compressed bytes,
and narrow rows like these take many times that much memory once they are hashed and sorted.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from foldwise.functions.columns import array, quoted, seeded_hash
from foldwise.runtime import SEED, get_core_count, materialize, get_rows_per_task

# Caps the number of skewed groups and slices, and thus the size of every collect and broadcast.
_SLICE_BITS = 14
MAX_SLICES = 1 << _SLICE_BITS
# Slices are hash-partitioned, which only balances the load if each task gets several.
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 32
_ROWS_PER_PARTITION = 250_000

# These low bits of a slice ID hold its index within the group; the high bits hold the group number.
_POSITION_BITS = 32

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SkewedGroups:
    """The groups large enough to cause straggler tasks, capped at MAX_SLICES.

    A group is skewed if its row count exceeds `get_rows_per_task`, regardless of table size. If
    the cap is reached, each omitted group holds less than 1 / MAX_SLICES of the table.
    """

    by: Sequence[str]
    table: DataFrame
    size: int

    @classmethod
    def find(cls, df: DataFrame, by: Sequence[str]) -> tuple[Self | None, int]:
        """Return the skewed groups (None if there are none) and the row count of all others."""
        spark = df.sparkSession
        is_skewed = F.col("_rows") > get_rows_per_task(spark)
        skewed_key = F.struct(
            *(F.when(is_skewed, F.col(name)).alias(name) for name in by)
        )
        group_sizes = (
            df.groupBy(*by)
            .agg(F.count("*").alias("_rows"))
            .groupBy(is_skewed.alias("is_large"), skewed_key.alias("_group"))
            .agg(F.sum("_rows").alias("size"))
            .orderBy(F.desc("size"))
            .limit(MAX_SLICES)
            .toArrow()
        )
        total_count = sum(group_sizes["size"].to_pylist())
        skewed = group_sizes.filter(pc.field("is_large"))
        if not skewed.num_rows:
            return None, total_count
        skewed_count = sum(skewed["size"].to_pylist())
        return (
            cls(by, spark.createDataFrame(skewed.select(["_group"])), skewed_count),
            total_count - skewed_count,
        )

    def inside(self, df: DataFrame) -> DataFrame:
        """Return the rows that belong to a skewed group."""
        return _join_skewed_groups(df, self.by, self.table, "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not belong to a skewed group."""
        return _join_skewed_groups(df, self.by, self.table, "left_anti")


@dataclass(frozen=True)
class OrderedRows:
    """Rows ordered by `keys` within their groups, with at most one row per group and key.

    Either every group fits in one task, or every group is range-partitioned by a `_slice` column.
    `undealt` is an upper bound on the number of sliced rows that still need repartitioning; the
    first window operation repartitions them and resets it to 0.
    """

    rows: DataFrame
    by: Sequence[str]
    keys: Sequence[str]
    descending: bool = False
    undealt: int = 0

    def select(self, *expressions: str) -> Self:
        """Project columns between two window operations; the next one reuses the shuffle."""
        return replace(self, rows=self.rows.selectExpr(*expressions))

    def running_totals(self, *columns: str) -> Self:
        """Add `<column>_before`, the sum over the group's preceding rows, and `<column>_total`."""
        totals_df = self._dealt().withColumns(
            _build_sum_columns(columns, self._within_slice())
        )
        if not self._is_sliced:
            return replace(self, rows=totals_df)
        cross_slice_sums = _build_sum_columns(columns, self._across_slices())
        carry = F.struct(
            *(sum_col.alias(name) for name, sum_col in cross_slice_sums.items())
        )
        merged_cols = {}
        for name in columns:
            before_col = f"{name}_before"
            total_col = f"{name}_total"
            merged_cols[before_col] = F.col(before_col) + F.col("_carry")[before_col]
            merged_cols[total_col] = F.col("_carry")[total_col]
        return self._carry(
            totals_df, [F.sum(name).alias(name) for name in columns], carry, merged_cols
        )

    def with_next(self, column: str) -> Self:
        """Add `<column>_next`, the value in the group's next row. `column` must not have nulls."""
        next_col = f"{column}_next"
        lead_df = self._dealt().withColumn(
            next_col, F.lead(column).over(self._within_slice())
        )
        if not self._is_sliced:
            return replace(self, rows=lead_df)
        first_value = (F.max_by if self.descending else F.min_by)(
            column, _sort_key(self.keys)
        )
        carry = F.lead(column).over(self._across_slices())
        return self._carry(
            lead_df,
            [first_value.alias(column)],
            carry,
            {next_col: F.coalesce(next_col, "_carry")},
        )

    def numbered(self, name: str) -> Self:
        """Add a consecutive zero-based row number within each group."""
        return (
            self.select("*", "1 AS _row")
            .running_totals("_row")
            .select(
                "* EXCEPT (_row, _row_before, _row_total)",
                f"_row_before AS {quoted(name)}",
            )
        )

    @property
    def _is_sliced(self) -> bool:
        return "_slice" in self.rows.columns

    def _dealt(self) -> DataFrame:
        return (
            _repartition_by_size(self.rows, self.undealt, ["_slice"])
            if self.undealt
            else self.rows
        )

    def _carry(
        self,
        df: DataFrame,
        slice_aggs: Sequence[Column],
        carry: Column,
        merged_cols: dict[str, Column],
    ) -> Self:
        """Broadcast-join each slice's `carry` from the other slices, then apply `merged_cols`."""
        carry_df = (
            self.rows.groupBy("_slice")
            .agg(*slice_aggs)
            .select("_slice", carry.alias("_carry"))
        )
        joined_df = df.join(F.broadcast(carry_df), "_slice", "left")
        return replace(
            self, rows=joined_df.withColumns(merged_cols).drop("_carry"), undealt=0
        )

    def _directed(self, name: str) -> Column:
        return F.desc(name) if self.descending else F.asc(name)

    def _within_slice(self) -> WindowSpec:
        partition_cols = ["_slice"] if self._is_sliced else self.by
        return Window.partitionBy(*partition_cols).orderBy(
            *map(self._directed, self.keys)
        )

    def _across_slices(self) -> WindowSpec:
        group_no = F.shiftright("_slice", _POSITION_BITS)
        return Window.partitionBy(group_no).orderBy(self._directed("_slice"))


def order_groups(
    df: DataFrame,
    by: Sequence[str],
    keys: Sequence[str],
    descending: bool = False,
    condense: Transform = lambda df: df,
    identity: Sequence[str] = (),
) -> list[OrderedRows]:
    """Order the non-skewed and skewed groups separately; combine the results with `union_all`.

    `condense` aggregates or deduplicates the input to one row per group and key. Non-skewed groups
    are shuffled once, before it runs; skewed groups are reduced map-side before they are sliced. If
    it starts by deduplicating, pass the deduplication key as `identity` so that skewed groups are
    repartitioned by those columns.
    """

    def order_skewed(skewed_df: DataFrame, row_count: int) -> OrderedRows:
        boundaries = _sample_range_boundaries(skewed_df, row_count, by, keys)
        if identity and row_count > _ROWS_PER_PARTITION:
            skewed_df = _repartition_by_size(
                skewed_df, row_count, list(dict.fromkeys([*by, *identity]))
            )
        return OrderedRows(
            _slice(condense(skewed_df), boundaries, by, keys),
            by,
            keys,
            descending,
            row_count,
        )

    if not by:
        return [order_skewed(df, df.count())]
    skewed, non_skewed_count = SkewedGroups.find(df, by)
    non_skewed_df = _repartition_by_size(
        skewed.outside(df) if skewed else df, non_skewed_count, by
    )
    parts = [OrderedRows(condense(non_skewed_df), by, keys, descending)]
    if skewed:
        parts.append(order_skewed(skewed.inside(df), skewed.size))
    return parts


def union_all(parts: Iterable[OrderedRows]) -> DataFrame:
    """Union the rows of all parts into one DataFrame."""
    return reduce(DataFrame.unionByName, (part.rows.drop("_slice") for part in parts))


def with_row_number(
    df: DataFrame, keys: Sequence[str], by: Sequence[str] = (), name: str = "pos"
) -> DataFrame:
    """Add a zero-based row number ordered by the unique `keys`, per group if `by` is given."""
    return union_all(part.numbered(name) for part in order_groups(df, by, keys))


def shuffle_rows(
    df: DataFrame, id_col: str, seed: int = SEED, name: str = "pos"
) -> DataFrame:
    """Add each row's zero-based position in a random order determined by the seed and unique IDs.

    Rows are ordered by a hash, whose leading bits give balanced slices without sampling the data.
    """
    hashed_df = df.withColumn(
        "_hash", F.expr(seeded_hash(seed, "shuffle", quoted(id_col)))
    )
    sliced_df = hashed_df.withColumn(
        "_slice", F.shiftrightunsigned("_hash", 64 - _SLICE_BITS)
    )
    return union_all(
        [OrderedRows(sliced_df, (), ("_hash", id_col)).numbered(name)]
    ).drop("_hash")


def _repartition_by_size(df: DataFrame, row_count: int, by: Sequence[str]) -> DataFrame:
    """Repartition by the given columns, scaling the number of partitions with `row_count`."""
    if row_count <= _ROWS_PER_PARTITION:
        return df.repartition(*by)
    num_partitions = max(
        get_core_count(df.sparkSession), math.ceil(row_count / _ROWS_PER_PARTITION)
    )
    return df.repartition(num_partitions, *by)


def _build_sum_columns(columns: Sequence[str], window: WindowSpec) -> dict[str, Column]:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sum_cols = {}
    for name in columns:
        sum_cols[f"{name}_before"] = F.coalesce(
            F.sum(name).over(preceding_window), F.lit(0)
        )
        sum_cols[f"{name}_total"] = F.sum(name).over(full_window)
    return sum_cols


def _sort_key(keys: Sequence[str]) -> Column:
    return F.col(keys[0]) if len(keys) == 1 else F.struct(*keys)


def _join_skewed_groups(
    df: DataFrame, by: Sequence[str], groups_df: DataFrame, how: str
) -> DataFrame:
    """Broadcast-join to a table of skewed groups, using a struct join key so null keys match."""
    keyed_df = df.withColumn("_group", F.struct(*by))
    return keyed_df.join(F.broadcast(groups_df), "_group", how).drop("_group")


def _slice(
    df: DataFrame, boundaries: pa.Table, by: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Assign each row a `_slice` by binary search over `boundaries`, and materialize the result."""
    spark = df.sparkSession
    group_numbers = pa.array(range(boundaries.num_rows), pa.int64())
    boundaries_df = spark.createDataFrame(
        boundaries.append_column("_group_no", group_numbers)
    )
    if by:
        with_boundaries_df = _join_skewed_groups(df, by, boundaries_df, "left")
    else:
        single_group_cols = {
            "_cuts": boundaries_df.select("_cuts").scalar(),
            "_group_no": F.expr("0L"),
        }
        with_boundaries_df = df.withColumns(single_group_cols)

    max_boundaries = max(
        len(group_boundaries) for group_boundaries in boundaries["_cuts"]
    )
    strides_sql = array(
        str(1 << bit) for bit in reversed(range(max(max_boundaries.bit_length(), 1)))
    )
    slice_index_sql = f"""aggregate({strides_sql}, 0, (place, stride) ->
        IF(try_element_at(_cuts, place + stride) <= _key, place + stride, place))"""
    return materialize(
        with_boundaries_df.withColumn("_key", _sort_key(keys))
        .withColumn(
            "_slice",
            F.expr(f"shiftleft(_group_no, {_POSITION_BITS}) + {slice_index_sql}"),
        )
        .drop("_key", "_cuts", "_group_no")
    )


def _sample_range_boundaries(
    df: DataFrame, row_count: int, by: Sequence[str], keys: Sequence[str]
) -> pa.Table:
    """Sample ascending range boundaries that split each group into roughly equal slices."""
    spark = df.sparkSession
    num_tasks = max(
        get_core_count(spark), math.ceil(row_count / get_rows_per_task(spark))
    )
    num_slices = min(MAX_SLICES, _SLICES_PER_TASK * num_tasks)
    is_sampled = F.rand(SEED) * row_count < num_slices * _SAMPLES_PER_SLICE
    sampled_keys_df = df.select(
        *by, F.when(is_sampled, _sort_key(keys)).alias("_key")
    ).distinct()
    boundaries = F.filter(
        F.sort_array(F.collect_list("_key")),
        lambda _, i: (i + 1) % _SAMPLES_PER_SLICE == 0,
    )
    group_cols = [F.struct(*by).alias("_group")] if by else []
    return sampled_keys_df.groupBy(*group_cols).agg(boundaries.alias("_cuts")).toArrow()
