"""Per-group row offsets (exclusive prefix sums) in hash order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_running_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    size_col: str,
    row_count: int,
) -> DataFrame:
    """Add `before`, the sum of `size_col` over the preceding rows in the group.

    The first of `order_cols` must be a 64-bit hash, and `group_cols` must not contain nulls. The
    hash's leading bits split each group into about sqrt(`row_count`) slices. This limits both the
    window within a slice and the window across a group's slices to about that many rows, even if
    all rows belong to one group. The result does not depend on `row_count`.
    """
    slice_bits = max(row_count.bit_length() // 2, 1)
    sliced_df = df.withColumn("slice", F.shiftright(order_cols[0], 64 - slice_bits))
    row_size = F.col(size_col)
    slice_total = F.col("total")
    group_window = Window.partitionBy(*group_cols).orderBy("slice")
    slice_window = Window.partitionBy(*group_cols, "slice").orderBy(*order_cols)
    slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    slice_offsets = (
        sliced_df.groupBy(*group_cols, "slice")
        .agg(F.sum(row_size).alias("total"))
        .select(
            *group_cols,
            "slice",
            (F.sum(slice_total).over(group_window) - slice_total).alias("carried")
        )
    )
    return (
        sliced_df.join(slice_offsets, [*group_cols, "slice"])
        .withColumn(
            "before", F.col("carried") + F.sum(row_size).over(slice_window) - row_size
        )
        .drop("slice", "carried")
    )
