"""Size-aware broadcast joins and validated one-to-one joins."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.runtime import get_broadcast_threshold, materialize

_ROW_OVERHEAD_BYTES = 16
_MAX_ERROR_EXAMPLES = 5


def fits_broadcast(lookup_df: DataFrame) -> bool:
    """Scan the table and return whether its estimated size is within the broadcast threshold."""
    size_bytes = F.sum(F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES)
    return (lookup_df.agg(size_bytes).first()[0] or 0) <= get_broadcast_threshold(
        lookup_df.sparkSession
    )


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table with one row per join key, if it is small enough.

    Estimating the size triggers a scan, so the table should be stored or materialized.
    Broadcasting avoids shuffling the large side, regardless of key skew. Otherwise both sides are
    shuffled, and adaptive query execution splits the skewed partitions.
    """
    return F.broadcast(lookup_df) if fits_broadcast(lookup_df) else lookup_df


def join_one_to_one(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
    """Join two tables one-to-one, raising ValueError on null, duplicate or unmatched keys.

    Each table is read and shuffled once, as the key counts reuse the join's partitioning and sort.
    """
    key_count = F.count("*").over(Window.partitionBy(join_key))
    joined_df = materialize(
        left.withColumn("_left", key_count).join(
            right.withColumn("_right", key_count), join_key, "full"
        )
    )
    invalid_keys = joined_df.filter("NOT (_left <=> 1 AND _right <=> 1)").select(
        join_key
    )
    if examples := [
        row[join_key]
        for row in invalid_keys.orderBy(join_key).take(_MAX_ERROR_EXAMPLES)
    ]:
        raise ValueError(
            f"{join_key} is null, repeated or without a partner, for example {examples}"
        )
    return joined_df.drop("_left", "_right")
