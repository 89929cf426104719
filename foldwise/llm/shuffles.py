"""Scale the partition count of text and token shuffles with the size of the corpus."""

import math

from pyspark.sql import DataFrame

BYTES_PER_TASK_CONFIG_KEY = "spark.foldwise.bytesPerTask"
# Above this limit, the overhead of tracking partitions outweighs the cost of spilling.
MAX_PARTITIONS = 1 << 18


def repartition_if_needed(df: DataFrame, key: str, size_in_bytes: int) -> DataFrame:
    """Repartition `df` for a join, window or aggregation on `key` if its estimated size requires it.

    If the session has too few shuffle partitions to keep each task within its byte budget, `df` is
    hash-partitioned into more, and the next operation reuses that shuffle. Otherwise partitioning
    is left to adaptive query execution. The key should not be skewed.
    """
    conf = df.sparkSession.conf
    bytes_per_task = int(conf.get(BYTES_PER_TASK_CONFIG_KEY, str(128 << 20)))
    num_partitions = min(math.ceil(size_in_bytes / bytes_per_task), MAX_PARTITIONS)
    needs_repartition = num_partitions > int(conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, key) if needs_repartition else df
