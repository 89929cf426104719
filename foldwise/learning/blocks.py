"""Cached dense blocks of training rows, and the aggregation that learners run on each iteration.

Rows are shuffled into blocks once, by a hash of their id, and checkpointed. Block contents are
therefore independent of input partitioning and cluster size, and a lost executor's blocks are
reloaded from shared storage. Each pass is a `mapInArrow` over the blocks, followed by a tree
aggregation of the partial sums using `groupBy`.
"""

import math
import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from functools import cache, partial, reduce
from itertools import chain
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.columns import quoted
from foldwise.runtime import get_core_count, materialize

# Learners size their batches of fits so that a pass's broadcast and one task's results stay within
# MAX_FIT_BATCH_BYTES. No process merges the results of more than FAN_IN tasks.
MAX_FIT_BATCH_BYTES = 24 << 20
FAN_IN = 32
# Maximum number of fit groups per pass. Each group runs as a separate task on every partition.
MAX_FIT_GROUPS = 16

_ROWS_PER_PARTITION = 4_000_000
_SERIALIZED_BLOCK_SCHEMA = "shard int, arrays binary"
_PARTIALS_SCHEMA = "source int, key string, payload binary"


class Block(NamedTuple):
    """One shard's rows: `features` as a features-by-rows matrix, other `columns` as vectors."""

    features: np.ndarray
    columns: Mapping[Hashable, np.ndarray]
    shard: int = 0


Partials = Iterable[tuple[Hashable, np.ndarray]]
Kernel = Callable[[Block], Partials]


class BlockDataset:
    """A distributed dataset of blocks. Call `close`, or use a `with` block, to unpersist it."""

    def __init__(self, blocks_df: DataFrame, shards: int, partitions: int) -> None:
        self._table = materialize(blocks_df).persist()
        self._ranges: dict[range, DataFrame] = {}
        self._per_kernel = cache(_replicate_per_kernel)
        self._partitions = partitions
        self.shards = shards

    @classmethod
    def pack(
        cls,
        df: DataFrame,
        shards: int,
        num_rows: int,
        features: Sequence[str],
        columns: Sequence[str],
        dtype: type = np.float32,
    ) -> Self:
        """Pack rows into one block per `shard` (0 to `shards` - 1), each sorted by `row_id`."""

        def to_block(table: pa.Table) -> pa.Table:
            table = table.sort_by("row_id")
            vectors = {name: table[name].to_numpy() for name in columns}
            matrix = to_feature_matrix(table, features, dtype)
            return pa.table(
                _serialize_block(Block(matrix, vectors, table["shard"][0].as_py()))
            )

        partitions = choose_num_partitions(df.sparkSession, shards, num_rows)
        blocks_df = (
            df.select("shard", "row_id", *map(quoted, [*features, *columns]))
            .repartitionById(partitions, "shard")
            .groupBy("shard")
            .applyInArrow(to_block, _SERIALIZED_BLOCK_SCHEMA)
        )
        return cls(blocks_df, shards, partitions)

    @property
    def useful_bundles(self) -> int:
        """The number of fit groups that saturates the cores; each extra one rescans the blocks."""
        return max(
            round(get_core_count(self._table.sparkSession) / self._partitions), 1
        )

    def derive(self, transform: Callable[[Block], Block]) -> Self:
        """Return a new dataset with `transform` applied to each block, without a shuffle."""

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                _serialize_block(transform(block))
                for block in _deserialize_blocks(batches)
            )

        return type(self)(
            self._table.mapInArrow(map_blocks, _SERIALIZED_BLOCK_SCHEMA),
            self.shards,
            self._partitions,
        )

    def reduce(
        self, kernel: Kernel, combine: np.ufunc = np.add
    ) -> dict[Hashable, np.ndarray]:
        """Run `kernel` on every block in one pass and reduce by key, in deterministic order."""
        return self.reduce_each([kernel], combine)

    def reduce_each(
        self,
        kernels: Sequence[Kernel],
        combine: np.ufunc = np.add,
        shards: range | None = None,
    ) -> dict[Hashable, np.ndarray]:
        """Like `reduce`, for several kernels with disjoint keys, optionally limited to `shards`.

        Spark runs one task per kernel and partition, each reading directly from the cache. A
        kernel's results do not depend on which other kernels run in the same pass.
        """
        sc = self._table.sparkSession.sparkContext
        kernels_broadcast = sc.broadcast(cloudpickle.dumps(kernels))
        replicated_df = self._per_kernel(self._within(shards), len(kernels))

        def merge_sources(table: pa.Table) -> pa.Table:
            merged = _merge_partials(table, combine)
            return pa.table(_serialize_partials(table["parent"][0].as_py(), merged))

        try:
            num_sources = self._partitions
            run_partition = partial(
                _run_kernel, kernels_broadcast, combine, num_sources
            )
            partials_df = replicated_df.mapInArrow(run_partition, _PARTIALS_SCHEMA)
            while num_sources > FAN_IN:
                partials_df = (
                    partials_df.withColumn("parent", F.expr(f"source div {FAN_IN}"))
                    .groupBy("key", "parent")
                    .applyInArrow(merge_sources, _PARTIALS_SCHEMA)
                )
                num_sources = math.ceil(num_sources / FAN_IN)
            return _merge_partials(partials_df.toArrow(), combine)
        finally:
            kernels_broadcast.destroy()

    def close(self) -> None:
        """Unpersist all cached blocks."""
        for df in (*self._ranges.values(), self._table):
            df.unpersist()

    def _within(self, shards: range | None) -> DataFrame:
        """Return the blocks in a shard range, cached separately to avoid a full scan per pass."""
        if shards is None or len(shards) >= self.shards:
            return self._table
        if shards not in self._ranges:
            range_df = self._table.filter(
                f"shard >= {shards.start} AND shard < {shards.stop}"
            )
            self._ranges[shards] = range_df.persist()
        return self._ranges[shards]

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: Any) -> None:
        self.close()


def merge(partials: Partials, combine: np.ufunc = np.add) -> dict[Hashable, np.ndarray]:
    """Reduce the arrays by key, in input order."""
    merged = {}
    for key, values in partials:
        merged[key] = combine(merged[key], values) if key in merged else values
    return merged


def batch_fits_by_size[T](
    fits: Iterable[T], size_in_bytes: Callable[[T], int]
) -> Iterator[list[T]]:
    """Batch consecutive fits up to MAX_FIT_BATCH_BYTES; an oversized fit gets its own batch."""
    batch, batch_bytes = [], 0
    for fit in fits:
        if batch and batch_bytes + size_in_bytes(fit) > MAX_FIT_BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(fit)
        batch_bytes += size_in_bytes(fit)
    if batch:
        yield batch


def split_fit_groups[T](
    fits: Sequence[T], min_size: int = 1, max_groups: int = MAX_FIT_GROUPS
) -> list[Sequence[T]]:
    """Split fits round-robin into as many groups as `min_size`, `max_groups` and MAX_FIT_GROUPS allow."""
    num_groups = min(max(len(fits) // min_size, 1), max_groups, MAX_FIT_GROUPS)
    return [fits[offset::num_groups] for offset in range(num_groups)]


def choose_num_partitions(spark: SparkSession, shards: int, num_rows: int) -> int:
    """Return a partition count that uses every core and keeps partitions small, up to `shards`."""
    return min(
        shards, max(get_core_count(spark), math.ceil(num_rows / _ROWS_PER_PARTITION))
    )


def to_feature_matrix(
    table: pa.Table, features: Sequence[str], dtype: type
) -> np.ndarray:
    """Stack the columns into a features-by-rows matrix, raising on null or non-finite values."""
    matrix = np.stack([table[name].to_numpy() for name in features]).astype(
        dtype, copy=False
    )
    if not np.isfinite(matrix).all():
        raise ValueError("training features must not be null, NaN or infinite")
    return matrix


def _serialize_block(block: Block) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "shard": pa.array([block.shard], pa.int32()),
            "arrays": [pickle.dumps((block.features, block.columns))],
        }
    )


def _deserialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for shard, arrays in zip(batch["shard"], batch["arrays"]):
            yield Block(*pickle.loads(arrays.as_buffer()), shard.as_py())


def _replicate_per_kernel(table: DataFrame, kernels: int) -> DataFrame:
    """Union one copy of the table per `kernel` index, each in its own partitions."""
    scans = (table.selectExpr("*", f"{i} AS kernel") for i in range(kernels))
    return reduce(DataFrame.union, scans)


def _run_kernel(
    sent: Broadcast,
    combine: np.ufunc,
    partitions: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    kernel = pickle.loads(sent.value)[first_batch["kernel"][0].as_py()]
    blocks = _deserialize_blocks(chain([first_batch], batches))
    merged = merge((item for block in blocks for item in kernel(block)), combine)
    yield _serialize_partials(first_batch["shard"][0].as_py() % partitions, merged)


def _serialize_partials(
    source: int, merged: Mapping[Hashable, np.ndarray]
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "source": pa.array([source] * len(merged), pa.int32()),
            "key": pa.array(map(repr, merged), pa.string()),
            "payload": pa.array(map(pickle.dumps, merged.items()), pa.binary()),
        }
    )


def _merge_partials(
    partials: pa.Table, combine: np.ufunc
) -> dict[Hashable, np.ndarray]:
    source_order = np.argsort(partials["source"].to_numpy())
    payloads = partials["payload"]
    return merge(
        (pickle.loads(payloads[i].as_buffer()) for i in source_order.tolist()), combine
    )
