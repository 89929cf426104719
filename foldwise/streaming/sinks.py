"""Exactly-once streaming sinks for workspace tables."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from foldwise.runtime import materialize
from foldwise.sources.workspace import Workspace

BATCHES_PER_SNAPSHOT = 32

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamedTable:
    """A table written by a streaming query, with its checkpoint in the same workspace.

    Each method processes new input since the last checkpoint and returns the table. If `poll` is
    set to a trigger interval such as "1 minute", the query runs until it is stopped.
    Set `large_state` for streams whose state grows with the input and may not fit in memory.
    """

    workspace: Workspace
    name: str
    poll: str | None = None
    large_state: bool = False

    def append(self, stream: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Append rows using Spark's file sink, whose metadata log excludes failed batches."""
        writer = stream.writeStream.format("parquet").partitionBy(*partition_by)
        self._run(writer.option("path", self.workspace.path(self.name)))
        return self.workspace.read_or_empty(self.name, stream.schema)

    def rewrite(self, stream: DataFrame) -> DataFrame:
        """Write a new table version per micro-batch; only for aggregates with a few rows."""

        def write_batch(batch_df: DataFrame, _: int) -> None:
            self.workspace.add_version(self.name, batch_df.repartition(1))

        self._run(stream.writeStream.outputMode("complete").foreachBatch(write_batch))
        return self.workspace.read_latest(self.name, stream.schema)

    def upsert(self, stream: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Write the rows changed by each micro-batch and return the latest row per key.

        Each batch overwrites its own partition, so replaying it after a failure is idempotent.
        A full snapshot is written periodically, and readers scan only from the latest one onward.
        """
        schema = f"{stream.schema.toDDL()}, batch_id bigint"
        value_struct = F.struct(
            *(column for column in stream.columns if column not in keys)
        )

        def read_as_of(batch_id: int) -> DataFrame:
            snapshot_batch_id = batch_id - batch_id % BATCHES_PER_SNAPSHOT
            return (
                self.workspace.read_or_empty(self.name, schema)
                .filter(F.col("batch_id").between(snapshot_batch_id, batch_id))
                .groupBy(*keys)
                .agg(F.max_by(value_struct, "batch_id").alias("latest"))
                .select(*keys, "latest.*")
            )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id and batch_id % BATCHES_PER_SNAPSHOT == 0:
                batch_df = materialize(batch_df)
                batch_df = batch_df.unionByName(
                    read_as_of(batch_id - 1).join(batch_df, list(keys), "left_anti")
                )
            self.workspace.replace(f"{self.name}/batch_id={batch_id}", batch_df)

        self._run(stream.writeStream.outputMode("update").foreachBatch(write_batch))
        return read_as_of(self.workspace.latest_version(self.name))

    def _run(self, writer: DataStreamWriter) -> None:
        trigger = {"processingTime": self.poll} if self.poll else {"availableNow": True}
        writer.option(
            "checkpointLocation", self.workspace.path(f"checkpoints/{self.name}")
        )
        with (
            _use_rocksdb_state_store(self.workspace.spark)
            if self.large_state
            else nullcontext()
        ):
            query = writer.trigger(**trigger).start()
        query.awaitTermination()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this context, unless a state store is already set."""
    if spark.conf.get(_STATE_STORE_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)
