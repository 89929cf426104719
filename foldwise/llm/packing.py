"""Pack documents into full context windows that each match a target mixture of sources.

Each source is a queue of tokens, scheduled by deficit round-robin. On every cycle, a queue adds
its share of a window to its deficit, emits as many whole blocks of `grain` tokens as the deficit
covers, and carries over the remainder. The emitted tokens form one stream that is split into
windows.

A queue's deficit is a closed-form function of the cycle number. Each task can therefore compute
the deficits left by all earlier windows, regardless of which tasks filled them, and the result
matches a single sequential pass over the corpus.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.columns import seeded_hash
from foldwise.llm.batches import (
    annotate,
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    iter_slice_bounds,
    spread,
)
from foldwise.llm.expressions import column
from foldwise.llm.offsets import with_running_offsets
from foldwise.llm.shuffles import repartition_if_needed
from foldwise.llm.tokens import TOKENIZE_SLICE_BYTES, Encoder, Vocabulary
from foldwise.runtime import SEED, materialize

MAX_QUEUES = 256

# Fixed-point scale: deficits are stored as integer credits to avoid accumulating rounding errors.
CREDITS_PER_TOKEN = 1 << 14

# Estimated size of a document's queue position row in the join with its tokens.
_PLACEMENT_ROW_BYTES = 128
_DOCUMENT_COLUMNS = ("doc_id", "source", "copy", "doc_tokens")
_PIECE_SCHEMA = "start long, length long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class DeficitRoundRobin:
    """Scheduler defined by each queue's token count, credits per cycle and initial deficit."""

    tokens: np.ndarray
    quantum: np.ndarray
    first_deficit: np.ndarray
    grain: int

    @classmethod
    def of(
        cls,
        token_counts: Sequence[int],
        weights: Sequence[float],
        window: int,
        grain: int,
    ) -> Self:
        """Build a scheduler that allocates one window of tokens per cycle by weight.

        Initial deficits are staggered so that equally weighted queues do not emit in bursts.
        """
        shares = np.array(weights, float) / (sum(weights) or 1)
        quantum = np.maximum(np.rint(shares * window * CREDITS_PER_TOKEN), 1).astype(
            np.int64
        )
        initial_deficits = (
            np.arange(len(token_counts))
            * grain
            * CREDITS_PER_TOKEN
            // len(token_counts)
        )
        return cls(np.array(token_counts, np.int64), quantum, initial_deficits, grain)

    def cycle_of(
        self, queue: np.ndarray | int, token_offset: np.ndarray | int
    ) -> np.ndarray:
        """Return the 1-based cycle in which the queue emits the token at `token_offset`."""
        required_credits = (
            (token_offset // self.grain + 1) * self.grain * CREDITS_PER_TOKEN
        )
        return -((self.first_deficit[queue] - required_credits) // self.quantum[queue])

    def taken(self, queue: int, cycles: np.ndarray) -> np.ndarray:
        """Return how many tokens the queue has emitted after the given number of cycles."""
        cycles = np.minimum(cycles, self.cycle_of(queue, self.tokens[queue]))
        credits = self.first_deficit[queue] + cycles * self.quantum[queue]
        num_blocks = credits // (self.grain * CREDITS_PER_TOKEN)
        return np.minimum(num_blocks * self.grain, self.tokens[queue])

    def taken_by_others(self, queue: np.ndarray, cycle: np.ndarray) -> np.ndarray:
        """Return how many tokens all other queues emit before `queue` is visited in `cycle`."""
        return sum(
            (queue != other_queue)
            * self.taken(other_queue, cycle - (other_queue > queue))
            for other_queue in range(len(self.tokens))
        )


def pack_mixture(
    docs: DataFrame,
    vocabulary: Vocabulary,
    weights: Mapping[str | None, float] | None = None,
    window: int = 2048,
    grain: int = 16,
    seed: int = SEED,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Split documents into pieces and pack them into windows; only the last may be partial.

    Returns one row per piece with `doc_id`, `source`, `copy`, `doc_tokens`, `start` (within the
    document), `length`, `sequence_id`, `offset` (within the window) and `ids` (little-endian
    32-bit integers). A larger `grain` produces longer pieces but less precise proportions per
    window. Results are independent of partitioning. Tokens are materialized once and shuffled once.

    Without `weights`, each source's target is its share of all tokens, so no source is exhausted
    early; sources beyond the largest `MAX_QUEUES` share one queue. With `weights`, unlisted sources
    share one queue with the minimum weight, and an exhausted source's share is redistributed to the
    others. No tokens are dropped.

    Null is treated as a separate source, and null document IDs are passed through. Null or empty
    text yields only the EOS token. Duplicate rows are packed separately, far apart, and numbered
    by `copy`. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if not 0 < grain <= window:
        raise ValueError("grain must lie between 1 and the window")
    if weights is not None and min(weights.values(), default=0) <= 0:
        raise ValueError("weights must be positive")

    def tokenize_batches(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        for token_ids, offsets in map(Encoder(vocabulary), batches):
            yield np.diff(offsets), to_binary_array(token_ids, offsets)

    input_df = docs.select(
        column(doc_id).alias("doc_id"),
        column(source).cast("string").alias("source"),
        column(text).alias("text"),
    )
    encoded_df = annotate(
        input_df,
        input_df.text,
        "doc_tokens long, ids binary",
        tokenize_batches,
        TOKENIZE_SLICE_BYTES,
    )
    tokens_df = materialize(
        encoded_df.drop("text").withColumn("key", F.monotonically_increasing_id())
    )

    identity_cols = ("doc_id", "source", "content")
    metadata_df = materialize(
        tokens_df.withColumn("content", F.xxhash64("ids"))
        .drop("ids")
        .withColumn(
            "copy",
            F.row_number().over(Window.partitionBy(*identity_cols).orderBy("key")) - 1,
        )
        .withColumn("place", F.expr(seeded_hash(seed, "queue", *identity_cols, "copy")))
    )
    row_count, total_tokens = metadata_df.agg(F.count("*"), F.sum("doc_tokens")).first()
    queue_col, queue_sizes, queue_weights = _assign_queues(
        metadata_df, total_tokens or 0, weights
    )
    queue_offsets_df = with_running_offsets(
        metadata_df.withColumn("queue", queue_col),
        ["queue"],
        ["place", *identity_cols, "copy"],
        "doc_tokens",
        row_count,
    )
    shuffle_bytes = (total_tokens or 0) * np.dtype(
        vocabulary.dtype
    ).itemsize + row_count * _PLACEMENT_ROW_BYTES
    partitioned_df = repartition_if_needed(
        tokens_df.select("key", "ids"), "key", shuffle_bytes
    )
    joined_df = partitioned_df.join(queue_offsets_df.hint("shuffle_hash"), "key")
    schema = f"{joined_df.select(*_DOCUMENT_COLUMNS).schema.toDDL()}, {_PIECE_SCHEMA}"
    split_batches = partial(
        _split_into_pieces,
        DeficitRoundRobin.of(queue_sizes, queue_weights, window, grain),
        window,
        vocabulary.dtype,
    )
    return joined_df.select(*_DOCUMENT_COLUMNS, "queue", "before", "ids").mapInArrow(
        split_batches, schema
    )


def assemble_windows(pieces_df: DataFrame) -> DataFrame:
    """Return one row per window with `sequence_id`, `n_tokens`, `ids` and its ordered `pieces`."""
    piece_struct = F.struct("offset", "length", "doc_id", "source", "copy", "start")
    return pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        F.sort_array(F.collect_list(piece_struct)).alias("pieces"),
    )


def _assign_queues(
    metadata_df: DataFrame,
    total_tokens: int,
    weights: Mapping[str | None, float] | None,
) -> tuple[Column, list[int], list[float]]:
    """Return the queue index column and each queue's token count and weight.

    Queue 0 is shared by all sources without a dedicated queue.
    """
    source_totals_df = metadata_df.groupBy("source").agg(
        F.sum("doc_tokens").alias("tokens")
    )

    def get_source_position(names: Sequence[str | None]) -> Column:
        # Wrap each value in an array to make the comparison null-safe.
        wrapped_names = F.array(*(F.array(F.lit(name)) for name in names)).cast(
            "array<array<string>>"
        )
        return F.array_position(wrapped_names, F.array("source"))

    if weights is None:
        source_sizes = dict(
            source_totals_df.orderBy(F.desc("tokens"), "source").take(MAX_QUEUES)
        )
    else:
        observed_sizes = dict(
            source_totals_df.filter(get_source_position(list(weights)) > 0).collect()
        )
        source_sizes = {name: observed_sizes.get(name, 0) for name in weights}
    queue_sizes = [total_tokens - sum(source_sizes.values()), *source_sizes.values()]
    if weights is None:
        return get_source_position(list(source_sizes)), queue_sizes, queue_sizes
    requested_weights = [min(weights.values()), *weights.values()]
    queue_weights = [
        weight * (size > 0)
        for weight, size in zip(requested_weights, queue_sizes, strict=True)
    ]
    return get_source_position(list(source_sizes)), queue_sizes, queue_weights


def _split_into_pieces(
    robin: DeficitRoundRobin, window: int, dtype: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for slice_start, slice_end in iter_slice_bounds(batch["ids"]):
            docs = batch[slice_start:slice_end]
            doc_lengths = docs["doc_tokens"].to_numpy()
            doc_idx, start, stream_pos = _find_contiguous_runs(
                robin, docs["queue"].to_numpy(), docs["before"].to_numpy(), doc_lengths
            )
            doc_offsets = lengths_to_offsets(doc_lengths)
            run_lengths = np.diff(doc_offsets[doc_idx] + start, append=doc_offsets[-1])

            run_idx, piece_idx = spread(
                (stream_pos + run_lengths - 1) // window - stream_pos // window + 1
            )
            sequence_id = stream_pos[run_idx] // window + piece_idx
            window_offset = np.where(piece_idx == 0, stream_pos[run_idx] % window, 0)
            doc_idx, start = (
                doc_idx[run_idx],
                start[run_idx]
                + sequence_id * window
                + window_offset
                - stream_pos[run_idx],
            )
            piece_offsets = np.append(doc_offsets[doc_idx] + start, doc_offsets[-1])
            token_ids = get_bytes_and_offsets(docs["ids"])[0].view(dtype).astype("<u4")
            yield pa.record_batch(
                {name: docs[name].take(doc_idx) for name in _DOCUMENT_COLUMNS}
                | {
                    "start": start,
                    "length": np.diff(piece_offsets),
                    "sequence_id": sequence_id,
                }
                | {
                    "offset": window_offset,
                    "ids": to_binary_array(token_ids, piece_offsets).cast(pa.binary()),
                }
            )


def _find_contiguous_runs(
    robin: DeficitRoundRobin,
    queue: np.ndarray,
    queue_offsets: np.ndarray,
    doc_lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the runs of each document's tokens that are contiguous in the output stream.

    Returns each run's document index, start within the document and position in the stream.
    """
    first_block = queue_offsets // robin.grain
    doc_idx, block_idx = spread(
        (queue_offsets + doc_lengths - 1) // robin.grain - first_block + 1
    )
    token_offset = np.maximum(
        (first_block[doc_idx] + block_idx) * robin.grain, queue_offsets[doc_idx]
    )
    cycle = robin.cycle_of(queue[doc_idx], token_offset)
    is_visit_start = (block_idx == 0) | (np.diff(cycle, prepend=0) != 0)
    doc_idx = doc_idx[is_visit_start]
    block_idx = block_idx[is_visit_start]
    token_offset = token_offset[is_visit_start]
    other_queue_tokens = robin.taken_by_others(queue[doc_idx], cycle[is_visit_start])
    is_run_start = (block_idx == 0) | (np.diff(other_queue_tokens, prepend=0) != 0)
    return (
        doc_idx[is_run_start],
        (token_offset - queue_offsets[doc_idx])[is_run_start],
        (token_offset + other_queue_tokens)[is_run_start],
    )
