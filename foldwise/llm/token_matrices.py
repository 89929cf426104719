"""Training-ready token ID matrices, packed with best-fit decreasing (Ding et al., 2024).

Only documents longer than a row are split, at multiples of the row width, and nothing is truncated.
Segments are hash-partitioned into shards of bounded size, each packed and written by one task:

    shard-000000/ids.npy         rows x width token IDs, padded
    shard-000000/cu_seqlens.npy  each row's cumulative segment lengths from 0, concatenated
    shard-000000/row_bounds.npy  each row's start offset in cu_seqlens.npy, plus the end offset
    shard-000000/resets.npy      rows x width bitmask, set where the position ID resets to 0
    index/                       Parquet: each row's shard and the source of its segments

The index is written last, so a complete index marks a complete export.
"""

import io
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.columns import seeded_hash
from foldwise.llm.batches import (
    annotate,
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    get_bytes_and_offsets,
    spread,
)
from foldwise.llm.expressions import column, null_to_empty
from foldwise.llm.files import read_file, write_file_atomically
from foldwise.llm.shuffles import repartition_if_needed
from foldwise.llm.tokens import TOKENIZE_SLICE_BYTES, Encoder, Vocabulary
from foldwise.runtime import SEED
from foldwise.sources.workspace import Workspace

_INDEX_DIR = "index"
_READ_BATCH_ROWS = 512


class CapacityTree:
    """Index of open rows by remaining capacity, with best-fit lookup in logarithmic time.

    Implemented as a segment tree over capacity values. Each node stores the largest remaining
    capacity of any row in its range.
    """

    def __init__(self, width: int) -> None:
        self._leaves = 1 << width.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._rows = defaultdict(list)

    def add(self, row: int, capacity: int) -> None:
        """Add a row with the given remaining capacity."""
        self._rows[capacity].append(row)
        self._update(capacity)

    def pop_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the best-fit `(row, capacity)` for `length`, or None if no row fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        capacity = node - self._leaves
        row = self._rows[capacity].pop()
        self._update(capacity)
        return row, capacity

    def _update(self, capacity: int) -> None:
        node = self._leaves + capacity
        max_capacity = capacity if self._rows[capacity] else 0
        while node and self._largest[node] != max_capacity:
            self._largest[node] = max_capacity
            node, max_capacity = node // 2, max(max_capacity, self._largest[node ^ 1])


def best_fit_decreasing(lengths: Sequence[int], width: int) -> np.ndarray:
    """Return each segment's row index, assigning the longest first to the fullest row that fits."""
    row_assignments = np.empty(len(lengths), np.int64)
    tree, num_rows = CapacityTree(width), 0
    for segment_idx in sorted(
        range(len(lengths)), key=lengths.__getitem__, reverse=True
    ):
        row, capacity = tree.pop_tightest(lengths[segment_idx]) or (num_rows, width)
        row_assignments[segment_idx], num_rows = row, max(num_rows, row + 1)
        tree.add(row, capacity - lengths[segment_idx])
    return row_assignments


@dataclass(frozen=True)
class Shard:
    """The arrays of one shard, each stored as a plain `.npy` file that can be memory-mapped."""

    ids: np.ndarray
    cu_seqlens: np.ndarray
    row_bounds: np.ndarray
    resets: np.ndarray

    @classmethod
    def of(
        cls,
        token_ids: np.ndarray,
        lengths: np.ndarray,
        segments_per_row: np.ndarray,
        width: int,
        pad_id: int,
    ) -> Self:
        """Build a shard from concatenated segments, grouped into rows by `segments_per_row`."""
        row_idx, _ = spread(segments_per_row)
        segment_offsets = lengths_to_offsets(lengths)
        row_starts = segment_offsets[lengths_to_offsets(segments_per_row)]
        segment_ends = segment_offsets[1:] - row_starts[row_idx]
        matrix = np.full((len(segments_per_row), width), pad_id, token_ids.dtype)
        matrix[np.arange(width) < np.diff(row_starts)[:, None]] = token_ids
        resets = np.zeros(matrix.shape, bool)
        resets[row_idx, segment_ends - lengths] = True
        cu_seqlens = np.insert(
            segment_ends, lengths_to_offsets(segments_per_row)[:-1], 0
        ).astype("<i4")
        return cls(
            matrix,
            cu_seqlens,
            lengths_to_offsets(segments_per_row + 1),
            np.packbits(resets, axis=1),
        )

    @classmethod
    def load(cls, export_dir: str, shard_id: int) -> Self:
        """Read one shard of an export; `export_dir` is a URI or an absolute path."""
        contents = (
            read_file(_shard_file_path(export_dir, shard_id, field.name))
            for field in fields(cls)
        )
        return cls(*(np.load(io.BytesIO(content)) for content in contents))

    def save(self, export_dir: str, shard_id: int) -> None:
        """Write the shard's files. This operation is idempotent."""
        for name, array in vars(self).items():
            buffer = io.BytesIO()
            np.save(buffer, array)
            write_file_atomically(
                _shard_file_path(export_dir, shard_id, name), buffer.getvalue()
            )

    def is_reset(self, row_indices: np.ndarray) -> np.ndarray:
        """Return a boolean mask of segment start positions for the given rows."""
        return np.unpackbits(
            self.resets[row_indices], axis=1, count=self.ids.shape[1]
        ).view(bool)

    def position_ids(self, row_indices: np.ndarray) -> np.ndarray:
        """Return per-segment position IDs for the given rows; padding extends the last segment."""
        positions = np.arange(self.ids.shape[1])
        return positions - np.maximum.accumulate(
            self.is_reset(row_indices) * positions, axis=1
        )


def write_token_matrices(
    docs: DataFrame,
    vocabulary: Vocabulary,
    export_dir: str,
    width: int = 2048,
    pad_id: int = 0,
    shard_bytes: int = 16 << 20,
    seed: int = SEED,
    doc_id: str = "doc_id",
    text: str = "text",
) -> None:
    """Tokenize, pack and write all documents, with one shard per `shard_bytes` of text.

    `export_dir` must be accessible to all executors and must not contain a previous export. Tokens
    are shuffled once, and the output depends only on the input rows and the seed.

    Null or empty text yields only the EOS token, and null document IDs are passed through.
    Duplicate rows are packed separately. Ties between equal-length segments are broken by a seeded
    hash. Other columns are ignored, and empty input produces an empty index.
    """
    workspace = Workspace(docs.sparkSession, export_dir)
    if workspace.is_complete(_INDEX_DIR):
        raise FileExistsError(f"{export_dir} already holds an export")
    root_uri = workspace.uri("")
    dtype = np.dtype(vocabulary.dtype)

    def tokenize_and_split(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        for token_ids, doc_offsets in map(Encoder(vocabulary), batches):
            segment_counts = -(-np.diff(doc_offsets) // width)
            doc_idx, segment_idx = spread(segment_counts)
            segment_offsets = np.append(
                doc_offsets[doc_idx] + segment_idx * width, len(token_ids)
            )
            yield (
                to_list_array(
                    to_binary_array(token_ids, segment_offsets), segment_counts
                ),
            )

    def pack_and_write_shard(segments: pa.Table) -> pa.Table:
        shard_id = segments["shard"][0].as_py()
        segments = segments.sort_by("draw")
        lengths = pc.binary_length(segments["ids"]).to_numpy() // dtype.itemsize
        row_assignments = best_fit_decreasing(lengths.tolist(), width)
        # Permute the rows: packing orders them by decreasing segment length, which biases training.
        row_assignments = np.random.default_rng([seed, shard_id]).permutation(
            row_assignments.max() + 1
        )[row_assignments]
        sort_order = np.argsort(row_assignments, kind="stable")
        segments_per_row = np.bincount(row_assignments)
        segment_tokens, doc_ids, doc_starts = (
            segments[name].take(sort_order).combine_chunks()
            for name in ("ids", "doc_id", "start")
        )
        token_ids = get_bytes_and_offsets(segment_tokens)[0].view(dtype)
        Shard.of(token_ids, lengths[sort_order], segments_per_row, width, pad_id).save(
            root_uri, shard_id
        )
        return pa.table(
            {
                "shard": np.full(len(segments_per_row), shard_id),
                "row": np.arange(len(segments_per_row)),
            }
            | {
                "doc_ids": to_list_array(doc_ids, segments_per_row),
                "doc_starts": to_list_array(doc_starts, segments_per_row),
            }
        )

    input_df = docs.select(
        column(doc_id).alias("doc_id"), null_to_empty(column(text)).alias("text")
    )
    total_bytes = input_df.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    id_type = input_df.schema["doc_id"].dataType.simpleString()
    index_schema = (
        f"shard long, row long, doc_ids array<{id_type}>, doc_starts array<long>"
    )
    segments_df = (
        annotate(
            input_df,
            input_df.text,
            "parts array<binary>",
            tokenize_and_split,
            TOKENIZE_SLICE_BYTES,
        )
        .select("doc_id", F.posexplode("parts").alias("part", "ids"))
        .selectExpr("doc_id", f"part * {width}L AS start", "ids")
        .withColumn(
            "draw", F.expr(seeded_hash(seed, "segment", "doc_id", "start", "ids"))
        )
        .withColumn(
            "shard", F.pmod("draw", F.lit(math.ceil(total_bytes / shard_bytes)))
        )
    )
    index_df = (
        repartition_if_needed(segments_df, "shard", total_bytes)
        .groupBy("shard")
        .applyInArrow(pack_and_write_shard, index_schema)
    )
    workspace.replace(_INDEX_DIR, index_df)


def read_token_matrices(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read all rows of an export into a DataFrame without a shuffle.

    Returns `shard`, `row`, `doc_ids` and `doc_starts` (each segment's document and its token offset
    within that document), the padded `input_ids`, `cu_seqlens` and `position_resets`.
    """
    workspace = Workspace(spark, export_dir)
    root_uri = workspace.uri("")
    index_df = workspace.read(_INDEX_DIR)

    def load_shard_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_ids = batch["shard"].to_numpy()
            for run_start, run_end in pairwise(
                np.flatnonzero(np.diff(shard_ids, prepend=-1, append=-1))
            ):
                shard = Shard.load(root_uri, shard_ids[run_start])
                for start in range(run_start, run_end, _READ_BATCH_ROWS):
                    yield _attach_shard_arrays(
                        batch[start : min(start + _READ_BATCH_ROWS, run_end)], shard
                    )

    arrays_schema = (
        "input_ids array<int>, cu_seqlens array<int>, position_resets array<int>"
    )
    return index_df.mapInArrow(
        load_shard_rows, f"{index_df.schema.toDDL()}, {arrays_schema}"
    )


def _shard_file_path(export_dir: str, shard_id: int, name: str) -> str:
    return f"{export_dir}/shard-{shard_id:06d}/{name}.npy"


def _attach_shard_arrays(index_batch: pa.RecordBatch, shard: Shard) -> pa.RecordBatch:
    row_indices = index_batch["row"].to_numpy()
    cu_seqlens_counts = np.diff(shard.row_bounds)[row_indices]
    batch_row_idx, element_idx = spread(cu_seqlens_counts)
    is_reset = shard.is_reset(row_indices)
    arrays = {
        "input_ids": (
            shard.ids[row_indices].ravel(),
            np.full(len(row_indices), shard.ids.shape[1]),
        ),
        "cu_seqlens": (
            shard.cu_seqlens[
                shard.row_bounds[row_indices][batch_row_idx] + element_idx
            ],
            cu_seqlens_counts,
        ),
        "position_resets": (np.nonzero(is_reset)[1], is_reset.sum(axis=1)),
    }
    for name, (values, lengths) in arrays.items():
        index_batch = index_batch.append_column(
            name, to_list_array(values.astype(np.int32), lengths)
        )
    return index_batch
