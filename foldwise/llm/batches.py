"""Executor-side text utilities: size-bounded Arrow slices, word encoding and code point mapping."""

import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise.llm.expressions import columns_except, null_to_empty

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20
SLICE_BYTES = 1 << 20

TextAnnotator = Callable[[Iterator[pa.Array]], Iterator[Sequence]]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    With Spark's default of 64 MiB, each task holds several times that much in off-heap memory.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def annotate(
    df: DataFrame,
    text: Column,
    schema: str,
    annotator: TextAnnotator,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns of `schema`, computed from each row's text, without a shuffle.

    `annotator` is called once per task. It receives an iterator of text slices, with nulls replaced
    by empty strings, and yields the new columns for each slice. Only the text column is sent to
    Python. New columns replace existing columns of the same name.
    """
    limit_arrow_batch_size(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    @F.arrow_udf(output_schema)
    def annotate_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        text_slices = (
            chunk for batch in batches for chunk in iter_text_slices(batch, slice_bytes)
        )
        for columns in annotator(text_slices):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, fields, strict=True)
            ]
            yield pa.StructArray.from_arrays(arrays, fields=fields)
        # Python workers are reused, so release Arrow's unused memory for the next job.
        pa.default_memory_pool().release_unused()

    # A generator blocks predicate pushdown, so filtering on a new column does not rerun the UDF.
    new_columns = F.inline(
        F.array(annotate_udf(F.make_valid_utf8(null_to_empty(text))))
    )
    return df.select(*columns_except(df, output_schema.names), new_columns)


def iter_slice_bounds(
    values: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Return consecutive row ranges of at most `slice_bytes` bytes, excluding each one's last value."""
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())[:-1]
    starts = np.flatnonzero(np.diff(offsets // slice_bytes, prepend=-1))
    return pairwise([*starts.tolist(), len(values)])


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Iterate over slices of about `slice_bytes` bytes without splitting any individual text."""
    return (texts[start:end] for start, end in iter_slice_bounds(texts, slice_bytes))


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each item's group index and position within its group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - lengths_to_offsets(counts)[group_indices],
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the value offsets."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting `items` at `offsets`, without copying the items."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: Sequence, counts: Sequence[int]) -> pa.Array:
    """Build a list array in which row `i` contains the next `counts[i]` values."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(counts).astype(np.int32), pa.array(values)
    )


@dataclass(frozen=True)
class EncodedWords:
    """The words of a batch of texts, dictionary-encoded against a shared vocabulary."""

    ids: np.ndarray
    text_no: np.ndarray
    counts: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split the texts on ASCII whitespace and encode the words. Texts must not be null."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        text_indices = np.repeat(np.arange(len(texts)), token_lists.value_lengths())[
            is_word
        ]
        encoded = tokens.filter(is_word).dictionary_encode()
        counts = np.bincount(text_indices, minlength=len(texts))
        return cls(encoded.indices.to_numpy(), text_indices, counts, encoded.dictionary)


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


class CodePointMapper:
    """Applies a function to arrays of code points, caching the result per distinct character."""

    def __init__(self, map_char: Callable[[str], int]) -> None:
        self._rule = map_char
        self._table = np.full(sys.maxunicode + 1, -1, "<i4")

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        """Map every code point. The mapping function must return non-negative values."""
        cached = self._table.take(code_points)
        if cached.min(initial=0) >= 0:
            return cached
        cache_misses = np.flatnonzero(np.bincount(code_points[cached < 0]))
        self._table[cache_misses] = [
            self._rule(chr(code_point)) for code_point in cache_misses
        ]
        return self._table.take(code_points)
