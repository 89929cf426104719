"""Test best-fit decreasing against a linear search, and the token matrix write/read round trip."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from foldwise.llm import jobs
from foldwise.llm.token_matrices import (
    Shard,
    best_fit_decreasing,
    read_token_matrices,
    write_token_matrices,
)
from foldwise.runtime import create_small_dataframe
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    with_conflicting_columns,
)


@given(st.lists(st.integers(1, 20), max_size=60), st.integers(20, 33))
def test_best_fit_decreasing_matches_linear_search(lengths, width):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in loads if load + length <= width), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    assert sorted(np.bincount(best_fit_decreasing(lengths, width), lengths)) == sorted(
        loads
    )


def test_round_trip_preserves_edge_case_rows(spark, vocabulary, plain_ids, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_random_text(i, i) for i in range(60)),
        " a" * 99,
        " a" * 199,
    ]
    rows = [(i, text, None, None) for i, text in enumerate(texts)]
    rows += [rows[6], (None, "no id", None, None)]
    docs_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, DOCUMENT_SCHEMA), "shard", "ids", "parts"
    )
    output_dir = tmp_path / "with space"
    write_token_matrices(
        docs_df, vocabulary, output_dir, width=100, pad_id=9, shard_bytes=100_000
    )

    segments = Counter()
    for row in read_token_matrices(spark, output_dir).collect():
        assert row.position_resets == row.cu_seqlens[:-1] and len(row.input_ids) == 100
        assert set(row.input_ids[row.cu_seqlens[-1] :]) <= {9}
        row_segments = [
            tuple(row.input_ids[start:end]) for start, end in pairwise(row.cu_seqlens)
        ]
        segments.update(zip(row.doc_ids, row.doc_starts, row_segments, strict=True))
    tokenized_docs = [(row[0], plain_ids(row[1])) for row in rows]
    assert segments == Counter(
        (doc_id, start, tuple(ids[start : start + 100]))
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 100)
    )
    assert len(list(output_dir.glob("shard-*"))) > 3 and not list(
        output_dir.glob("*/.draft*")
    )


def test_shards_are_numpy_arrays_independent_of_partitioning(
    spark, vocabulary, tmp_path
):
    docs_df = documents(spark, [make_random_text(i, i % 17) for i in range(200)])
    for name, df in (("one", docs_df.coalesce(1)), ("many", docs_df.repartition(5))):
        write_token_matrices(df, vocabulary, tmp_path / name, width=64)
    for file in (tmp_path / "one").glob("shard-*/*.npy"):
        assert (
            file.read_bytes()
            == (tmp_path / "many" / file.parent.name / file.name).read_bytes()
        )

    shard = Shard.load(str(tmp_path / "one"), 0)
    mmap_ids = np.load(tmp_path / "one" / "shard-000000" / "ids.npy", mmap_mode="r")
    assert mmap_ids.dtype == np.uint16 and (mmap_ids == shard.ids).all()
    positions = shard.position_ids(np.arange(len(mmap_ids)))
    for row_positions, (start, end) in zip(
        positions, pairwise(shard.row_bounds), strict=True
    ):
        expected = np.concatenate(
            list(map(np.arange, np.diff(shard.cu_seqlens[start:end])))
        )
        assert list(row_positions[: len(expected)]) == list(expected)
    with pytest.raises(FileExistsError):
        write_token_matrices(docs_df, vocabulary, tmp_path / "one")


def test_empty_input_writes_empty_export(spark, vocabulary, tmp_path):
    write_token_matrices(documents(spark, []), vocabulary, tmp_path)
    assert read_token_matrices(spark, tmp_path).count() == 0


def test_corpus_packs_with_low_padding(spark, small_dir):
    fill_ratio_df = jobs.token_matrices(spark, small_dir).selectExpr(
        "avg(array_max(cu_seqlens)) / 2048"
    )
    assert fill_ratio_df.first()[0] > 0.98
