"""Test mixture packing against a sequential deficit round-robin, and token round trips."""

from collections import Counter

import numpy as np
import pytest

from foldwise.llm import packing
from foldwise.llm.packing import (
    CREDITS_PER_TOKEN,
    DeficitRoundRobin,
    assemble_windows,
    pack_mixture,
)
from foldwise.runtime import create_small_dataframe
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import to_sorted_pandas

SOURCES = ("hot", "hot", "hot", "books", None, "code")


def reference_token_stream(scheduler):
    """Run deficit round-robin sequentially and return the queue index of each output token."""
    remaining = list(scheduler.tokens)
    deficits = list(scheduler.first_deficit)
    stream = []
    while any(remaining):
        for queue in range(len(remaining)):
            deficits[queue] += scheduler.quantum[queue]
            while (
                remaining[queue]
                and deficits[queue] >= scheduler.grain * CREDITS_PER_TOKEN
            ):
                n_tokens = min(scheduler.grain, remaining[queue])
                stream += [queue] * n_tokens
                remaining[queue] -= n_tokens
                deficits[queue] -= scheduler.grain * CREDITS_PER_TOKEN
    return stream


def collect_sorted_pieces(pieces_df):
    return to_sorted_pandas(
        pieces_df.fillna({"source": "null", "doc_id": -1}), "sequence_id", "offset"
    )


def assert_no_gaps(pieces, window_size):
    positions = pieces.sequence_id * window_size + pieces.offset
    assert list(positions) == list(pieces.length.cumsum() - pieces.length)
    assert (
        pieces.offset + pieces.length
    ).max() <= window_size and pieces.length.min() > 0


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark, [make_random_text(i, 5 + i * 7 % 90) for i in range(120)], SOURCES
    )


@pytest.mark.parametrize("grain", [1, 24])
def test_distributed_packing_matches_sequential_round_robin(docs, vocabulary, grain):
    weights = {"books": 5, "absent": 9, None: 0.3, "hot": 2}
    pieces = collect_sorted_pieces(
        pack_mixture(docs.repartition(7), vocabulary, weights, 128, grain)
    )
    sources = ["code", "books", "absent", "null", "hot"]
    token_counts = [pieces.length[pieces.source == source].sum() for source in sources]
    expected = reference_token_stream(
        DeficitRoundRobin.of(token_counts, [0.3, 5, 0, 0.3, 2], 128, grain)
    )
    assert list(pieces.source.repeat(pieces.length)) == [
        sources[queue] for queue in expected
    ]
    assert_no_gaps(pieces, 128)


def test_windows_match_target_proportions_regardless_of_partitioning(docs, vocabulary):
    pieces = collect_sorted_pieces(pack_mixture(docs, vocabulary, window=256, grain=1))
    windows = pieces.pivot_table("length", "sequence_id", "source", "sum", fill_value=0)
    targets = 256 * windows.sum() / pieces.length.sum()
    assert (windows[:-1] - targets).abs().max().max() <= len(targets)
    assert (windows[:-1] - targets).cumsum().abs().max().max() <= len(targets)
    assert pieces.equals(
        collect_sorted_pieces(
            pack_mixture(docs.coalesce(1), vocabulary, window=256, grain=1)
        )
    )


def test_edge_case_rows_round_trip_through_windows(
    spark, vocabulary, plain_ids, monkeypatch
):
    monkeypatch.setattr(packing, "MAX_QUEUES", 2)
    rows = [(i, text, None, SOURCES[i % 6]) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [rows[6], rows[6], (None, "no id", None, None)]
    docs = with_conflicting_columns(
        create_small_dataframe(spark, rows, DOCUMENT_SCHEMA), "ids", "key", "queue"
    )
    pieces_df = pack_mixture(docs, vocabulary)
    assert_no_gaps(collect_sorted_pieces(pieces_df), 2048)

    tokens_by_doc = {}
    for window in assemble_windows(pieces_df).orderBy("sequence_id").collect():
        ids = np.frombuffer(window.ids, "<u4").tolist()
        assert len(ids) == window.n_tokens
        for piece in window.pieces:
            doc_tokens = tokens_by_doc.setdefault((piece.doc_id, piece["copy"]), [])
            assert piece.start == len(doc_tokens)
            doc_tokens += ids[piece.offset : piece.offset + piece.length]
    actual = Counter((doc_id, tuple(ids)) for (doc_id, _), ids in tokens_by_doc.items())
    assert actual == Counter((row[0], tuple(plain_ids(row[1]))) for row in rows)


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert pack_mixture(documents(spark, []), vocabulary).count() == 0


def test_deficits_stay_exact_at_tens_of_trillions_of_tokens():
    scheduler = DeficitRoundRobin.of([4 * 10**13, 10**13], [1e-6, 1], 2048, 16)
    last_cycles = scheduler.cycle_of(np.arange(2), scheduler.tokens - 1)
    assert scheduler.taken_by_others(np.arange(2), last_cycles)[0] == 10**13


@pytest.mark.parametrize(
    "options", [{"weights": {"a": 0}}, {"weights": {}}, {"grain": 4096}]
)
def test_rejects_invalid_options(docs, vocabulary, options):
    with pytest.raises(ValueError):
        pack_mixture(docs, vocabulary, **options)
