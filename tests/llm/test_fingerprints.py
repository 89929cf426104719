"""Test bottom-k sketch estimates against exact shingle sets."""

import re

import pytest
from pyspark.sql import functions as F

from foldwise.llm.expressions import WORD_PATTERN
from foldwise.llm.fingerprints import BottomK, from_hex, to_hex
from foldwise.runtime import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import get_executed_plan

SKETCH = BottomK()


def shingles(text):
    words = re.findall(WORD_PATTERN, (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def estimate_overlap_metrics(spark, pairs):
    sketch_a, sketch_b = (SKETCH.of_text(F.col(name)) for name in "ab")
    sketches_df = (
        create_small_dataframe(spark, pairs, "a string, b string")
        .select(sketch_a, sketch_b)
        .toDF("a", "b")
    )
    return sketches_df.select(
        SKETCH.resemblance(sketches_df.a, sketches_df.b),
        SKETCH.containment(sketches_df.a, sketches_df.b),
        SKETCH.distinct_count(SKETCH.merge(sketches_df.a, sketches_df.b)),
    ).collect()


def compute_exact_overlap_metrics(left, right):
    left, right = shingles(left), shingles(right)
    intersection = len(left & right)
    union = len(left | right)
    return (
        intersection / union if union else 1,
        intersection / len(left) if left else 1,
        union,
    )


def test_small_set_metrics_are_exact(spark):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "ONE two  three four",
        make_random_text(0, 50),
        replace_random_words(make_random_text(0, 50), 0, 3),
    ]
    pairs = [(left, right) for left in texts for right in texts]
    assert estimate_overlap_metrics(spark, pairs) == [
        compute_exact_overlap_metrics(*pair) for pair in pairs
    ]


def test_large_set_estimates_are_within_tolerance(spark):
    pairs = [
        (
            make_random_text(i, 2000),
            replace_random_words(make_random_text(i, 2000), i, 20 * i),
        )
        for i in range(15)
    ]
    pairs += [
        (make_random_text(i, 1000), make_random_text(i, 1000 + 150 * i))
        for i in range(15)
    ]
    for actual, pair in zip(estimate_overlap_metrics(spark, pairs), pairs, strict=True):
        assert actual[:2] == pytest.approx(
            compute_exact_overlap_metrics(*pair)[:2], abs=0.15
        )
        assert actual[2] == pytest.approx(
            compute_exact_overlap_metrics(*pair)[2], rel=0.3
        )


def test_merge_parts_matches_full_text_fingerprint(spark):
    texts = [
        make_random_text(0, 700),
        make_random_text(1, 40),
        "one two three",
        "a b c d e",
        "",
    ]
    boundaries = [0, 1, 1, 2, 4, 5, 6, 7, 30, 300, 700]
    parts = [
        (doc_id, part, " ".join(text.split()[start:end]) or None)
        for doc_id, text in enumerate(texts)
        for part, (start, end) in enumerate(zip(boundaries, boundaries[1:]))
    ]
    merged_df = SKETCH.merge_parts(
        create_small_dataframe(spark, parts, "doc_id long, part int, text string")
    )
    expected_df = SKETCH.fingerprint(documents(spark, texts)).select(
        "doc_id", "fingerprint"
    )
    assert collect_by_id(merged_df) == collect_by_id(expected_df)


def test_merge_groups_returns_bottom_k_of_union(spark):
    docs = documents(
        spark, [make_random_text(i % 40, 200) for i in range(60)], ("hot", "hot", None)
    )
    fingerprints_df = SKETCH.fingerprint(docs)
    merged_df = SKETCH.merge_groups(fingerprints_df, ["source"])
    assert "WindowGroupLimit" in get_executed_plan(merged_df)
    rows = fingerprints_df.collect()
    for source, fingerprint in merged_df.collect():
        hashes = {
            value for row in rows if row.source == source for value in row.fingerprint
        }
        assert fingerprint == sorted(hashes)[: SKETCH.size]


def test_edge_case_fingerprints_run_in_jvm_and_round_trip_through_hex(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2), "fingerprint", "n_shingles"
    )
    fingerprints_df = SKETCH.fingerprint(docs.repartition(2))
    fingerprints_df = fingerprints_df.withColumn(
        "back", from_hex(to_hex(fingerprints_df.fingerprint))
    )
    assert "Python" not in get_executed_plan(fingerprints_df)
    actual = collect_by_id(fingerprints_df)
    for i, text in enumerate(EDGE_CASE_TEXTS):
        assert (
            actual[i].fingerprint
            == actual[i].back
            == actual[i + len(EDGE_CASE_TEXTS)].fingerprint
        )
        assert actual[i].n_shingles == pytest.approx(len(shingles(text)), rel=0.3)
    assert SKETCH.fingerprint(documents(spark, [])).count() == 0
