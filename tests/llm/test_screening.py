"""Test that Bloom filter screening produces no false negatives."""

import pytest

from foldwise.llm.screening import split_by_bloom_filter


@pytest.mark.parametrize(
    ("word_bits", "most_possible"), [(20, 1000), (7, 1600), (1, 10_000)]
)
def test_no_false_negatives_as_filter_saturates(spark, word_bits, most_possible):
    df = spark.range(-5000, 5001).selectExpr(
        "nullif(id, 5000) AS `odd.id`", "'own' AS word"
    )
    keys_df = spark.range(-5000, 5001, 10).selectExpr("nullif(id, 5000) AS `odd.id`")
    splits = split_by_bloom_filter(df, keys_df.union(keys_df), "odd.id", word_bits)
    assert all(split_df.columns == df.columns for split_df in splits)
    candidate_ids, unmatched_ids = (
        [row[0] for row in split_df.collect()] for split_df in splits
    )
    assert (
        set(range(-5000, 5000, 10)) <= set(candidate_ids)
        and len(candidate_ids) <= most_possible
    )
    assert (
        None in unmatched_ids
        and len(candidate_ids + unmatched_ids)
        == len({*candidate_ids, *unmatched_ids})
        == 10_001
    )


def test_empty_filter_matches_no_rows(spark):
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(10), spark.range(0), "id"
    )
    assert (candidates_df.count(), unmatched_df.count()) == (0, 10)
