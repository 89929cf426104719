"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations
from math import comb

import pytest

from foldwise.llm import near_duplicates
from foldwise.llm.components import connected_components
from foldwise.llm.expressions import WORD_PATTERN
from foldwise.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from foldwise.llm.shingles import SimilarityConfig
from foldwise.runtime import create_small_dataframe
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_random_text,
    with_conflicting_columns,
)


def reference_connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = (
            [low if label == high else label for label in labels]
            if low < high
            else labels
        )
    return labels


def brute_force_clusters(texts, threshold_percent):
    tokenized = [
        re.findall(WORD_PATTERN, (text or "").encode().lower().decode())
        for text in texts
    ]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized
    ]
    edges = (
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(
            enumerate(shingle_sets), 2
        )
        if (overlap := len(left & right))
        and 100 * overlap >= threshold_percent * (len(left) + len(right) - overlap)
    )
    labels = reference_connected_components(len(texts), edges)
    return [
        (i, len(shingle_sets[i]), label, i == label) for i, label in enumerate(labels)
    ]


def make_near_duplicates(seed, n_docs, n_words):
    """Generate edited copies that match the original directly, only transitively, or not at all."""
    rng = random.Random(seed)
    texts = [make_random_text(seed, n_words)]
    while len(texts) < n_docs:
        parent = rng.choice([texts[0], rng.choice(texts)])
        texts.append(
            replace_random_words(parent, rng.random(), rng.choice([0, 1, 1, 2, 3, 4]))
        )
    return texts


@pytest.mark.parametrize(("percent", "block_size"), [(85, 1024), (85, 8), (80, 16)])
def test_clusters_match_brute_force(spark, percent, block_size):
    common_prefix = make_random_text(50, 60)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:-1], "ONE Two three\nfour", "É", "é"]
    texts += (
        make_near_duplicates(1, 150, 150)
        + make_near_duplicates(2, 12, 900)
        + make_near_duplicates(3, 20, 60)
    )
    texts += [f"{common_prefix} {make_random_text(i, i % 25)}" for i in range(100, 160)]
    texts += [make_random_text(9, n_words) for n_words in (104, 89, 75, 24, 21, 20)]
    random.Random(0).shuffle(texts)
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), SimilarityConfig(percent / 100), block_size
    )
    assert sorted(clusters_df.collect()) == brute_force_clusters(texts, percent)


def test_near_copies_and_templated_docs_skip_cross_block_comparison(spark, monkeypatch):
    copies = [
        make_random_text(0, 300),
        *(replace_random_words(make_random_text(0, 300), i, 1) for i in range(200)),
    ]
    templated = [
        f"{make_random_text(1, 300)} {make_random_text(i, 40)}" for i in range(2, 200)
    ]
    original_tiles = near_duplicates._SimilaritySearch._tiles
    tiled_row_counts = []
    monkeypatch.setattr(
        near_duplicates._SimilaritySearch,
        "_tiles",
        lambda search, df: tiled_row_counts.append(df.count())
        or original_tiles(search, df),
    )
    clusters_df = cluster_near_duplicates(
        documents(spark, copies + templated), SimilarityConfig(0.85), 16
    )
    assert clusters_df.filter("kept").count() == 1 + len(
        templated
    ) and tiled_row_counts == [0]


def test_deduplication_keeps_one_row_per_cluster_and_all_columns(spark):
    text = make_random_text(0, 200)
    rows = [
        (4, text),
        (4, text),
        (9, replace_random_words(text, 0, 1)),
        (-3, None),
        (-2, None),
    ]
    rows += [
        (None, text),
        (None, "alone"),
        (7, "first text"),
        (7, "a second, longer text"),
    ]
    docs = create_small_dataframe(
        spark, [(*row, None, None) for row in rows], DOCUMENT_SCHEMA
    )
    docs = with_conflicting_columns(docs, "kept", "row", "digest", "rank")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [rows[i] for i in (0, 3, 4, 5, 6, 8)]
    assert sorted(
        map(tuple, deduplicated_df.select("doc_id", "text").collect()), key=str
    ) == sorted(expected, key=str)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 0.99])
def test_false_negative_rate_at_threshold_is_below_miss_probability(threshold):
    config = SimilarityConfig(threshold)
    sketch_size = config.sketch_size
    min_estimate = config.least_estimate
    false_negative_rate = sum(
        comb(sketch_size, overlap)
        * threshold**overlap
        * (1 - threshold) ** (sketch_size - overlap)
        for overlap in range(sketch_size)
        if overlap < min_estimate * sketch_size
    )
    assert 1e-13 < false_negative_rate < config.miss_probability


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((299, i) for i in range(100, 200)), (5, 5)]
    edges += [(rng.randrange(200, 299), rng.randrange(200, 299)) for _ in range(70)]
    components_df = connected_components(
        create_small_dataframe(spark, edges * 2, "a long, b long")
    )
    expected = [
        pair
        for pair in enumerate(reference_connected_components(300, edges))
        if pair[0] != pair[1]
    ]
    assert sorted(components_df.collect()) == expected
