"""Test per-source targets, hypergeometric shard allocation and the resulting source mix."""

from math import comb

import numpy as np
import pytest

from foldwise.llm import jobs
from foldwise.llm.mixing import (
    hypergeometric,
    mix_sources,
    compute_source_targets,
    allocate_quotas_to_shards,
)
from foldwise.runtime import create_small_dataframe
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, to_sorted_pandas

SMALL_SHARDS = {"block_words": 50, "blocks_per_shard": 40}


@pytest.fixture(scope="module")
def docs(spark):
    texts = [make_random_text(i, 1 + i * 7 % 40) for i in range(600)]
    return documents(spark, texts, ("hot", "hot", "hot", "books", None, "code"))


def test_redistributes_excess_from_capped_sources(spark):
    sizes = [("a", 10), ("b", 1000), ("c", 250), (None, 740), ("d", 500)]
    sources_df = create_small_dataframe(spark, sizes, "source string, source_size long")
    weights = {"a": 3, "b": 1, "c": 1, None: 2}
    targets_df = compute_source_targets(sources_df, weights, 1.0, 2).select(
        "source", "target"
    )
    assert dict(targets_df.collect()) == {
        "a": 20,
        "b": 660,
        "c": 500,
        None: 1320,
        "d": 0,
    }
    targets_df = compute_source_targets(sources_df, [1, 5], 9.0, 2).select(
        "source", "target"
    )
    assert dict(targets_df.collect()) == {source: 2 * size for source, size in sizes}


@pytest.mark.parametrize(
    ("population", "marked", "draws"), [(20, 7, 12), (9, 8, 5), (400, 90, 200)]
)
def test_samples_follow_hypergeometric_distribution(spark, population, marked, draws):
    sample_expr = hypergeometric(f"{population}L", f"{marked}L", f"{draws}L", 1, "id")
    samples = to_sorted_pandas(spark.range(8000).selectExpr(f"{sample_expr} AS k")).k
    outcome_counts = [
        comb(marked, k) * comb(population - marked, draws - k) for k in range(draws + 1)
    ]
    expected_cdf = np.cumsum(
        [count / comb(population, draws) for count in outcome_counts]
    )
    assert (
        abs(
            np.bincount(samples, minlength=draws + 1).cumsum() / 8000 - expected_cdf
        ).max()
        < 0.02
    )


def test_allocates_each_block_once_to_balanced_shards(spark):
    quotas, n_shards = [3000, 0, 1, 1200, 802], 100
    quotas_df = create_small_dataframe(
        spark, enumerate(quotas), "source_no int, blocks long"
    )
    allocations = to_sorted_pandas(
        allocate_quotas_to_shards(quotas_df, sum(quotas), n_shards),
        "source_no",
        "first_block",
    )
    for source_no, group in allocations.groupby("source_no"):
        assert list(group.first_block) == list(group.blocks.cumsum() - group.blocks)
        assert group.blocks.sum() == quotas[source_no]
    sizes = allocations.groupby("shard").blocks.sum()
    assert list(sizes.index) == list(range(n_shards)) and set(sizes) == {50, 51}
    assert allocations.blocks[allocations.source_no == 0].var() == pytest.approx(
        50 * 0.6 * 0.4, rel=0.4
    )


def test_mix_meets_targets_with_shuffled_shards_regardless_of_partitioning(docs):
    mix = mix_sources(docs, [3, 1, 2], budget=1.5, **SMALL_SHARDS)
    sizes = to_sorted_pandas(mix.sizes).groupby("source", dropna=False)
    placements = to_sorted_pandas(mix.placements, "shard", "position")
    sampled_sizes = placements.groupby("source", dropna=False)["size"].sum()
    assert ((sampled_sizes - sizes.target.max()).abs() <= sizes["size"].max() / 2).all()
    assert not placements.duplicated(["doc_id", "epoch"]).any() and set(
        placements.epoch
    ) == {0, 1}
    assert set(placements.doc_id[placements.epoch == 1]) <= set(
        placements.doc_id[placements.epoch == 0]
    )
    assert placements.shard.nunique() == 10
    for _, shard in placements.groupby("shard"):
        assert (
            list(shard.position) == list(range(len(shard)))
            and shard.source.nunique() == 3
        )
        assert abs(shard.position.corr(shard.doc_id)) < 0.4
    repartitioned_mix = mix_sources(
        docs.repartition(5), [3, 1, 2], budget=1.5, **SMALL_SHARDS
    )
    assert placements.equals(
        to_sorted_pandas(repartitioned_mix.placements, "shard", "position")
    )


def test_mix_handles_edge_case_rows_and_preserves_columns(spark):
    rows = [
        (i, text, None, ("a", None)[i % 2]) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        rows[5],
        (5, "short", None, "b"),
        (None, "no id", None, "a"),
        (50, "", None, "empty"),
    ]
    docs = with_conflicting_columns(
        create_small_dataframe(spark, rows, DOCUMENT_SCHEMA), "size", "shard", "row"
    )
    mixed_df = mix_sources(docs, [1], budget=2).documents(docs)
    assert mixed_df.columns[4:] == [
        "odd.name",
        "size",
        "row",
        "epoch",
        "shard",
        "position",
    ]
    assert sorted(mixed_df.select("doc_id", "text").collect()) == sorted(
        2 * list(enumerate(EDGE_CASE_TEXTS))[3:]
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_corpus_without_words_returns_empty_mix(spark, texts):
    mix = mix_sources(documents(spark, texts), [1])
    assert mix.placements.count() == 0
    assert [row.target for row in mix.sizes.collect()] == [0] * len(texts)


def test_job_plan_has_no_python_udfs_or_cartesian_products(spark, small_dir):
    plan = get_executed_plan(jobs.source_mix(spark, small_dir))
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "Cartesian")
    )


def test_block_allocations_are_never_broadcast(docs):
    plan = get_executed_plan(mix_sources(docs, [3, 1, 2]).placements)
    joins = [line for line in plan.splitlines() if "Join" in line and "block#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
