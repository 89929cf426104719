"""Test that partition counts scale with corpus size without adding shuffles or changing results."""

import re

import pytest

from foldwise.llm.mixing import mix_sources
from foldwise.llm.packing import pack_mixture
from foldwise.llm.shuffles import (
    BYTES_PER_TASK_CONFIG_KEY,
    MAX_PARTITIONS,
    repartition_if_needed,
)
from foldwise.llm.token_matrices import read_token_matrices, write_token_matrices
from tests.llm.corpus import documents, make_random_text
from tests.support import get_executed_plan, settings

SMALL_TASKS = {BYTES_PER_TASK_CONFIG_KEY: 2000}
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark,
        [make_random_text(i, 20 + i % 60) for i in range(200)],
        ("hot", "hot", None),
    )


def get_shuffle_partition_counts(df):
    matches = re.findall(
        r"Exchange hashpartitioning\(.*?, (\d+)\)", get_executed_plan(df)
    )
    return sorted(map(int, matches))


@pytest.mark.parametrize(
    ("size", "widths"),
    [(0, []), (1 << 30, []), (30 << 30, [240]), (100 << 40, [MAX_PARTITIONS])],
)
def test_partition_count_scales_with_data_size(spark, size, widths):
    assert (
        get_shuffle_partition_counts(repartition_if_needed(spark.range(3), "id", size))
        == widths
    )


def test_mixing_scales_partitions_for_text_and_placement_shuffles(spark, docs):
    with settings(spark, NO_BROADCAST):
        mix = mix_sources(docs, [3, 1], budget=1.5, block_words=50, blocks_per_shard=20)
        baseline_df = mix.documents(docs)
        with settings(spark, SMALL_TASKS):
            scaled_df = mix.documents(docs)
        before = get_shuffle_partition_counts(baseline_df)
        after = get_shuffle_partition_counts(scaled_df)
        assert after[:-3] == before[:-3] and min(after[-3:]) > max(before)
        assert set(scaled_df.collect()) == set(baseline_df.collect())


def test_packing_scales_partitions_for_token_and_queue_shuffles(
    spark, docs, vocabulary
):
    baseline_df = pack_mixture(docs, vocabulary, window=128)
    with settings(spark, SMALL_TASKS):
        scaled_df = pack_mixture(docs, vocabulary, window=128)
    before = get_shuffle_partition_counts(baseline_df)
    after = get_shuffle_partition_counts(scaled_df)
    assert after[:-2] == before[:-2] and min(after[-2:]) > max(before)
    assert set(scaled_df.collect()) == set(baseline_df.collect())


def test_token_matrix_export_scales_write_tasks(spark, docs, vocabulary, tmp_path):
    def write_and_read(name):
        write_token_matrices(
            docs, vocabulary, tmp_path / name, width=128, shard_bytes=2000
        )
        return sorted(read_token_matrices(spark, tmp_path / name).collect())

    with settings(spark, SMALL_TASKS):
        scaled_rows = write_and_read("wide")
    assert scaled_rows == write_and_read("narrow")
    assert len(list(tmp_path.glob("wide/index/*.parquet"))) > 8
