"""Mix sources by target weight into shuffled, equal-sized shards, entirely in Spark SQL.

Each source is a stream of documents that is reshuffled every epoch, truncated at the source's
target and split into blocks with a fixed word count. A binary tree over the shards then allocates
the blocks: each node fills its left child to exactly its capacity by sampling from the node's
sources without replacement. Each shard therefore has the composition that a global shuffle of all
blocks would give it (Sanders et al., 2018), every quota is met exactly, and no sort is larger than
one shard.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.columns import seeded_hash
from foldwise.llm.expressions import (
    column,
    columns_except,
    null_to_empty,
    seeded_uniform,
    words,
)
from foldwise.llm.offsets import with_running_offsets
from foldwise.llm.shuffles import repartition_if_needed
from foldwise.runtime import SEED, materialize, get_task_count

# Limits the size of the broadcast targets table and of the source list in each tree node.
MAX_SOURCES = 1 << 16

_LEVELS_PER_STAGE = 5

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class SourceMix:
    """The result of `mix_sources`.

    `sizes` has `doc_id`, `size`, `source`, `source_size` and `target` for every document.
    `placements` has `doc_id`, `source`, `size`, `epoch`, `shard` and `position` for every sampled
    copy. `text_bytes` estimates the size of the corpus or the mix, whichever is larger.
    """

    sizes: DataFrame
    placements: DataFrame
    text_bytes: int

    def documents(
        self,
        docs: DataFrame,
        doc_id: str = "doc_id",
        text: str = "text",
        source: str = "source",
    ) -> DataFrame:
        """Return the sampled rows of `docs`, partitioned by shard and sorted by shard and position.

        Adds `epoch`, `shard` and `position`, replacing any existing columns with those names.
        """
        placement_cols = ("epoch", "shard", "position")
        dedup_window = Window.partitionBy("doc_id").orderBy(
            F.desc("length"), F.desc("source")
        )
        keyed_docs = docs.select(
            *_dedup_columns(doc_id, text, source),
            F.struct(*columns_except(docs, placement_cols)).alias("row"),
        )
        mixed_docs = (
            repartition_if_needed(keyed_docs, "doc_id", self.text_bytes)
            .select("doc_id", "row", F.row_number().over(dedup_window).alias("rank"))
            .filter("rank = 1")
            .join(self.placements, "doc_id")
            .select("row.*", *placement_cols)
            .repartition("shard")
        )
        return repartition_if_needed(
            mixed_docs, "shard", self.text_bytes
        ).sortWithinPartitions("shard", "position")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 2048,
    blocks_per_shard: int = 1024,
    seed: int = SEED,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> SourceMix:
    """Sample `budget` times the corpus word count, allocated across sources by weight.

    `weights` is either a mapping from source to weight (missing sources get 0) or a list that is
    cycled over the sources in code point order, nulls last. Each source is capped at `max_epochs`
    times its word count, and any shortfall is redistributed to the others by weight. Documents are
    never split, so a source misses its target by at most half of its longest document. The result
    depends only on the input rows and the seed.

    A null source is treated as a separate source. Null or empty texts have size 0 and are never
    sampled. Rows are deduplicated by id, keeping the longest text, and rows with a null id are
    dropped. Other columns are ignored, and empty input produces an empty mix.
    """
    word_counts = docs.select(
        *_dedup_columns(doc_id, text, source), F.size(words(column(text))).alias("n")
    )
    doc_sizes = materialize(
        word_counts.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(F.struct("length", "source", "n")).alias("longest"))
        .selectExpr(
            "doc_id",
            "longest.source AS own_source",
            "bigint(longest.n) AS size",
            "longest.length",
        )
    )
    source_stats = doc_sizes.groupBy(F.col("own_source").alias("source")).agg(
        F.sum("size").alias("source_size"),
        F.count("*").alias("docs"),
        F.sum("length").alias("bytes"),
    )
    targets = materialize(
        compute_source_targets(source_stats, weights, budget, max_epochs).withColumn(
            "blocks", F.ceil(F.col("target") / block_words)
        )
    )
    totals = targets.agg(F.count("*"), F.sum("docs"), F.sum("blocks"), F.sum("bytes"))
    num_sources, num_docs, num_blocks, text_bytes = totals.first()
    if num_sources > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")

    sizes = doc_sizes.join(F.broadcast(targets), F.expr("own_source <=> source"))
    num_shards = math.ceil((num_blocks or 1) / blocks_per_shard)
    block_assignments = allocate_quotas_to_shards(
        targets, num_blocks or 0, num_shards, seed
    ).selectExpr(
        "shard",
        "source_no",
        "explode(sequence(first_block, first_block + blocks - 1)) AS block",
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.expr(seeded_hash(seed, "shard order", "doc_id", "epoch")), "doc_id", "epoch"
    )
    # Force a sort-merge join. Otherwise Spark estimates the size of the block assignments from the
    # tree's root and broadcasts them.
    placements = (
        _build_source_streams(sizes, num_docs or 0, max_epochs, seed)
        .withColumn("block", F.expr(f"before div {block_words}"))
        .join(block_assignments.hint("merge"), ["source_no", "block"])
        .withColumn("position", F.row_number().over(shard_window) - 1)
    )
    return SourceMix(
        sizes.select("doc_id", "size", "source", "source_size", "target"),
        placements.select("doc_id", "source", "size", "epoch", "shard", "position"),
        math.ceil((text_bytes or 0) * max(min(budget, max_epochs), 1)),
    )


def compute_source_targets(
    sources: DataFrame, weights: Weights, budget: float, max_epochs: int
) -> DataFrame:
    """Add `source_no`, `weight` and `target`, given one row per `source` with its `source_size`.

    Uses water-filling: each target is the source's weight times a common level, limited by its
    cap. With sources sorted by the level at which they reach their cap, each gives a candidate
    level that would exhaust the budget if all earlier sources were capped. The highest candidate
    is the final level.
    """
    global_window = Window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    saturation_keys = [F.try_divide("cap", "weight"), F.col("source_no")]
    asc_window = Window.orderBy(*(key.asc_nulls_last() for key in saturation_keys))
    desc_window = Window.orderBy(*(key.desc_nulls_first() for key in saturation_keys))
    preceding_caps = F.sum("cap").over(asc_window) - F.col("cap")
    remaining_budget = (
        float(budget) * F.sum("source_size").over(global_window) - preceding_caps
    )
    name_window = Window.orderBy(F.asc_nulls_last("source"))
    return (
        sources.withColumn("source_no", F.row_number().over(name_window) - 1)
        .withColumns(
            {
                "weight": _source_weight(weights),
                "cap": F.col("source_size") * max_epochs,
            }
        )
        .withColumn(
            "level", F.try_divide(remaining_budget, F.sum("weight").over(desc_window))
        )
        .withColumn("level", F.coalesce(F.max("level").over(global_window), F.lit(0.0)))
        .withColumn("target", F.expr("least(double(cap), level * weight)"))
        .drop("cap", "level")
    )


def allocate_quotas_to_shards(
    quotas: DataFrame, total_blocks: int, num_shards: int, seed: int = SEED
) -> DataFrame:
    """Distribute the `blocks` of each `source_no` across shards whose sizes differ by at most one.

    `total_blocks` is the sum of all quotas. Returns `shard`, `source_no`, `first_block` and
    `blocks`. Each source's block ranges are disjoint and cover its quota.
    """

    def capacity_sql(first_shard: str, count: str) -> str:
        return f"(({first_shard} + {count}) * {total_blocks} div {num_shards} - {first_shard} * {total_blocks} div {num_shards})"

    draw_sql = hypergeometric(
        "urn.blocks",
        "source.blocks",
        "urn.draws",
        seed,
        "shard",
        "shards",
        "source.source_no",
    )
    # Sample the multivariate hypergeometric as successive univariate draws from the remaining blocks.
    left_counts_sql = f"""aggregate(
        held,
        named_struct('blocks', {capacity_sql("shard", "shards")},
            'draws', {capacity_sql("shard", "shards div 2")}, 'drawn', CAST(array() AS array<bigint>)),
        (urn, source) -> transform(array({draw_sql}), drawn -> named_struct(
            'blocks', urn.blocks - source.blocks,
            'draws', urn.draws - drawn, 'drawn', array_append(urn.drawn, drawn)))[0],
        urn -> urn.drawn)"""

    def child_node_sql(shard: str, count: str, first_block: str, blocks: str) -> str:
        return f"""named_struct('shard', {shard}, 'shards', {count}, 'held', filter(
            zip_with(held, to_the_left, (source, drawn) -> named_struct(
                'source_no', source.source_no, 'first_block', {first_block}, 'blocks', {blocks})),
            source -> source.blocks > 0))"""

    left_child = child_node_sql("shard", "shards div 2", "source.first_block", "drawn")
    right_child = child_node_sql(
        "shard + shards div 2",
        "shards - shards div 2",
        "source.first_block + drawn",
        "source.blocks - drawn",
    )
    nodes = quotas.filter("blocks > 0").selectExpr(
        "0L AS shard",
        f"{num_shards}L AS shards",
        "sort_array(collect_list(struct(source_no, 0L AS first_block, blocks))) AS held",
    )
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = (
            nodes.withColumn("to_the_left", F.expr(left_counts_sql))
            .selectExpr(f"inline(array({left_child}, {right_child}))")
            .filter("shards > 0")
        )
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(get_task_count(quotas.sparkSession), "shard")
    return nodes.selectExpr("shard", "inline(held)")


def hypergeometric(
    population: str, successes: str, draws: str, seed: int, *keys: str
) -> str:
    """Return SQL that samples the number of successes in `draws` draws without replacement.

    Uses the Gumbel-max trick: it iterates over the possible counts, accumulating log probabilities
    from successive ratios, and picks the highest after adding Gumbel noise. Tails with a total
    probability below 1e-13 by Hoeffding's bound are skipped, so the cost is O(sqrt(draws)).
    """
    mean = f"double({draws}) * {successes} / {population}"
    max_deviation = f"4 * sqrt(least({successes}, {draws}))"
    low = f"greatest(0L, {draws} + {successes} - {population}, floor({mean} - {max_deviation}))"
    high = f"least({successes}, {draws}, ceil({mean} + {max_deviation}))"
    pmf_ratio = f"""double({successes} - k) * ({draws} - k)
        / (k + 1) / ({population} - {successes} - {draws} + k + 1)"""
    gumbel_noise = f"-ln(-ln({seeded_uniform(seed, 'hypergeometric', *keys, 'k')}))"
    return f"""aggregate(
        sequence({low}, {high}),
        named_struct('log', 0D, 'best', named_struct('log', double('-inf'), 'k', 0L)),
        (walk, k) -> named_struct('log', walk.log + ln({pmf_ratio}),
            'best', greatest(walk.best, named_struct('log', walk.log + {gumbel_noise}, 'k', k))),
        walk -> walk.best.k)"""


def _dedup_columns(doc_id: str, text: str, source: str) -> list[Column]:
    """Return the id column and the tie-breaker columns used to deduplicate rows by id."""
    return [
        column(doc_id).alias("doc_id"),
        F.octet_length(null_to_empty(column(text))).alias("length"),
        column(source).cast("string").alias("source"),
    ]


def _source_weight(weights: Weights) -> Column:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or not all(0 <= value < math.inf for value in values):
        raise ValueError(
            "give at least one weight, and none that is negative or not finite"
        )
    if not isinstance(weights, Mapping):
        return F.lit(values)[F.col("source_no") % len(values)]
    source = F.col("source")
    weight_cases = (
        F.when(source.eqNullSafe(name), value) for name, value in zip(weights, values)
    )
    return F.coalesce(*weight_cases, F.lit(0.0))


def _build_source_streams(
    sizes: DataFrame, row_count: int, max_epochs: int, seed: int
) -> DataFrame:
    """Return the document copies whose midpoint falls within their source's target.

    `before` is each copy's word offset in its source's stream.
    """
    epochs_sql = (
        f"sequence(0, int(least({max_epochs}, ceil(target / source_size))) - 1)"
    )
    copies = (
        sizes.filter("size > 0 AND target > 0")
        .withColumn("epoch", F.expr(f"explode({epochs_sql})"))
        .withColumn("place", F.expr(seeded_hash(seed, "stream", "doc_id", "epoch")))
    )
    return (
        with_running_offsets(
            copies, ["source_no", "epoch"], ["place", "doc_id"], "size", row_count
        )
        .withColumn("before", F.expr("before + epoch * source_size"))
        .filter("before + size / 2 < target")
    )
