"""Near-duplicate clustering with bottom-k MinHash sketches and exact verification of every edge.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each representative is added to the posting lists of its rarest sketch values, enough of them
   that two near duplicates share a list (prefix filtering). Boilerplate values are frequent, so
   they do not generate candidates.
3. Each posting list is keyed by its most central document, the pivot. Lists with the same pivot
   form a bucket, so a cluster of copies is processed once rather than once per value.
4. Buckets are split into blocks of bounded size, each including the pivot. Tasks estimate pairwise
   similarity from the union of the sketches, verify the candidates, and emit one edge per document.
5. In multi-block buckets, documents not connected to the pivot are also compared with the other
   blocks, unless their unique shingles alone rule out a match. A cluster of close copies therefore
   takes linear work at any size. Only these unmatched documents cost more, and that work is
   distributed evenly across tasks.
6. Clusters are the connected components of the resulting edges.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from foldwise.llm.batches import annotate, to_list_array
from foldwise.llm.components import connected_components
from foldwise.llm.expressions import column, null_to_empty
from foldwise.llm.screening import split_by_bloom_filter
from foldwise.llm.shingles import (
    SimilarityConfig,
    merge_similar_clusters,
    compute_shingle_sets,
)
from foldwise.runtime import materialize

# A document occupies one block slot per this many shingles, rounded up.
_SHINGLES_PER_BLOCK_SLOT = 512


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 1024,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    Two documents are connected if the Jaccard similarity of their full shingle sets is at least the
    threshold. `component_id` is the smallest integer id in the connected component, and only that
    document is `kept`. A task holds about two blocks of `block_size` documents, fewer if they are
    long. `block_size` does not affect the results.

    Texts that are null or have no words never match. Rows with a null id never match either; they
    are kept and have a null component. Rows that share an id are treated as one document with the
    edges of all their texts. Other columns are ignored, and empty input produces empty output.
    """
    doc_texts = docs.select(
        column(doc_id).cast("long").alias("doc_id"),
        F.make_valid_utf8(null_to_empty(column(text))).alias("text"),
    )
    sketches = materialize(_compute_sketches(doc_texts, similarity))
    representatives = materialize(
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("original"))
    )
    search = _SimilaritySearch(similarity, similarity.least_estimate, block_size)
    members = search.bucket_members(sketches, representatives)
    components = connected_components(search.links(members, doc_texts))

    digest_components = representatives.join(
        components, F.expr("original = node"), "left"
    ).selectExpr("digest", "coalesce(component, original) AS component")
    component_sql = "IF(doc_id IS NULL, NULL, coalesce(component, doc_id))"
    return sketches.join(digest_components, "digest", "left").selectExpr(
        "doc_id",
        "n_shingles",
        f"{component_sql} AS component_id",
        f"doc_id <=> {component_sql} AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that `cluster_near_duplicates` marks as kept, with all their columns.

    Rows that share a kept id are deduplicated to the one with the longest text. All rows with a
    null id are retained. Only rows that might be dropped are shuffled.
    """
    duplicate_ids = materialize(
        cluster_near_duplicates(docs, similarity, doc_id=doc_id, text=text)
        .groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("copies"))
        .filter("copies > 1 OR NOT kept")
    )
    keyed_docs = docs.select(
        column(doc_id).cast("long"), F.octet_length(column(text)), F.struct("*")
    )
    candidates, non_candidates = split_by_bloom_filter(
        keyed_docs.toDF("doc_id", "length", "row"), duplicate_ids, "doc_id"
    )
    dedup_window = Window.partitionBy("doc_id").orderBy(
        F.desc("length"), F.col("row")[text]
    )
    return (
        candidates.join(duplicate_ids.filter("NOT kept"), "doc_id", "left_anti")
        .withColumn("rank", F.row_number().over(dedup_window))
        .filter("rank = 1")
        .select("row.*")
        .union(non_candidates.select("row.*"))
    )


def _compute_sketches(doc_texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the size, digest and bottom-k sketch of each row's shingle set."""

    def sketch_batches(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        for texts in batches:
            shingle_sets = compute_shingle_sets(texts, similarity.shingle_words)
            sketches = [shingles[: similarity.sketch_size] for shingles in shingle_sets]
            yield (
                [len(shingles) for shingles in shingle_sets],
                [xxh3_128_digest(shingles) for shingles in shingle_sets],
                to_list_array(
                    np.concatenate(sketches), [len(sketch) for sketch in sketches]
                ),
            )

    schema = "n_shingles long, digest binary, sketch array<long>"
    return annotate(doc_texts, doc_texts.text, schema, sketch_batches).drop("text")


@dataclass(frozen=True)
class _SimilaritySearch:
    """Generates candidates from sketches and verifies them to produce near-duplicate edges.

    Aggregates are materialized before they are joined back, so adaptive query execution can split
    the skewed partition of a hot value or pivot.
    """

    similarity: SimilarityConfig
    least_estimate: float
    block_size: int

    def bucket_members(
        self, sketches: DataFrame, representatives: DataFrame
    ) -> DataFrame:
        """Return `pivot`, `doc_id` and `n_shingles` rows in which near duplicates share a pivot."""
        shared_values = materialize(
            sketches.select(F.explode("sketch").alias("value"))
            .groupBy("value")
            .agg(F.count("*").alias("holders"))
            .filter("holders > 1")
        )
        # A near duplicate can be missing at most this many of a sketch's values. Values unique to
        # one sketch are the rarest, so they count towards that limit without being indexed.
        sketch_size = self.similarity.sketch_size
        threshold = self.similarity.ratio
        max_missing_sql = f"""least({sketch_size - math.ceil(sketch_size * self.least_estimate)},
            n_shingles * {threshold.denominator - threshold.numerator} div {threshold.numerator})"""
        unique_count_sql = f"least(n_shingles, {sketch_size}) - size(shared)"
        prefix_sql = f"slice(sort_array(shared), 1, int(greatest(0, {max_missing_sql} + 1 - ({unique_count_sql}))))"
        postings = materialize(
            sketches.join(
                representatives.toDF("digest", "doc_id"),
                ["digest", "doc_id"],
                "left_semi",
            )
            .dropDuplicates(["digest", "doc_id"])
            .select("doc_id", "n_shingles", F.explode("sketch").alias("value"))
            .join(shared_values.hint("shuffle_hash"), "value")
            .groupBy("doc_id", "n_shingles")
            .agg(
                F.collect_list(F.struct("holders", "value")).alias("shared"),
                F.sum(F.col("holders") - 1).alias("overlaps"),
            )
            .selectExpr(
                "doc_id",
                "n_shingles",
                "overlaps",
                f"explode({prefix_sql}.value) AS value",
            )
        )
        pivots = materialize(
            postings.groupBy("value")
            .agg(
                F.expr("max(struct(overlaps, doc_id)).doc_id AS pivot"),
                F.count("*").alias("n"),
            )
            .filter("n > 1")
        )
        return materialize(
            postings.join(pivots, "value")
            .select("pivot", "doc_id", "n_shingles")
            .distinct()
        )

    def links(self, members: DataFrame, doc_texts: DataFrame) -> DataFrame:
        """Return (`doc_id`, `label`) edges with the same components as the near-duplicate graph."""
        num_blocks = F.expr(f"greatest({self._blocks('doc_id != pivot')}, 1) AS blocks")
        buckets = materialize(members.groupBy("pivot").agg(num_blocks))
        block_ids_sql = """IF(doc_id = pivot, sequence(0, blocks - 1),
            array(pmod(xxhash64(doc_id), blocks)))"""
        blocks = (
            members.join(buckets, "pivot")
            .selectExpr(
                "pivot", "doc_id", "blocks", f"explode({block_ids_sql}) AS block"
            )
            .join(doc_texts, "doc_id")
            .groupBy("pivot", "block")
        )
        schema = "pivot long, doc_id long, label long, n_shingles long, text string"
        labelled_docs = materialize(
            blocks.applyInArrow(lambda block: self._link(block), schema)
        )
        edges = labelled_docs.select("doc_id", "label")
        multi_block_docs = labelled_docs.filter("text IS NOT NULL")
        if multi_block_docs.filter("label != pivot").isEmpty():
            return edges
        block_pairs = self._tiles(self._undecided(multi_block_docs)).groupBy(
            "pivot", "low", "high"
        )
        return edges.union(
            block_pairs.applyInArrow(
                lambda block_pair: self._link_across(block_pair), edges.schema
            )
        )

    def _blocks(self, condition: str) -> str:
        """Return SQL for the number of blocks that matching documents need, at most one each."""
        slots_sql = f"IF({condition}, ceil(n_shingles / {_SHINGLES_PER_BLOCK_SLOT}), 0)"
        return (
            f"least(ceil(sum({slots_sql}) / {self.block_size}), count_if({condition}))"
        )

    def _link(self, block: pa.Table) -> pa.Table:
        """Assign cluster labels within a block, labelling the pivot's cluster with the pivot id.

        Text is retained only for non-pivot documents in multi-block buckets.
        """
        ids = block["doc_id"].to_numpy()
        pivot = block["pivot"][0].as_py()
        num_blocks = block["blocks"][0].as_py()
        order = np.argsort(ids != pivot, kind="stable")
        ids = ids[order]
        texts = block["text"].combine_chunks().take(order)
        shingle_sets = compute_shingle_sets(texts, self.similarity.shingle_words)
        all_indices = np.arange(len(ids))
        labels = merge_similar_clusters(
            shingle_sets,
            ids,
            all_indices,
            all_indices,
            self.similarity,
            self.least_estimate,
        )
        labels[labels == labels[0]] = pivot
        return pa.table(
            {"pivot": block["pivot"], "doc_id": ids, "label": labels}
            | {"n_shingles": [len(shingles) for shingles in shingle_sets]}
            | {"text": pc.if_else((ids != pivot) & (num_blocks > 1), texts, None)}
        )

    def _undecided(self, multi_block_docs: DataFrame) -> DataFrame:
        """Return the documents in multi-block buckets that could still match across blocks.

        At threshold t, the symmetric difference of two near duplicates is at most (1 - t) / (1 + t)
        of their combined size, and it includes every shingle unique to either one within the
        bucket. A document's `slack` is its share of that limit minus its unique shingle count. A
        pair can match only if its slacks sum to at least 0.
        """
        shingle_words = self.similarity.shingle_words
        threshold = self.similarity.ratio
        diff_numerator = threshold.denominator - threshold.numerator
        diff_denominator = threshold.denominator + threshold.numerator

        def shingle_batches(batches: Iterator[pa.Array]) -> Iterator[tuple]:
            for shingle_sets in (
                compute_shingle_sets(texts, shingle_words) for texts in batches
            ):
                yield (
                    to_list_array(
                        np.concatenate(shingle_sets),
                        [len(shingles) for shingles in shingle_sets],
                    ),
                )

        keyed_docs = multi_block_docs.withColumn(
            "key", F.xxhash64("pivot", "doc_id", "text")
        )
        unique_shingle_counts = (
            annotate(
                keyed_docs, keyed_docs.text, "shingles array<long>", shingle_batches
            )
            .select("pivot", "key", F.explode("shingles").alias("shingle"))
            .groupBy("pivot", "shingle")
            .agg(F.count("*").alias("holders"), F.min("key").alias("key"))
            .filter("holders = 1")
            .groupBy("key")
            .agg(F.count("*").alias("private"))
        )
        docs_with_slack = materialize(
            keyed_docs.join(unique_shingle_counts, "key", "left")
            .fillna({"private": 0})
            .filter(
                f"private * {threshold.denominator} <= n_shingles * {diff_numerator}"
            )
            .withColumn(
                "slack",
                F.expr(f"n_shingles * {diff_numerator} - private * {diff_denominator}"),
            )
        )
        max_slack = materialize(
            docs_with_slack.groupBy("pivot").agg(
                F.max("slack").alias("of_all"),
                F.max(F.when(F.expr("label != pivot"), F.col("slack"))).alias(
                    "of_stragglers"
                ),
            )
        )
        return materialize(
            docs_with_slack.join(max_slack, "pivot")
            .filter("slack + IF(label = pivot, of_stragglers, of_all) >= 0")
            .select(*multi_block_docs.columns)
        )

    def _tiles(self, candidates: DataFrame) -> DataFrame:
        """Pair each block of unmatched documents (`low`) with itself and each later block (`high`).

        Blocks of documents already connected to the pivot are numbered last and are never paired
        with each other.
        """
        block_counts = materialize(
            candidates.groupBy("pivot")
            .agg(
                F.expr(f"{self._blocks('label != pivot')} AS straggling"),
                F.expr(f"{self._blocks('label = pivot')} AS joined"),
            )
            .filter("straggling > 0")
        )
        block_sql = """IF(label = pivot, straggling + pmod(xxhash64(doc_id), joined),
            pmod(xxhash64(doc_id), straggling))"""
        paired_blocks_sql = "sequence(0, straggling + IF(label = pivot, 0, joined) - 1)"
        return (
            candidates.join(block_counts, "pivot")
            .selectExpr(
                "*", f"{block_sql} AS block", f"explode({paired_blocks_sql}) AS partner"
            )
            .selectExpr(
                "pivot",
                "least(block, partner) AS low",
                "greatest(block, partner) AS high",
                *("block", "doc_id", "label", "text"),
            )
        )

    def _link_across(self, block_pair: pa.Table) -> pa.Table:
        """Merge clusters across a pair of blocks and return the documents whose label changed."""
        block_pair = block_pair.sort_by("block")
        block_ids = block_pair["block"].to_numpy()
        old_labels = block_pair["label"].to_numpy()
        low_indices, high_indices = (
            np.flatnonzero(block_ids == block_pair[side][0].as_py())
            for side in ("low", "high")
        )
        shingle_sets = compute_shingle_sets(
            block_pair["text"].combine_chunks(), self.similarity.shingle_words
        )
        labels = merge_similar_clusters(
            shingle_sets,
            old_labels,
            low_indices,
            high_indices,
            self.similarity,
            self.least_estimate,
        )
        return pa.table({"doc_id": block_pair["doc_id"], "label": labels}).filter(
            labels != old_labels
        )
