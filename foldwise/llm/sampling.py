"""Bounded stratified sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.batches import limit_arrow_batch_size
from foldwise.llm.expressions import column, null_to_empty, seeded_uniform
from foldwise.runtime import SEED, create_small_dataframe

MAX_LABELS = 256


def sample_by_label(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    docs_per_label: int,
    doc_id: str,
    text: str,
) -> DataFrame:
    """Return `doc_id`, `text`, `label` and `weight` for about `docs_per_label` documents per label.

    Labels with fewer documents are kept in full. `weight` is the number of documents a sampled row
    represents. Sampling depends only on document IDs and is capped at `docs_per_label` times the
    number of labels, so the IDs can be broadcast to avoid shuffling the texts. Rows with a null ID
    or label are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    valid_labels_df = labels.select(
        column(doc_id).alias("doc_id"), column(label).alias("label")
    ).dropna()
    texts_df = docs.select(
        column(doc_id).alias("doc_id"),
        F.make_valid_utf8(null_to_empty(column(text))).alias("text"),
    )
    label_counts_df = valid_labels_df.groupBy("label").count()
    label_counts = label_counts_df.take(MAX_LABELS + 1)
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"{label} has more than {MAX_LABELS} distinct values")
    sampled_df = (
        valid_labels_df.join(
            F.broadcast(
                create_small_dataframe(
                    docs.sparkSession, label_counts, label_counts_df.schema
                )
            ),
            "label",
        )
        .selectExpr(
            "doc_id", "label", f"greatest(1D, count / {docs_per_label}) AS weight"
        )
        .withColumn(
            "draw", F.expr(f"weight * {seeded_uniform(SEED, 'labelled', 'doc_id')}")
        )
        .filter("draw < 1")
        .distinct()
        .orderBy("draw")
        .limit(docs_per_label * len(label_counts))
    )
    return texts_df.join(F.broadcast(sampled_df.drop("draw")), "doc_id")
