"""From raw documents to packed training windows, in five stages.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the output of the previous stage and
`sf_dir` is the input table directory. All stages except the last preserve the columns of `docs`.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.jobs import (
    corpus_language_model,
    learn_corpus_lexicon,
    build_corpus_mix,
)
from foldwise.llm.language import identify_languages
from foldwise.llm.near_duplicates import drop_near_duplicates
from foldwise.llm.packing import pack_mixture
from foldwise.llm.shingles import SimilarityConfig
from foldwise.llm.tokens import Vocabulary
from foldwise.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity
from foldwise.runtime import build_session
from foldwise.sources.tables import read_table
from foldwise.sources.workspace import Workspace

# Low enough to keep a document that is evenly split between two languages.
MIN_LANGUAGE_SCORE = 0.45


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no dominant language, including those whose text is null or has no letters.

    The language model is trained on the `lang` column of `docs`. If no document has a language
    label, every document containing at least one letter is kept.
    """
    model = corpus_language_model(docs)
    keep_condition = (
        F.col("score") >= MIN_LANGUAGE_SCORE if model.languages else F.size("spans") > 0
    )
    return (
        identify_languages(_wrap_input_rows(docs), model)
        .filter(keep_condition)
        .select("row.*")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a lexicon learned from the `labels` table."""
    lexicon = learn_corpus_lexicon(docs, read_table(spark, sf_dir, "labels"))
    scored_df = score_toxicity(_wrap_input_rows(docs), lexicon)
    return scored_df.filter(F.col("score") < TOXICITY_THRESHOLD).select("row.*")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the document with the smallest ID."""
    return drop_near_duplicates(docs, SimilarityConfig(threshold=0.8, shingle_words=5))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights; oversampled documents appear as duplicate rows."""
    return build_corpus_mix(docs).documents(_wrap_input_rows(docs)).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into 2048-token windows, preserving the mixture proportions.

    Returns one row per document chunk.
    """
    return pack_mixture(docs, Vocabulary.load()).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_identified),
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the packed chunks.

    Each stage's output is written as Parquet to a subdirectory named after the stage, then read
    back as input to the next stage. Outputs go in `output_dir`, which defaults to a new directory
    under `spark.checkpoint.dir`. Existing results are never overwritten.
    """
    workspace = Workspace(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        stage_fn(spark, docs, sf_dir).write.parquet(workspace.path(stage_name))
        docs = workspace.read(stage_name)
    return docs


def _wrap_input_rows(docs: DataFrame) -> DataFrame:
    """Select the operators' input columns plus the full original row as a `row` struct.

    Nesting the original columns prevents name collisions with columns the operators add.
    """
    return docs.select("doc_id", "text", "source", F.struct("*").alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result of every stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
