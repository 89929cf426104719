"""Built-in corpus jobs over the `documents`, `labels` and `pages` tables of a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from foldwise.llm.lexicon import Lexicon
from foldwise.llm.mixing import SourceMix, mix_sources
from foldwise.llm.near_duplicates import cluster_near_duplicates
from foldwise.llm.packing import pack_mixture
from foldwise.llm.quality import score_quality, train_quality_model
from foldwise.llm.shingles import SimilarityConfig
from foldwise.llm.token_matrices import read_token_matrices, write_token_matrices
from foldwise.llm.tokens import Vocabulary
from foldwise.llm.toxicity import TOXICITY_THRESHOLD, learn_lexicon, score_toxicity
from foldwise.llm.urls import UrlIndex, apply_url_rules
from foldwise.runtime import make_temp_path, create_small_dataframe
from foldwise.sources.tables import read_table

# Default crawl policy, as (host, path, verdict) rules.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def _is_holdout(num_folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


def _is_language_holdout() -> Column:
    return _is_holdout(4, 2)


def _is_toxicity_holdout() -> Column:
    return _is_holdout(3, 1)


def corpus_language_model(docs: DataFrame) -> LanguageModel:
    """Train the language identifier on 75% of the documents, holding out the rest for evaluation."""
    return train_language_model(docs.filter(~_is_language_holdout()))


def learn_corpus_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Learn a toxicity lexicon from two thirds of the labels, holding out the rest for evaluation."""
    return learn_lexicon(docs, labels.filter(~_is_toxicity_holdout()))


def build_corpus_mix(docs: DataFrame) -> SourceMix:
    """Mix sources with cyclic weights 3, 1, 2, a 150% word budget and at most two epochs each."""
    return mix_sources(docs, weights=(3, 1, 2), budget=1.5, max_epochs=2)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language, score and spans; `held_out` rows were not used in training."""
    docs = read_table(spark, data_dir, "documents")
    return identify_languages(docs, corpus_language_model(docs)).select(
        "doc_id",
        _is_language_holdout().alias("held_out"),
        "lang_pred",
        "score",
        "spans",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and matches; `held_out` labels were not used in training."""
    docs = read_table(spark, data_dir, "documents")
    lexicon = learn_corpus_lexicon(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, lexicon).select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "matches",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main statistics and whether it passes the quality rules and model."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return score_quality(docs, model).select(
        "doc_id", *count_cols, "base_failed", "kept", "score"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and token checksum.

    Every sequence has the same source proportions as the full corpus.
    """
    pieces = pack_mixture(
        read_table(spark, data_dir, "documents"), Vocabulary.load(tokenizer)
    )
    return pieces.select(
        *("doc_id", "start", "length"),
        F.crc32("ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", "source"),
    )


def page_verdicts(
    spark: SparkSession, data_dir: str, rules: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page by its longest matching URL rule. Unmatched pages are allowed."""
    if rules is None:
        rules = create_small_dataframe(
            spark, URL_RULES, "host string, path string, verdict string"
        )
    verdicts_df = apply_url_rules(
        read_table(spark, data_dir, "pages"), UrlIndex.build(rules)
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def token_matrices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write all documents as packed token id matrices and return the rows read back from the files."""
    output_path = output_dir or make_temp_path(spark)
    docs = read_table(spark, data_dir, "documents")
    write_token_matrices(docs, Vocabulary.load(tokenizer), output_path)
    return read_token_matrices(spark, output_path)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and the shard positions (`places`) of its copies."""
    mix = build_corpus_mix(read_table(spark, data_dir, "documents"))
    sampled_df = mix.placements.groupBy("doc_id").agg(
        F.sum("size").alias("taken"),
        F.sort_array(F.collect_list(F.struct("shard", "position"))).alias("places"),
    )
    return mix.sizes.join(sampled_df, "doc_id", "left").selectExpr(
        *(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        ),
        "coalesce(places, array()) AS places",
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Cluster near-duplicate documents by five-word shingles and flag the ones to keep."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(threshold)
    )
