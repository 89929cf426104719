"""Lexicon-based toxicity scoring, and lexicon training from labelled documents.

A text's logit is the lexicon's bias plus, for each term, its weight times the square root of its
length-normalized frequency. A long text therefore needs more matches than a short one to reach
the same score, and several distinct terms contribute more than one repeated term.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.batches import annotate, iter_text_slices
from foldwise.llm.expressions import column
from foldwise.llm.lexicon import (
    ENGLISH_ABUSE_LEXICON,
    TextNormalizer,
    Lexicon,
    LexiconMatcher,
)
from foldwise.llm.sampling import sample_by_label
from foldwise.runtime import materialize

TOXICITY_THRESHOLD = 0.7

# Smoothing added to every word count, so one mild term does not flag a short text as toxic.
_LENGTH_PRIOR = 50
_STEM_LENGTHS = (4, 5, 6, 7)
# A new term must be at least this many times as frequent in toxic texts as in clean ones.
_MIN_LIFT = 4
# L1 regularization strength, in nats of loss per unit of weight.
_WEIGHT_PENALTY = 0.02
_FIT_STEPS = 500
_COUNT_SLICE_BYTES = 4 << 20

_OUTPUT_SCHEMA = (
    "score double, n_words long, matches array<struct<term string, count long>>"
)


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon = ENGLISH_ABUSE_LEXICON, text_col: str = "text"
) -> DataFrame:
    """Add `score` (0 to 1), `n_words` and `matches`, computed from each row's full text only.

    A null or empty text has no matches and gets the minimum score, determined by the bias.
    Duplicate rows get identical results, and existing columns with the output names are
    overwritten. No shuffle is required.
    """

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        matcher = LexiconMatcher(lexicon)
        for texts in batches:
            word_counts, term_counts = zip(
                *map(matcher, texts.to_pylist()), strict=True
            )
            weighted_sums = [
                sum(
                    lexicon.weights[term] * _normalized_term_frequency(count, n_words)
                    for term, count in counts.items()
                )
                for n_words, counts in zip(word_counts, term_counts, strict=True)
            ]
            scores = _sigmoid(lexicon.bias + np.array(weighted_sums, float))
            yield scores, word_counts, [
                sorted(counts.items()) for counts in term_counts
            ]

    return annotate(docs, column(text_col), _OUTPUT_SCHEMA, score_batches)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = ENGLISH_ABUSE_LEXICON,
    docs_per_label: int = 10_000,
    max_new_terms: int = 10_000,
    doc_id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> Lexicon:
    """Extend and refit `base_lexicon` on about `docs_per_label` documents per label (0 and 1).

    Spark counts words and stems by label and selects the `max_new_terms` most discriminative
    candidates. Sparse logistic regression then prunes them, so a word that only co-occurs with
    abusive terms gets no weight. Other labels, including null, are ignored. If either label is
    missing from the sample, `base_lexicon` is returned unchanged.
    """
    binary_labels = labels.filter(column(label_col).cast("int").isin(0, 1))
    sample_df = materialize(
        sample_by_label(
            docs, binary_labels, label_col, docs_per_label, doc_id_col, text_col
        )
        .groupBy("doc_id", F.col("label").cast("int").alias("label"), "weight")
        .agg(F.max("text").alias("text"))
    )
    label_counts = dict(sample_df.groupBy("label").count().collect())
    if len(label_counts) < 2:
        return base_lexicon
    candidate_terms = _select_discriminative_terms(
        sample_df, label_counts[1] / (label_counts[0] + label_counts[1]), max_new_terms
    )
    candidate_lexicon = replace(
        base_lexicon,
        weights=dict.fromkeys(candidate_terms, 0.0) | dict(base_lexicon.weights),
    )
    match_table = (
        score_toxicity(sample_df, candidate_lexicon).drop("text", "score").toArrow()
    )
    return _fit_term_weights(
        candidate_lexicon,
        match_table.sort_by([("doc_id", "ascending"), ("label", "ascending")]),
    )


def _normalized_term_frequency(
    count: np.ndarray | int, n_words: np.ndarray | int
) -> np.ndarray | float:
    return (count / (n_words + _LENGTH_PRIOR)) ** 0.5


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency of each word and stem, per label and slice of texts."""
    normalizer = TextNormalizer()
    schema = pa.schema({"term": pa.string(), "label": pa.int32(), "docs": pa.int64()})
    for batch in batches:
        for label in (0, 1):
            label_texts = batch["text"].filter(pc.equal(batch["label"], label))
            for texts in iter_text_slices(label_texts, _COUNT_SLICE_BYTES):
                counts = Counter()
                for text in texts.to_pylist():
                    stems = set(normalizer(text))
                    counts.update(stems)
                    for length in reversed(_STEM_LENGTHS):
                        stems = {stem[:length] for stem in stems}
                        counts.update(
                            [f"{stem}*" for stem in stems if len(stem) == length]
                        )
                columns = [list(counts), [label] * len(counts), list(counts.values())]
                yield pa.record_batch(columns, schema=schema)


def _select_discriminative_terms(
    sample_df: DataFrame, toxic_fraction: float, limit: int
) -> list[str]:
    """Return the terms most associated with toxic texts, ranked by log-likelihood ratio."""
    log_likelihood_ratio = f"""toxic * ln(toxic / (toxic + clean) / {toxic_fraction}D)
        + IF(clean = 0, 0, clean * ln(clean / (toxic + clean) / {1 - toxic_fraction}D))"""
    min_odds = _MIN_LIFT * toxic_fraction / (1 - toxic_fraction)
    top_terms = (
        sample_df.select("label", "text")
        .mapInArrow(_count_terms, "term string, label int, docs long")
        .groupBy("term")
        .agg(
            F.expr("sum(label * docs) AS toxic"),
            F.expr("sum((1 - label) * docs) AS clean"),
        )
        .filter(f"toxic >= 2 AND toxic >= {min_odds}D * clean AND length(term) <= 64")
        .orderBy(F.expr(log_likelihood_ratio).desc(), "term")
        .limit(limit)
    )
    return top_terms.select("term").toArrow()["term"].to_pylist()


def _fit_term_weights(lexicon: Lexicon, match_table: pa.Table) -> Lexicon:
    """Fit non-negative weights with projected Adam, L1-regularized towards their initial values."""
    terms = list(lexicon.weights)
    matches = match_table["matches"].combine_chunks()
    row_idx = pc.list_parent_indices(matches).to_numpy()
    matched_terms, counts = matches.flatten().flatten()
    term_idx = pc.index_in(
        matched_terms, pa.array(terms, matched_terms.type)
    ).to_numpy()
    term_freqs = _normalized_term_frequency(
        counts.to_numpy(), match_table["n_words"].to_numpy()[row_idx]
    )
    labels = match_table["label"].to_numpy()
    sample_weights = match_table["weight"].to_numpy()
    sample_weights = sample_weights / sample_weights.mean()

    # The bias is the last parameter. Shorter stems are penalized more, to favour specific terms.
    initial_params = np.array([*lexicon.weights.values(), lexicon.bias])
    penalties = _WEIGHT_PENALTY * np.array(
        [1 + term.endswith("*") / len(term) for term in terms] + [0]
    )
    params = initial_params.copy()
    first_moment = 0.0
    second_moment = 0.0
    for step in range(_FIT_STEPS):
        logits = params[-1] + np.bincount(
            row_idx, params[term_idx] * term_freqs, len(labels)
        )
        errors = sample_weights * (_sigmoid(logits) - labels)
        gradient = np.append(
            np.bincount(term_idx, errors[row_idx] * term_freqs, len(terms)),
            errors.sum(),
        )
        gradient += np.where(params >= initial_params, penalties, -penalties)
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        update = (1 - step / _FIT_STEPS) * first_moment / np.sqrt(second_moment + 1e-12)
        params[:-1] = np.maximum(params[:-1] - 2 * update[:-1], 0)
        params[-1] -= 0.1 * update[-1]
    weights = {
        term: weight for term, weight in zip(terms, params.tolist()) if weight > 0
    }
    return Lexicon(weights, lexicon.exceptions, float(params[-1]))
