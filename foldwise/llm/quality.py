"""Document quality scoring using exact text statistics, two hard filters and boosted trees."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.batches import CodePointMapper, EncodedWords, annotate, to_code_points
from foldwise.llm.expressions import column
from foldwise.llm.forest import BoostingParams, Forest, fit_forest
from foldwise.llm.sampling import sample_by_label

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

_CHARACTER_COUNTS = (
    "n_symbols",
    "n_upper",
    "n_lower",
    "n_digits",
    "n_stops",
    "n_shouts",
)
STATISTICS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_short_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_COUNTS,
)

# Model features other than `n_words`, defined as (numerator, denominator) pairs of statistics.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "short_words": ("n_short_words", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "symbols": ("n_symbols", "n_words"),
    "capitals": ("n_upper", "word_chars"),
    "small_letters": ("n_lower", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "stops": ("n_stops", "n_words"),
    "shouts": ("n_shouts", "n_words"),
}
FEATURES = ("n_words", *RATIOS)

# Constrain the score to be non-decreasing (1) or non-increasing (-1) in each feature.
MONOTONE_CONSTRAINTS = {
    "n_words": 1,
    "repeated_words": -1,
    "repeated_lines": -1,
    "symbols": -1,
    "small_letters": 1,
    "digits": -1,
    "shouts": -1,
}

_STATISTICS_SCHEMA = ", ".join(f"{name} long" for name in STATISTICS)


def with_document_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the `STATISTICS` columns, computed over the full text; all are 0 for null or empty text.

    Words are delimited by ASCII whitespace, and `word_chars` counts their code points. Short words
    have at most three code points. Lines are split on line feeds and counted only if they contain
    a word; `n_dup_lines` counts duplicates of an earlier line. `n_repeat_words` counts words in any
    5-gram that occurs at least twice in the text. `n_lower` includes uncased letters, `n_stops`
    counts periods and question marks, and `n_shouts` counts exclamation marks.
    """

    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[list]:
        for stats in _compute_statistics(batches):
            yield [stats[name] for name in STATISTICS]

    return annotate(docs, column(text), _STATISTICS_SCHEMA, compute_columns)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    docs_per_label: int = 15_000,
    monotone_constraints: Mapping[str, int] = MONOTONE_CONSTRAINTS,
    boosting_params: BoostingParams = BoostingParams(),
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> Forest:
    """Train boosted trees on about `docs_per_label` documents per class: good (1) and bad (0).

    Only the sample's statistics are collected to the driver. Other labels, including null, are
    ignored. A model trained without labels scores every text 0.5, so only the hard filters apply.
    """
    if unknown_features := set(monotone_constraints) - set(FEATURES):
        raise ValueError(
            f"unknown features {sorted(unknown_features)}; choose from {FEATURES}"
        )
    binary_labels_df = labels.filter(column(label).cast("int").isin(0, 1))
    training_table = (
        with_document_statistics(
            sample_by_label(docs, binary_labels_df, label, docs_per_label, doc_id, text)
        )
        .groupBy("doc_id", F.col("label").cast("int").alias("label"), "weight")
        .agg(F.max(F.struct(*STATISTICS)).alias("counts"))
        .select("doc_id", "label", "weight", "counts.*")
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("label", "ascending")])
    )
    return fit_forest(
        build_feature_matrix(
            {name: training_table[name].to_numpy() for name in STATISTICS}
        ),
        training_table["label"].to_numpy(),
        training_table["weight"].to_numpy(),
        [monotone_constraints.get(name, 0) for name in FEATURES],
        boosting_params,
    )


def score_quality(
    docs: DataFrame,
    model: Forest,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    min_score: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add the statistics, `score`, `base_failed` and `kept` columns without a shuffle.

    `base_failed` flags texts with fewer than `min_words` words (including null and empty texts) or
    with more than `max_repeat_percent` of their words in repeated n-grams. Other texts are marked
    `kept` if they score at least `min_score`. Duplicate rows get identical results, and existing
    columns with the same names are overwritten.
    """

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        for stats in _compute_statistics(batches):
            score = model.probability(build_feature_matrix(stats))
            n_words = stats["n_words"]
            n_repeat_words = stats["n_repeat_words"]
            base_failed = (n_words < min_words) | (
                100 * n_repeat_words > max_repeat_percent * n_words
            )
            result_columns = [score, base_failed, ~base_failed & (score >= min_score)]
            yield [stats[name] for name in STATISTICS] + result_columns

    schema = f"{_STATISTICS_SCHEMA}, score double, base_failed boolean, kept boolean"
    return annotate(docs, column(text), schema, score_batches)


def build_feature_matrix(stats: Mapping[str, np.ndarray]) -> np.ndarray:
    """Return a matrix with one row per text and one column per feature in `FEATURES`."""
    ratios = [
        stats[numerator] / np.maximum(stats[denominator], 1)
        for numerator, denominator in RATIOS.values()
    ]
    return np.column_stack([stats["n_words"], *ratios])


def _compute_statistics(batches: Iterator[pa.Array]) -> Iterator[dict[str, np.ndarray]]:
    classify_chars = CodePointMapper(_classify_character)
    for texts in batches:
        yield _count_words(texts) | _count_lines(texts) | _count_characters(
            texts, classify_chars
        )


def _classify_character(character: str) -> int:
    """Return the index of the first matching class in `_CHARACTER_COUNTS`, or its length if none."""
    class_matches = (
        character in SYMBOLS,
        character.isupper(),
        character.isalpha(),
        character.isdigit(),
        character in ".?。？",
        character in "!！",
        True,
    )
    return class_matches.index(True)


def _count_characters(
    texts: pa.Array, classify_chars: CodePointMapper
) -> dict[str, np.ndarray]:
    num_classes = len(_CHARACTER_COUNTS) + 1
    counts = [
        np.bincount(classify_chars(to_code_points(text)), minlength=num_classes)
        for text in texts.to_pylist()
    ]
    return dict(zip(_CHARACTER_COUNTS, np.transpose(counts)[:-1], strict=True))


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign each distinct pair a zero-based ID in order of first appearance."""
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _is_first_occurrence(pair_ids: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(pair_ids), prepend=-1) > 0


def _count_words(texts: pa.Array) -> dict[str, np.ndarray]:
    words = EncodedWords.of(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    text_word_ids = _factorize_pairs(words.text_no, words.ids)

    # Extend n-grams one word at a time, pruning those that occur only once. Word IDs are scoped
    # to each text, so an n-gram that crosses a text boundary is always unique.
    ngram_starts = np.arange(max(len(text_word_ids) - REPEAT_WINDOW + 1, 0))
    ngram_ids = text_word_ids[ngram_starts]
    for offset in range(REPEAT_WINDOW):
        if offset:
            ngram_ids = _factorize_pairs(
                ngram_ids, text_word_ids[ngram_starts + offset]
            )
        is_duplicate = np.bincount(ngram_ids)[ngram_ids] > 1
        ngram_starts = ngram_starts[is_duplicate]
        ngram_ids = ngram_ids[is_duplicate]
    in_repeated_ngram = np.zeros(len(text_word_ids), bool)
    for offset in range(REPEAT_WINDOW):
        in_repeated_ngram[ngram_starts + offset] = True

    per_word_stats = {
        "word_chars": word_lengths,
        "n_distinct_words": _is_first_occurrence(text_word_ids),
        "n_short_words": word_lengths <= 3,
        "n_repeat_words": in_repeated_ngram,
    }
    return {"n_words": words.counts} | {
        name: np.bincount(words.text_no, values, len(texts)).astype(np.int64)
        for name, values in per_word_stats.items()
    }


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    text_idx = np.repeat(np.arange(len(texts)), lines_per_text.value_lengths())[
        has_word
    ]
    line_ids = _factorize_pairs(
        text_idx, lines.dictionary_encode().indices.to_numpy()[has_word]
    )
    return {
        "n_lines": np.bincount(text_idx, minlength=len(texts)),
        "n_dup_lines": np.bincount(
            text_idx[~_is_first_occurrence(line_ids)], minlength=len(texts)
        ),
    }
