"""Language identification at the document level and for spans within multilingual documents.

A word is a run of letters in a single script. The script excludes languages that do not use it,
and the word's character n-grams score the remaining candidates. Viterbi decoding then finds the
best label sequence for a text's words, with a penalty for each language switch.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.batches import (
    CodePointMapper,
    annotate,
    lengths_to_offsets,
    to_code_points,
    to_list_array,
    iter_text_slices,
    spread,
)
from foldwise.llm.expressions import column
from foldwise.llm.sampling import sample_by_label

UNDETERMINED = "und"

# Unicode blocks of widely used scripts. All other letters are grouped into one catch-all script.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}
_NO_LETTER = 0
_OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
_MARK = len(SCRIPT_RANGES) + 2

# A language uses a script if at least this fraction of its letters belong to that script.
_MIN_SCRIPT_FRACTION = 0.02
_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 16
_NUM_BUCKETS = 1 << _BUCKET_BITS
_SMOOTHING = 0.01
# Maximum penalty, in nats, that a single word can give a language that uses its script.
_MAX_WORD_PENALTY = 5.0
# Limit on the number of characters times languages scored in one batch.
_MAX_SCORE_CELLS = 1 << 23

_OUTPUT_SCHEMA = "lang_pred string, score double, spans array<struct<start int, end int, lang string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Scripts and n-gram log probabilities for each language, most common language first.

    The model uses 256 KiB per language, so at most 64 MiB.
    """

    languages: tuple[str, ...]
    uses_script: np.ndarray
    log_probabilities: np.ndarray


def train_language_model(
    docs: DataFrame,
    docs_per_language: int = 5_000,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Fit script and n-gram frequencies on about `docs_per_language` full texts per language.

    Rows with a null id or language are ignored. Languages whose texts have no letters are omitted.
    """
    counts = (
        sample_by_label(docs, docs, lang, docs_per_language, doc_id, text)
        .select(F.col("label").cast("string"), "weight", "text")
        .mapInArrow(
            _count_ngrams_and_scripts,
            "label string, weight double, cell int, count long",
        )
        .groupBy("label", "cell")
        .agg((F.sum("count") * F.max("weight")).alias("count"))
        .toArrow()
    )
    labels = pc.unique(counts["label"]).sort()
    count_matrix = np.zeros((len(labels), _NUM_BUCKETS + _MARK))
    row_indices = pc.index_in(counts["label"], labels).to_numpy()
    count_matrix[row_indices, counts["cell"].to_numpy()] = counts["count"].to_numpy()

    order = np.argsort(-count_matrix[:, _NUM_BUCKETS:].sum(axis=1), kind="stable")
    ngram_counts = count_matrix[order, :_NUM_BUCKETS]
    script_counts = count_matrix[order, _NUM_BUCKETS:]
    log_probs = np.log(
        ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
        + _SMOOTHING / _NUM_BUCKETS
    )
    return LanguageModel(
        tuple(labels.take(order).to_pylist()),
        script_counts
        >= _MIN_SCRIPT_FRACTION * script_counts.sum(axis=1, keepdims=True),
        np.pad(log_probs, ((0, 0), (0, 1))).astype(np.float32),
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    switch_penalty: float = 8.0,
    text: str = "text",
) -> DataFrame:
    """Add `lang_pred`, `score` and `spans` columns, computed only from each row's full text.

    `spans` are code point ranges labelled with a language, or `und` if no language in the model
    uses their script. `lang_pred` is the model language whose spans contain the most letters, with
    ties broken in favour of the more common language. `score` is that language's fraction of the
    letters times its probability within those spans. The result is `und` with score 0 if the text
    is null or has no letters, or if the model is empty. Duplicate rows get identical results, and
    existing columns with the output names are replaced.
    """

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        split_words = _WordSplitter()
        for texts in batches:
            yield _predict_languages(model, split_words(texts), switch_penalty)

    return annotate(
        docs,
        column(text),
        _OUTPUT_SCHEMA,
        predict_batches,
        _MAX_SCORE_CELLS // max(len(model.languages), 4),
    )


def viterbi(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Return the state at each step of the highest-scoring path, for a batch of sequences.

    `scores[state, step]` contains the concatenated sequences. A path's score is the sum of its
    state scores minus `penalty` for each state change.
    """
    sequence_idx, timestep = spread(lengths)
    length_rank = np.argsort(np.argsort(-lengths, kind="stable"))
    layer_offsets = lengths_to_offsets(np.bincount(timestep))
    # Pack by timestep, longest sequence first, so active sequences are a prefix of the prior layer.
    packed_idx = layer_offsets[timestep] + length_rank[sequence_idx]
    relative_scores = np.empty_like(scores)
    relative_scores[:, packed_idx] = scores
    prev_layer = None
    for start, end in pairwise(layer_offsets.tolist()):
        layer = relative_scores[:, start:end]
        if prev_layer is not None:
            layer += np.maximum(prev_layer[:, : end - start], -penalty)
        layer -= layer.max(axis=0)
        prev_layer = layer
    relative_scores = relative_scores[:, packed_idx]

    # A new segment starts where a state trailed the previous step's best by more than the penalty.
    is_segment_start = (np.roll(relative_scores, 1, axis=1) < -penalty) | (
        timestep == 0
    )
    steps = np.arange(len(timestep), dtype=np.int32)
    segment_starts = np.maximum.accumulate(is_segment_start * steps, axis=1)
    states = np.full(len(timestep), -1)
    last_step = np.cumsum(lengths)[lengths > 0] - 1
    while len(last_step):
        best_state = relative_scores[:, last_step].argmax(axis=0)
        first_step = segment_starts[best_state, last_step]
        states[first_step] = best_state
        last_step = first_step[timestep[first_step] > 0] - 1
    return states[np.maximum.accumulate((states >= 0) * steps)]


@dataclass(frozen=True)
class _ScriptWords:
    """Words from a batch of texts. In `letters`, each word is delimited by a zero on both sides."""

    letters: np.ndarray
    start: np.ndarray
    length: np.ndarray
    script: np.ndarray
    per_text: np.ndarray


class _WordSplitter:
    """Splits lowercased texts into single-script runs, keeping combining marks with their letter."""

    def __init__(self) -> None:
        self._scripts = CodePointMapper(_get_script_id)

    def __call__(self, texts: pa.Array) -> _ScriptWords:
        lowered = pc.utf8_lower(texts).to_pylist()
        code_points = to_code_points(" ".join(["", *lowered, ""]))
        scripts = self._scripts(code_points).astype(np.uint8)
        if (is_mark := scripts == _MARK).any():
            scripts = scripts[~is_mark][np.cumsum(~is_mark, dtype=np.int32) - 1]
        boundaries = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
        is_word = scripts[boundaries[:-1]] != _NO_LETTER
        start = boundaries[:-1][is_word]
        length = np.diff(boundaries)[is_word]
        letters = np.insert(
            code_points[scripts != _NO_LETTER], lengths_to_offsets(length), 0
        ).view(np.uint32)
        text_starts = lengths_to_offsets([len(text) + 1 for text in lowered]) + 1
        words_per_text = np.diff(np.searchsorted(start, text_starts))
        start_in_text = start - np.repeat(text_starts[:-1], words_per_text)
        return _ScriptWords(
            letters, start_in_text, length, scripts[start], words_per_text
        )


def _get_script_id(character: str) -> int:
    if not character.isalpha():
        return _MARK if unicodedata.category(character).startswith("M") else _NO_LETTER
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        if any(low <= ord(character) <= high for low, high in ranges):
            return script_id
    return _OTHER_SCRIPT


def _iter_ngram_buckets(letters: np.ndarray) -> Iterator[np.ndarray]:
    """For each n, yield the hash bucket of the n-gram at every position except the last.

    N-grams that cross a word boundary get the sentinel bucket `_NUM_BUCKETS`.
    """
    size = len(letters) - 1
    padded = np.pad(letters, (0, _MAX_NGRAM_LENGTH))
    hashes = np.zeros(size, np.uint32)
    crosses_boundary = np.zeros(size, bool)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes ^= hashes >> 15
        hashes += padded[offset : offset + size] + 1
        hashes *= np.uint32(0x9E3779B1)
        if offset >= 2:
            crosses_boundary |= padded[offset - 1 : offset - 1 + size] == 0
        yield np.maximum(hashes >> (32 - _BUCKET_BITS), crosses_boundary * _NUM_BUCKETS)


def _count_ngrams_and_scripts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's counts per language: n-grams by bucket, followed by letters by script."""
    split_words = _WordSplitter()
    totals = defaultdict(lambda: np.zeros(_NUM_BUCKETS + _MARK, np.int64))
    for batch in batches:
        for label in pc.unique(batch["label"]):
            label_rows = batch.filter(pc.equal(batch["label"], label))
            counts = totals[label.as_py(), label_rows["weight"][0].as_py()]
            for words in map(split_words, iter_text_slices(label_rows["text"])):
                for buckets in _iter_ngram_buckets(words.letters):
                    counts[:_NUM_BUCKETS] += np.bincount(
                        buckets, minlength=_NUM_BUCKETS
                    )[:_NUM_BUCKETS]
                counts[_NUM_BUCKETS:] += np.bincount(
                    words.script, words.length, _MARK
                ).astype(int)
    for (label, weight), counts in totals.items():
        cells = np.flatnonzero(counts).astype(np.int32)
        keys = [pa.repeat(label, len(cells)), pa.repeat(weight, len(cells))]
        yield pa.record_batch(
            [*keys, cells, counts[cells]], ["label", "weight", "cell", "count"]
        )


def _score_words(model: LanguageModel, words: _ScriptWords) -> np.ndarray:
    """Return a `[state, word]` score matrix whose last state is `und`.

    The best state for each word scores 0, and states that do not use its script score -inf.
    """
    uses_script = np.vstack([model.uses_script, ~model.uses_script.any(axis=0)])
    is_candidate = uses_script.take(words.script, axis=1)
    scores = np.zeros(is_candidate.shape, np.float32)
    word_offsets = lengths_to_offsets(words.length + 1)
    chunk_size = 1 << 13
    for chunk_start in range(0, len(words.length), chunk_size):
        chunk = slice(chunk_start, chunk_start + chunk_size)
        offsets = word_offsets[chunk_start : chunk_start + chunk_size + 1]
        buckets = list(_iter_ngram_buckets(words.letters[offsets[0] : offsets[-1] + 1]))
        for language in np.flatnonzero(is_candidate[:-1, chunk].any(axis=1)):
            log_probs = sum(map(model.log_probabilities[language].take, buckets))
            scores[language, chunk] = (
                np.add.reduceat(log_probs, offsets[:-1] - offsets[0])
                / _MAX_NGRAM_LENGTH
            )
    script_mask = np.where(is_candidate, np.float32(0), np.float32(-np.inf))
    return (
        np.maximum(scores - (scores + script_mask).max(axis=0), -_MAX_WORD_PENALTY)
        + script_mask
    )


def _predict_languages(
    model: LanguageModel, words: _ScriptWords, penalty: float
) -> tuple:
    """Return the `lang_pred`, `score` and `spans` columns for one batch of texts."""
    labels = pa.array([*model.languages, UNDETERMINED])
    num_texts = len(words.per_text)
    undetermined_state = len(model.languages)
    scores = _score_words(model, words)
    states = viterbi(scores, words.per_text, penalty)
    text_idx = np.repeat(np.arange(num_texts), words.per_text)
    text_state_idx = text_idx * len(labels) + states

    letter_counts = np.bincount(
        text_state_idx, words.length, num_texts * len(labels)
    ).reshape(num_texts, -1)
    top_language = letter_counts[:, : max(undetermined_state, 1)].argmax(axis=1)
    predicted = np.where(words.per_text > 0, top_language, undetermined_state)
    letter_fraction = letter_counts[np.arange(num_texts), predicted] / np.maximum(
        letter_counts.sum(axis=1), 1
    )
    matching_words = np.flatnonzero(states == predicted[text_idx])
    logits = np.array(
        [
            np.bincount(text_idx[matching_words], row[matching_words], num_texts)
            for row in scores
        ]
    )
    odds = np.exp(logits - logits.max(axis=0))
    probability = odds[predicted, np.arange(num_texts)] / odds.sum(axis=0)

    first_word = np.flatnonzero(np.diff(text_state_idx, prepend=-1))
    last_word = np.flatnonzero(np.diff(text_state_idx, append=-1))
    spans = pa.StructArray.from_arrays(
        [
            words.start[first_word],
            words.start[last_word] + words.length[last_word],
            labels.take(states[first_word]),
        ],
        ["start", "end", "lang"],
    )
    score = letter_fraction * probability * (predicted != undetermined_state)
    return (
        labels.take(predicted),
        score,
        to_list_array(spans, np.bincount(text_idx[first_word], minlength=num_texts)),
    )
