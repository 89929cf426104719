"""Shingling and near-duplicate detection within a bounded batch of documents."""

import math
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from foldwise.llm.batches import EncodedWords, lengths_to_offsets

_ESTIMATE_STEPS = 1000


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold and MinHash sketch settings for near-duplicate detection.

    Sketches alone would misclassify some pairs, so they only prune candidates. A pair at the
    threshold is missed with probability below `miss_probability`, and more similar pairs are far
    less likely to be missed.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sketch_size: int = 64
    miss_probability: float = 1e-9

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, for exact integer comparisons."""
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def least_estimate(self) -> float:
        """The Jaccard estimate below which a pair is pruned, derived from the Chernoff bound."""

        def is_plausible(step: int) -> bool:
            estimate = self.threshold * step / _ESTIMATE_STEPS
            probability_pairs = (
                (estimate, self.threshold),
                (1 - estimate, max(1 - self.threshold, 1e-9)),
            )
            kl_divergence = sum(
                observed * math.log(observed / expected)
                for observed, expected in probability_pairs
                if observed
            )
            return self.sketch_size * kl_divergence < -math.log(self.miss_probability)

        first_plausible_step = bisect_left(
            range(_ESTIMATE_STEPS), True, key=is_plausible
        )
        return self.threshold * max(first_plausible_step - 1, 0) / _ESTIMATE_STEPS


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    Any prefix of a set is therefore a bottom-k sketch. Words are delimited by ASCII whitespace, and
    only ASCII letters are lowercased. A text with fewer than `shingle_size` words has one shingle,
    and a text with no words has none.
    """
    words = EncodedWords.of(pc.ascii_lower(texts))
    distinct_words = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    # Zero-pad each text to complete short shingles and stop shingles from spanning two texts.
    text_offsets = lengths_to_offsets(words.counts + shingle_size)
    padded_hashes = np.zeros(text_offsets[-1] + shingle_size, np.uint64)
    padded_hashes[np.arange(len(words.ids)) + words.text_no * shingle_size] = (
        word_hashes[words.ids]
    )
    shingle_hashes = np.zeros(text_offsets[-1], np.uint64)
    for offset in range(shingle_size):
        shingle_hashes ^= padded_hashes[offset : offset + len(shingle_hashes)]
        shingle_hashes *= np.uint64(0x9E3779B97F4A7C15)
        shingle_hashes ^= shingle_hashes >> np.uint64(29)
    shingle_counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    return [
        _sorted_unique(shingle_hashes[start : start + count].view(np.int64))
        for start, count in zip(text_offsets.tolist(), shingle_counts.tolist())
    ]


def merge_similar_clusters(
    shingle_sets: Sequence[np.ndarray],
    cluster_ids: np.ndarray,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
    similarity: SimilarityConfig,
    min_estimate: float,
) -> np.ndarray:
    """Merge the clusters of near-duplicate pairs and return the updated cluster IDs.

    Each left index is paired with every greater right index, skipping pairs already in the same
    cluster. Jaccard similarity is estimated from the union of the two sketches, and pairs that pass
    are verified on the full sets. A merged cluster takes the lowest ID.
    """
    sketch_size = similarity.sketch_size
    threshold = similarity.ratio
    set_sizes = np.array([len(shingles) for shingles in shingle_sets])
    sketches = np.full((len(shingle_sets), sketch_size), np.iinfo(np.int64).max)
    for sketch, shingles in zip(sketches, shingle_sets, strict=True):
        sketch[: len(shingles)] = shingles[:sketch_size]
    sketch_bitsets = _build_shared_bitsets(
        [shingles[:sketch_size] for shingles in shingle_sets]
    )
    full_bitsets = _build_shared_bitsets(shingle_sets)

    cluster_ids = cluster_ids.copy()
    for left_idx in left_indices:
        candidates = right_indices[
            (right_indices > left_idx)
            & (cluster_ids[right_indices] != cluster_ids[left_idx])
        ]
        if not len(candidates):
            continue
        # Two sketches contain the full union of their sets up to the smaller of their last hashes.
        hash_cutoff = np.minimum(sketches[candidates, -1], sketches[left_idx, -1])
        combined_size = np.searchsorted(shingle_sets[left_idx], hash_cutoff, "right")
        combined_size += np.minimum(
            (sketches[candidates] <= hash_cutoff[:, None]).sum(axis=1),
            set_sizes[candidates],
        )
        sketch_overlap = _intersection_sizes(sketch_bitsets, left_idx, candidates)
        candidates = candidates[
            sketch_overlap >= min_estimate * (combined_size - sketch_overlap)
        ]

        intersection_size = _intersection_sizes(full_bitsets, left_idx, candidates)
        union_size = set_sizes[left_idx] + set_sizes[candidates] - intersection_size
        matches = candidates[
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        ]
        if len(matches):
            ids_to_merge = cluster_ids[np.append(matches, left_idx)]
            cluster_ids[np.isin(cluster_ids, ids_to_merge)] = ids_to_merge.min()
    return cluster_ids


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_duplicate = values[1:] == values[:-1]
    return (
        np.delete(values, np.flatnonzero(is_duplicate))
        if is_duplicate.any()
        else values
    )


def _build_shared_bitsets(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build one bitset per set, with a bit for each value that occurs in at least two sets."""
    set_idx = np.repeat(np.arange(len(sets)), [len(values) for values in sets])
    _, value_idx, value_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = value_counts > 1
    set_idx = set_idx[is_shared[value_idx]]
    bit_idx = (np.cumsum(is_shared) - 1)[value_idx[is_shared[value_idx]]]
    bitsets = np.zeros((len(sets), np.count_nonzero(is_shared) // 64 + 1), np.uint64)
    masks = np.uint64(1) << (bit_idx % 64).astype(np.uint64)
    np.add.at(bitsets.reshape(-1), set_idx * bitsets.shape[1] + bit_idx // 64, masks)
    return bitsets


def _intersection_sizes(
    bitsets: np.ndarray, left_idx: int, right_indices: np.ndarray
) -> np.ndarray:
    return np.bitwise_count(bitsets[right_indices] & bitsets[left_idx]).sum(
        axis=1, dtype=np.int64
    )
