"""Encode texts as token IDs using a Hugging Face `tokenizers` JSON file."""

import json
import os
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from foldwise.llm.batches import (
    BATCH_BYTES,
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    get_bytes_and_offsets,
)

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
# Bytes of text tokenized at a time. Each distinct word in a slice is tokenized only once.
TOKENIZE_SLICE_BYTES = BATCH_BYTES

# Pre-tokenization pattern that a byte-level tokenizer applies before BPE merges.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_WORDS_PER_CALL = 256
_MAX_WHITESPACE_CODE_POINT = 0x3000


class BpeVocabulary(NamedTuple):
    """A byte-level BPE vocabulary whose token IDs follow merge order, plus its added tokens."""

    ranks: dict[bytes, int]
    added: dict[str, int]


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer shipped to executors, and the EOS token ID that ends each document."""

    definition: str
    byte_pairs: BpeVocabulary | None
    end_id: int
    dtype: str

    @classmethod
    def load(cls, path: str | None = None, end_id: int = 1) -> Self:
        """Load a tokenizer JSON file, defaulting to `DEFAULT_TOKENIZER_FILE` in $TOKENIZER_DIR."""
        tokenizer_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        tokenizer = Tokenizer.from_file(str(tokenizer_path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        definition = tokenizer.to_str()
        dtype = (
            "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
        )
        return cls(
            definition, _parse_bpe_vocabulary(json.loads(definition)), end_id, dtype
        )


class Encoder:
    """Encode each text as the tokenizer would, and append the EOS token.

    For a plain byte-level BPE vocabulary, only the distinct words are encoded, using `tiktoken`.
    This produces the same IDs in a sixth of the time. Other tokenizers encode the full texts.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._merger = None
        if vocabulary.byte_pairs:
            ranks, added_tokens = vocabulary.byte_pairs
            self._merger = tiktoken.Encoding(
                "own",
                pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens=added_tokens,
            )
            byte_lengths = [
                *map(len, ranks),
                *(len(token.encode()) for token in added_tokens),
            ]
            self._token_bytes = np.bincount(
                [*ranks.values(), *added_tokens.values()], byte_lengths
            ).astype(int)
        whitespace_chars = filter(
            str.isspace, map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1))
        )
        self._may_end_space = np.isin(
            np.arange(256), [char.encode()[-1] for char in whitespace_chars]
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        token_ids, offsets = (
            self._encode_by_words(texts) if self._merger else self._encode(texts)
        )
        return np.insert(
            token_ids, offsets[1:], self._vocabulary.end_id
        ), offsets + np.arange(len(offsets))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._vocabulary.definition)

    def _ids(self, text: str) -> np.ndarray:
        if self._merger:
            # tiktoken's regex engine fails on about a million consecutive whitespace characters.
            with suppress(ValueError):
                return self._merger.encode_to_numpy(text, allowed_special="all")
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = list(map(self._ids, texts.to_pylist()))
        token_ids = np.concatenate(
            [np.empty(0, np.uint32), *ids_per_text], dtype=self._vocabulary.dtype
        )
        return token_ids, lengths_to_offsets([len(ids) for ids in ids_per_text])

    def _is_seam(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of byte offsets (0 to `len(data)`) that are safe word boundaries.

        A boundary is a space or newline that follows a byte that cannot end a whitespace character.
        A byte-level tokenizer never merges across one.
        """
        is_space = (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space & ~self._may_end_space[data[:-1]]
        return is_boundary

    def _encode_by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = self._is_seam(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids_per_word = self._encode_words(words.dictionary).take(words.indices)
        token_offsets = ids_per_word.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return ids_per_word.values.to_numpy(), token_offsets.astype(np.int64)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token IDs of each word.

        Words separated by a safe boundary are batched into one tokenizer call, and the resulting
        tokens are mapped back to words by byte offset.
        """
        data, word_offsets = get_bytes_and_offsets(words)
        is_batch_start = ~self._is_seam(data)[word_offsets] | (
            np.arange(len(word_offsets)) % _WORDS_PER_CALL == 0
        )
        token_ids, _ = self._encode(
            to_binary_array(data, word_offsets[is_batch_start]).cast(pa.large_string())
        )
        return to_list_array(
            token_ids,
            np.diff(
                np.searchsorted(
                    lengths_to_offsets(self._token_bytes[token_ids]), word_offsets
                )
            ),
        )


def _parse_bpe_vocabulary(definition: dict) -> BpeVocabulary | None:
    """Return the vocabulary keyed by bytes, or None if the tokenizer is not plain byte-level BPE."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    model = definition["model"]
    unsupported_options = ("dropout", "end_of_word_suffix", "continuing_subword_prefix")
    is_plain_bpe = (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(model[option] for option in unsupported_options)
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(
            character.isspace()
            for token in added_tokens
            for character in token["content"]
        )
    )
    if not is_plain_bpe:
        return None
    # The file stores printable bytes as is and maps the rest to consecutive code points from U+0100.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)).difference(printable))
    code_point_to_byte = dict(zip(printable, printable)) | dict(
        enumerate(non_printable, 256)
    )
    tokens = [*map(chr, code_point_to_byte), *map("".join, model["merges"])]
    token_ids = [model["vocab"].get(token) for token in tokens]
    if None in token_ids or token_ids[256:] != sorted(set(token_ids[256:])):
        return None
    ranks = {
        token.translate(code_point_to_byte).encode("latin-1"): rank
        for token, rank in zip(tokens, token_ids)
    }
    return BpeVocabulary(
        ranks, {token["content"]: token["id"] for token in added_tokens}
    )
