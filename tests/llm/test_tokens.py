"""Test that tokenizing distinct words yields the same token IDs as tokenizing full texts."""

import os
from itertools import batched, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from foldwise.llm.tokens import Encoder, Vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\u00a0",
    "\u3000",
    "\x1c",
    "à",
    "a",
    "'s",
    "'",
    "1",
    ".",
]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "漢", "\U0001f600", "word"]


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


def encode_to_lists(encoder, texts):
    ids, offsets = encoder(pa.array(["skipped", *texts], pa.string())[1:])
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_arbitrary_texts_match_reference_tokenizer(encoder, plain_ids, texts):
    assert encode_to_lists(encoder, texts) == list(map(plain_ids, texts))


def test_edge_case_and_long_texts_match_reference_tokenizer(encoder, plain_ids):
    texts = [*EDGE_CASE_TEXTS[1:], "a" + " " * 1_100_000 + "b"]
    assert encode_to_lists(encoder, texts) == list(map(plain_ids, texts))


def test_all_characters_and_tokens_match_reference_tokenizer(
    vocabulary, encoder, plain_ids
):
    characters = [chr(code) for code in range(0x32400) if not 0xD800 <= code < 0xE000]
    texts = [
        "".join(f"a{char}'s{char}1 " for char in batch)
        for batch in batched(characters, 4096)
    ]
    texts += [token.decode(errors="ignore") for token in vocabulary.byte_pairs.ranks]
    assert encode_to_lists(encoder, texts) == list(map(plain_ids, texts))


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = Tokenizer.from_file(path).encode_batch(
        EDGE_CASE_TEXTS[1:10], add_special_tokens=False
    )
    actual = encode_to_lists(
        Encoder(Vocabulary.load(path, end_id=70_000)), EDGE_CASE_TEXTS[1:10]
    )
    assert actual == [[*encoding.ids, 70_000] for encoding in expected]
