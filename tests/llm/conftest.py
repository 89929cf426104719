"""Fixtures for the tokenizer and the edge-case corpus tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from foldwise.llm.tokens import Vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, replace_random_words, make_random_text

# Synthetic URLs, many of them intentionally malformed.
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://net/",
    "http://a.net",
    "http://a.net?x=/en/",
    "HTTP://WWW.Example.NET/en/1#top",
    "http://example.net/EN/",
    "http://notexample.net/en/",
    "http://example.com/de",
    "http://a.example.com/de/x?y#z",
    "http://example.com.evil.org/fr/",
    "http://example.net:80/en/",
    "x://ÄB.org/fr/\nmore?to=http://a.net/",
    "http://" + "a." * 5000 + "net/" + "b" * 5000,
]


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def plain_ids(vocabulary):
    """Return a reference encoder that calls the tokenizer directly and appends the EOS token id."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("odd_corpus")
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *EDGE_CASE_TEXTS[:8],
        *(make_random_text(i % 30, 20 + 9 * i) for i in range(40)),
    ]
    texts += [replace_random_words(texts[-1], 0, 2), texts[-2].upper()]
    ids = range(len(texts))
    tables = {
        "documents": {
            "doc_id": [7 * i - 50 for i in ids],
            "text": texts,
            "lang": [("en", "en", None)[i % 3] for i in ids],
            "source": [("web", "web", "Web", None, "é", "")[i % 6] for i in ids],
            "n_chars": [text and len(text) or None for text in texts],
        },
        "labels": {
            "doc_id": [-50, -43, 90],
            "quality": [0, None, 1],
            "toxic": [0, 0, None],
        },
        "pages": {"page_id": range(len(EDGE_CASE_URLS)), "url": EDGE_CASE_URLS},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)
