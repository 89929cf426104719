"""Helpers for building small test corpora. All text is synthetic."""

import random

from foldwise.runtime import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34 !!",
    "one two three four",
    "a b c d e a b c d e a b c d e f",
    "line\nline\n\n \nline\r\nother # * $ % & | < >\nline",
    "no\u00a0break\u2003space \x1c\x85 \x00 \U0001f600 e\u0301 İß 漢字かな",
    "  leading and  double   spaces, it's <|endoftext|> there \n\n next\n",
    "w" * 20_000,
    " ".join(f"word{i % 9973} and{i % 7}" for i in range(30_000)),
]


def make_random_text(seed, n_words, letters="abcdefghijklmnopqrstuvwxyz"):
    """Return `n_words` random words separated by spaces."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits):
    """Replace `n_edits` randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"new{rng.getrandbits(40)}"
    return " ".join(words)


def documents(spark, texts, sources=("web",), lang=None):
    """Create a documents DataFrame with ids starting at 0 and sources assigned round-robin."""
    rows = [(i, text, lang, sources[i % len(sources)]) for i, text in enumerate(texts)]
    return create_small_dataframe(spark, rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df, *names):
    """Add columns that collide with an operator's own column names, plus one that needs quoting."""
    return df.selectExpr(
        "*", "0 AS `odd.name`", *(f"'old' AS {name}" for name in names)
    )


def collect_by_id(df):
    """Collect the rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}
