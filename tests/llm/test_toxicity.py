"""Test lexicon matching and learning. The insults and their obfuscations are synthetic."""

import math
import random
from collections import Counter
from pathlib import Path

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.llm import jobs
from foldwise.llm.lexicon import ENGLISH_ABUSE_LEXICON, Lexicon, LexiconMatcher
from foldwise.llm.toxicity import TOXICITY_THRESHOLD, learn_lexicon, score_toxicity
from foldwise.runtime import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import to_sorted_pandas

ENGLISH_MATCHER = LexiconMatcher(ENGLISH_ABUSE_LEXICON)
SMALL_LEXICON = Lexicon({"ab": 1, "ab b": 1, "ba*": 1}, ["b ab", "ba ba"])
SMALL_MATCHER = LexiconMatcher(SMALL_LEXICON)


@pytest.mark.parametrize(
    ("text", "term"),
    [
        ("IDIOTS!", "idiot*"),
        ("1d10t", "idiot*"),
        ("id!ot", "idiot*"),
        ("ídiót", "idiot*"),
        ("id\u200bio\u00adt", "idiot*"),
        ("m\u043er\u03bfn", "moron*"),
        ("ｍｏｒｏｎ", "moron*"),
        ("\U0001d426oron", "moron*"),
        ("1o$3r", "loser"),
        ("(tr@sh)", "trash"),
        ("scum$$$", "scum"),
        ("worthle55", "worthless"),
        ("shut,\n  UP", "shut up"),
    ],
)
def test_matches_obfuscated_terms(text, term):
    assert ENGLISH_MATCHER(f"you {text} there")[1] == {term: 1}


@pytest.mark.parametrize(
    "text",
    ["closer", "oxymoron", "7745 5318008", "the trash can", "p0nd scum", "ioser"],
)
def test_ignores_benign_words_and_exception_phrases(text):
    assert not ENGLISH_MATCHER(text)[1]


def test_exception_suppresses_only_matches_within_its_span():
    assert ENGLISH_MATCHER("trash trash can scum pond scum scum")[1] == {
        "trash": 1,
        "scum": 2,
    }


def test_accented_term_does_not_match_unaccented_text():
    assert LexiconMatcher(Lexicon({"año": 1}))("ano AÑO an\u0303o")[1] == {"año": 2}


@settings(deadline=None)
@given(st.lists(st.sampled_from(["a", "b", "ab", "ba", "bab"]), max_size=12))
def test_matcher_agrees_with_brute_force_search(words):
    def find_spans(phrase):
        size = len(phrase.split())
        for start in range(len(words) - size + 1):
            ngram = " ".join(words[start : start + size])
            if (
                ngram.startswith(phrase[:-1])
                if phrase.endswith("*")
                else ngram == phrase
            ):
                yield set(range(start, start + size))

    exception_spans = [
        span for phrase in SMALL_LEXICON.exceptions for span in find_spans(phrase)
    ]
    expected = Counter(
        term
        for term in SMALL_LEXICON.weights
        for span in find_spans(term)
        if not any(span <= exception_span for exception_span in exception_spans)
    )
    assert SMALL_MATCHER(" ".join(words)) == (len(words), expected)


def test_score_decreases_with_length_and_is_minimal_for_edge_cases(spark):
    insult = "you stupid idiot"
    texts = [insult, f"{insult} {make_random_text(0, 2000)}", insult, *EDGE_CASE_TEXTS]
    docs_df = with_conflicting_columns(documents(spark, texts), "score", "matches")
    scored = collect_by_id(score_toxicity(docs_df))
    assert scored[0].score == pytest.approx(
        1 / (1 + math.exp(4 - (45 + 28) / math.sqrt(53)))
    )
    assert scored[1].score < TOXICITY_THRESHOLD < scored[0].score == scored[2].score
    for i in range(3, len(texts)):
        assert (
            scored[i].score == pytest.approx(1 / (1 + math.exp(4)))
            and not scored[i].matches
        )
    assert score_toxicity(documents(spark, [])).count() == 0
    assert score_toxicity(docs_df, Lexicon({})).filter("size(matches) > 0").count() == 0


def test_learn_lexicon_adds_new_stem_and_downweights_benign_term(spark):
    rng = random.Random(0)
    toxic_flags = [i % 5 == 0 for i in range(300)]
    texts = [
        f"{make_random_text(i, 60)} garbage"
        + f" zork{rng.choice('aeiou')}{i}x zork{i}" * is_toxic
        for i, is_toxic in enumerate(toxic_flags)
    ]
    rows = [
        *enumerate(map(int, toxic_flags)),
        (1, 0),
        (None, 1),
        (2, None),
        (3, 7),
        (999, 1),
    ]
    labels_df = create_small_dataframe(spark, rows, "doc_id long, toxic int")
    lexicon = learn_lexicon(documents(spark, texts), labels_df)
    held_out_texts = [
        f"{make_random_text(901, 60)} z0rkish zorked",
        "garbage",
        "you stupid idiot",
    ]
    scored = to_sorted_pandas(
        score_toxicity(documents(spark, held_out_texts), lexicon), "doc_id"
    )
    assert scored.score[0] > TOXICITY_THRESHOLD > scored.score[1]
    assert scored.score[2] > scored.score[1]


@pytest.mark.parametrize("rows", [[], [(0, 1), (1, 1)]])
def test_lexicon_is_unchanged_without_both_classes(spark, rows):
    labels_df = create_small_dataframe(spark, rows, "doc_id long, toxic int")
    assert (
        learn_lexicon(documents(spark, EDGE_CASE_TEXTS[:4]), labels_df)
        == ENGLISH_ABUSE_LEXICON
    )


def test_held_out_precision_and_recall(spark, small_dir):
    data_dir = Path(small_dir).with_name("sf0.1")
    scored = to_sorted_pandas(jobs.document_toxicity(spark, str(data_dir)))
    scored = scored.merge(pd.read_parquet(data_dir / "labels.parquet")).query(
        "held_out"
    )
    assert scored.toxic[scored.predicted == 1].mean() > 0.95
    assert scored.predicted[scored.toxic == 1].mean() > 0.9
