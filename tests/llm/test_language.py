"""Test language identification: Viterbi decoding, spans, script fallback and held-out accuracy."""

from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from foldwise.llm import jobs
from foldwise.llm.language import identify_languages, train_language_model, viterbi
from foldwise.llm.sampling import sample_by_label
from foldwise.runtime import create_small_dataframe
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, to_sorted_pandas

# Synthetic languages, distinguishable by their alphabets.
ALPHABETS = {"aa": "abcdefgeo", "zz": "rstuvwzeo", "ru": "абвгдежзи"}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (100 * lang_index + i, make_random_text(i, 40, letters), lang, None)
        for lang_index, (lang, letters) in enumerate(ALPHABETS.items())
        for i in range(30 - lang_index)
    ]
    invalid_rows = [
        (900, None, "aa", None),
        (901, "1 2", "nn", None),
        (None, "q", "qq", None),
    ]
    return create_small_dataframe(
        spark, [*rows, *invalid_rows, (902, "q", None, None)], DOCUMENT_SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled)


@pytest.mark.parametrize("penalty", [0.0, 0.7, 3.0])
def test_viterbi_matches_exhaustive_search(penalty):
    lengths = np.array([3, 0, 7, 1, 7, 5, 0])
    scores = np.random.default_rng(1).normal(size=(3, lengths.sum()))
    scores[0, ::4] = -np.inf
    paths = np.split(viterbi(scores, lengths, penalty), np.cumsum(lengths)[:-1])
    for doc_scores, path in zip(
        np.split(scores, np.cumsum(lengths)[:-1], axis=1), paths, strict=True
    ):

        def score_path(states):
            n_switches = np.count_nonzero(np.diff(states))
            return sum(doc_scores[states, range(len(states))]) - penalty * n_switches

        if len(path):
            best_score = max(map(score_path, product(range(3), repeat=len(path))))
            assert score_path(path) == pytest.approx(best_score)


def test_training_skips_invalid_rows_and_orders_languages_by_frequency(model):
    assert model.languages == ("aa", "zz", "ru")


def test_splits_mixed_text_into_spans_but_ignores_single_foreign_word(spark, model):
    aa_text, zz_text, ru_text = (
        make_random_text(77, n, ALPHABETS[lang])
        for lang, n in zip(ALPHABETS, (30, 9, 2))
    )
    mixed_text = f"\U0001f600 {aa_text.upper()}, {zz_text}. {ru_text}!"
    noisy_text = f"{aa_text} rstuv {aa_text}"
    actual = collect_by_id(
        identify_languages(documents(spark, [mixed_text, noisy_text]), model)
    )
    spans = [(span.lang, mixed_text[span.start : span.end]) for span in actual[0].spans]
    assert spans == [("aa", aa_text.upper()), ("zz", zz_text), ("ru", ru_text)]
    aa_fraction = sum(map(str.isalpha, aa_text)) / sum(map(str.isalpha, mixed_text))
    assert (actual[0].lang_pred, actual[0].score) == ("aa", pytest.approx(aa_fraction))
    assert [tuple(span) for span in actual[1].spans] == [(0, len(noisy_text), "aa")]


def test_falls_back_to_script_for_unseen_letters(spark, model):
    actual = collect_by_id(
        identify_languages(documents(spark, ["юя щэ", "λόγος"]), model)
    )
    assert (actual[0].lang_pred, actual[0].score) == ("ru", 1.0)
    assert (actual[1].lang_pred, actual[1].score, actual[1].spans[0].lang) == (
        "aa",
        0.0,
        "und",
    )


def test_handles_edge_case_rows_without_shuffle(spark, model):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2), "Score", "spans"
    )
    predictions_df = identify_languages(docs, model)
    assert "Exchange" not in get_executed_plan(predictions_df)
    assert predictions_df.columns[4:] == ["odd.name", "lang_pred", "score", "spans"]
    actual = collect_by_id(predictions_df)
    for i, text in enumerate(EDGE_CASE_TEXTS):
        assert (actual[i].lang_pred == "und") == (not any(map(str.isalpha, text or "")))
        assert (
            0 <= actual[i].score <= 1
            and actual[i][1:] == actual[i + len(EDGE_CASE_TEXTS)][1:]
        )


def test_handles_empty_input_and_text_without_letters(spark, model):
    empty_model = train_language_model(documents(spark, []))
    assert identify_languages(documents(spark, []), model).count() == 0
    for texts, language_model in ((["word", None], empty_model), (["1", None], model)):
        predictions_df = identify_languages(
            documents(spark, texts), language_model
        ).select("lang_pred", "score")
        assert predictions_df.collect() == [("und", 0.0)] * 2


def test_held_out_rows_do_not_leak_into_model(labelled):
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    mislabelled_df = labelled.withColumn(
        "lang", F.when(is_held_out, "xx").otherwise(F.col("lang"))
    )
    expected, actual = map(
        jobs.corpus_language_model, (labelled, mislabelled_df.repartition(5))
    )
    assert expected.languages == actual.languages
    np.testing.assert_array_equal(expected.log_probabilities, actual.log_probabilities)


def test_sampling_downsamples_frequent_labels_and_keeps_all_rare_rows(spark):
    docs = spark.range(5000).selectExpr(
        "id", "'t' AS body", "IF(id < 20, 'rare', 'hot') AS kind"
    )
    sample = to_sorted_pandas(sample_by_label(docs, docs, "kind", 200, "id", "body"))
    sizes = sample.label.value_counts()
    weights = sample.groupby("label").weight.max()
    assert sizes["rare"] == 20 and 150 < sizes["hot"] < 250
    assert (weights["rare"], weights["hot"]) == (1, 4980 / 200)


def test_held_out_accuracy(spark, small_dir):
    predictions = to_sorted_pandas(jobs.document_languages(spark, small_dir))
    predictions = predictions.merge(pd.read_parquet(f"{small_dir}/documents.parquet"))
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() > 0.95
