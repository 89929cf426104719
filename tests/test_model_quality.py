"""Test each model job, with its default settings, against a logistic regression baseline."""

import json
import math
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from foldwise.exams import FEATURES
from foldwise.plans import scoring
from foldwise.plans.ingestion_sql import LINE_STATUS_SQL
from foldwise.streaming.results_sql import CLEAN_RECORDS_SQL
from tests import brute_force
from tests.brute_force import mean_log_loss, pairwise_auc
from tests.support import (
    to_sorted_pandas,
    run_sql,
    standardized,
    load_training_exams_pdf,
)

AUC_TOLERANCE = 0.06


def logistic_baseline(exams):
    labels = exams.risk.to_numpy(int)
    scores = brute_force.cross_validated_logistic(standardized(exams), labels)
    return SimpleNamespace(
        area=pairwise_auc(labels, scores),
        accuracy=((scores > 0.5) == labels).mean(),
        loss_limit=mean_log_loss(labels, scores) + 0.05 + 4 / math.sqrt(len(labels)),
    )


@pytest.fixture(scope="module")
def baseline(small_dir):
    return logistic_baseline(load_training_exams_pdf(small_dir))


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_new_deliveries_are_scored_or_quarantined(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    actual = to_sorted_pandas(
        scoring.predict_new_deliveries(spark, data_dir, tmp_path), "line_id"
    )
    lines = pd.read_parquet(f"{data_dir}/exam_lines.parquet").query("line_no != 1")
    lines = lines.sort_values("line_id").merge(
        run_sql(LINE_STATUS_SQL, data_dir), how="left"
    )
    error_masks = {
        "malformed": lines.status != "ok",
        "invalid": ~((lines.num_major_vessels < 4) & (lines.thalassemia > 0)),
        "incomplete": lines[list(FEATURES)].isna().any(axis=1),
    }
    assert list(actual.status) == list(
        np.select(list(error_masks.values()), list(error_masks), "scored")
    )
    assert (actual.score.notna() == (actual.status == "scored")).all()
    stored = pd.read_parquet(tmp_path / "scored_lines").sort_values(
        "line_id", ignore_index=True
    )
    assert stored.line_text[actual.score.isna()].equals(
        lines.line_text[actual.score.isna()]
    )

    exams = load_training_exams_pdf(data_dir)
    eval_mask = actual.score.notna() & lines.risk.isin([0, 1])
    weights = brute_force.logistic(standardized(exams), exams.risk.values)[:-1]
    baseline_auc = pairwise_auc(
        lines.risk[eval_mask], standardized(lines[eval_mask], exams) @ weights
    )
    assert (
        pairwise_auc(lines.risk[eval_mask], actual.score[eval_mask])
        >= baseline_auc - AUC_TOLERANCE
    )
