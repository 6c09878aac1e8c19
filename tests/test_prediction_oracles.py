"""Prediction-table jobs against DuckDB statements."""

import os

import pytest

from lapselab.plans import predictions, predictions_sql
from tests.helpers import assert_same_rows, duck

CASES = {
    "prediction_dedupe": (predictions.prediction_dedupe, predictions_sql.PREDICTION_DEDUPE),
    "latest_scores": (predictions.latest_scores, predictions_sql.LATEST_SCORES),
    "prediction_backtest_auc": (predictions.prediction_backtest_auc, predictions_sql.PREDICTION_BACKTEST_AUC),
    "threshold_confusion": (predictions.threshold_confusion, predictions_sql.THRESHOLD_CONFUSION),
    "score_lift_deciles": (predictions.score_lift_deciles, predictions_sql.SCORE_LIFT_DECILES),
    "calibration_table": (predictions.calibration_table, predictions_sql.CALIBRATION_TABLE),
    "score_drift": (predictions.score_drift, predictions_sql.SCORE_DRIFT),
    "prediction_completeness": (predictions.prediction_completeness, predictions_sql.PREDICTION_COMPLETENESS),
    "save_predictions": (predictions.save_predictions, predictions_sql.SAVE_PREDICTIONS),
    "prediction_versions": (predictions.prediction_versions, predictions_sql.PREDICTION_VERSIONS),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, folder, name):
    fn, sql = CASES[name]
    got = fn(spark, folder).collect()
    expected = duck(folder).execute(sql).fetchall()
    assert_same_rows(got, expected)
