"""Test prediction log updates on small synthetic datasets with hand-computable predictions."""

import re
from datetime import date, datetime
from math import inf

import pytest

from sheafcast.functions.labels import ADDITIVE, GLOBAL_MODELS
from sheafcast.operators.ordering import find_unused_id_range, add_staged_row_numbers
from sheafcast.plans.logged_errors import align_predictions, prediction_error_metrics
from sheafcast.runtime import stage
from sheafcast.streaming.monitors import stream_error_monitor
from tests.tables import new_id, write_tables

JAN, FEB, MAR = (date(2022, month, 1) for month in (1, 2, 3))
RED_SERIES_KEY = ("Red", "Hill")
# Each global model predicts a constant: 1, 2 and 3.
UNUSED_INPUT = {"feature": "yr", "center": 0.0, "spread": 1.0, "weight": 0.0}
CONSTANT_MODELS = [
    {"model_name": name, "intercept": value, "inputs": [UNUSED_INPUT], "trees": []}
    for value, name in enumerate(GLOBAL_MODELS, 1)
]


def make_forecaster_row(
    series_key, trained_through, model_name=ADDITIVE, **overrides
) -> dict:
    """Build a forecaster row that, by default, predicts 10 times the horizon in months."""
    array_fields = dict.fromkeys(
        ["harmonics", "ar", "past_values", "ma", "past_errors"], []
    )
    metadata = {
        "series_key": series_key,
        "model_name": model_name,
        "trained_through": trained_through,
    }
    return metadata | {"intercept": 0.0, "slope": 10.0} | array_fields | overrides


def make_log_row(
    model, month, actual, predicted, logged_at=datetime(2026, 1, 1)
) -> dict:
    key = {
        "log_id": new_id(),
        "crop": "Red",
        "district": "Hill",
        "month_start": month,
        "model_name": model,
    }
    return key | {"actual": actual, "predicted": predicted, "logged_at": logged_at}


def write_data_dir(path, feed, log=(), forecasters=()) -> str:
    model_tables = {"global_models": CONSTANT_MODELS, "series_models": forecasters}
    return write_tables(
        path / "data", monthly_harvest=feed, prediction_log=log, **model_tables
    )


@pytest.mark.parametrize(
    ("taken", "first"),
    [([], 1), ([-7], 1), ([4, 9], 10), ([2**63 - 1], 1), ([1, 6, 10, 2**63 - 2], 7)],
)
def test_unused_id_range_does_not_overflow(spark, taken, first):
    assert (
        find_unused_id_range(
            spark.createDataFrame([(used_id,) for used_id in taken], "id long"), "id", 3
        )
        == first
    )


def test_staged_row_numbers_are_contiguous_across_files(spark):
    numbered_rows = add_staged_row_numbers(
        stage(spark.range(0, 100, 1, 7), "numbers"), "number", start=5
    ).collect()
    assert sorted(row.number for row in numbered_rows) == list(range(5, 105))
    assert sorted(row.id for row in numbered_rows) == list(range(100))
    assert add_staged_row_numbers(stage(spark.range(0), "numbers"), "number").isEmpty()
