"""Test the persisted Spark ML pipeline of label encoder, scaler, feature list and model."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from sheafcast.models.stages import InputScaler, LabelEncoder
from sheafcast.plans.scoring import score_later_deliveries
from sheafcast.sources.store import Table
from tests.compare import assert_row_values_equal
from tests.sessions import get_executed_plan, without_broadcasts

LATER_TIMESTAMP = datetime(2024, 1, 1)


def test_stages_work_in_custom_pipeline_without_broadcast_joins(spark, tmp_path):
    encoder = LabelEncoder(inputCols=["shop"], outputCols=["code"])
    scaler = InputScaler(
        inputCols=["x", "flat", "code"],
        outputCols=["x_z", "flat_z", "n"],
        scaledCols=["x", "flat"],
    )
    Pipeline(stages=[encoder, scaler]).save(f"{tmp_path}/unfitted")
    schema = "shop string, x double, flat int"
    train_df = spark.createDataFrame(
        [("😀", 4.0, 7), ("￿", None, 7), ("a", 4.0, 7), (None, 0.0, 7)], schema
    )
    Pipeline.load(f"{tmp_path}/unfitted").fit(train_df).copy().save(
        f"{tmp_path}/fitted"
    )
    test_df = spark.createDataFrame(
        [("😀", 6.0, 9), ("￿", None, 7), ("A", 2.0, 7), (None, 2.0, 7)], schema
    )
    with without_broadcasts(spark):
        transformed_df = (
            PipelineModel.load(f"{tmp_path}/fitted")
            .transform(test_df)
            .select("shop", "code", "x_z", "flat_z", "n")
        )
        assert "Broadcast" not in get_executed_plan(transformed_df)
        unseen_label_rows = [(shop, None, 0.0, 0.0, 0.0) for shop in ("A", None)]
        assert_row_values_equal(
            transformed_df,
            ("😀", 2, 2.0, 2.0, 2.0),
            ("￿", 1, -1.0, 0.0, 1.0),
            *unseen_label_rows,
        )


def test_scoring_returns_empty_result_without_earlier_training_data(
    spark, small_sample
):
    scored_df = score_later_deliveries(
        spark, small_sample, loaded_from=date(1990, 1, 1)
    )
    assert scored_df.isEmpty() and scored_df.columns[-4:] == [
        "status",
        "crop_code",
        "district_code",
        "predicted",
    ]
