"""Batch scoring of new months with a saved pipeline, without refitting it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from sheafcast.functions.months import SPLITS, DateSplits
from sheafcast.models.pipelines import fit_pipeline, load_pipeline, save_pipeline
from sheafcast.operators.features import build_training_features
from sheafcast.operators.panel import repartition_by_series
from sheafcast.sources.store import OutputFolder
from sheafcast.sources.tables import read_table

_SCORED_SCHEMA = """crop string, district string, month_start date, production double,
    status string, crop_code bigint, district_code bigint, predicted double"""


def score_later_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    loaded_from: date = date(2024, 1, 1),
    splits: DateSplits = SPLITS,
    pipeline_path: str | None = None,
    features: str | None = None,
) -> DataFrame:
    """Fit and save ``linear_pipeline`` on rows loaded before ``loaded_from``, then score the full feed with it.

    If ``pipeline_path`` is given, that pipeline is used and fitting is skipped. If ``features`` is given, the feature
    table at that path is scored instead of the feed. The result is empty if the earlier rows have no training months.
    """
    if pipeline_path is None:
        pre_cutoff_df = read_table(spark, data_dir, "monthly_harvest").filter(
            col("loaded_at") < loaded_from
        )
        pipeline = fit_pipeline(
            build_training_features(repartition_by_series(pre_cutoff_df)), splits=splits
        )
        if pipeline is None:
            return spark.createDataFrame([], _SCORED_SCHEMA)
        pipeline_path = save_pipeline(
            spark, pipeline, f"{OutputFolder(spark, output_dir).path}/linear_pipeline"
        )
    if features:
        return score_features(
            pipeline_path, read_table(spark, data_dir, "feature_table", features)
        )
    feed_df = repartition_by_series(read_table(spark, data_dir, "monthly_harvest"))
    return score_features(pipeline_path, build_training_features(feed_df))


def score_features(pipeline_path: str, features_df: DataFrame) -> DataFrame:
    """Score a feature table using only the saved pipeline.

    Rows whose crop or district was not seen in training get the status 'unseen_label' and no prediction.
    """
    scored_df = load_pipeline(features_df.sparkSession, pipeline_path).transform(
        features_df.drop("status", "predicted")
    )
    return scored_df.select(StructType.fromDDL(_SCORED_SCHEMA).names)
