"""Package a global model and its preprocessing as a standard ``PipelineModel``.

The stages are the label encoder, scaler, vector assembler, regressor and a final step that flags unseen labels.
Batch and streaming scoring both need only ``PipelineModel.load(path).transform(features)``, which runs in
the JVM.
"""

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from sheafcast.filesystem import glob_paths, write_text
from sheafcast.functions.labels import SERIES_KEYS
from sheafcast.functions.months import SPLITS, DateSplits
from sheafcast.models.stages import InputScaler, LabelEncoder
from sheafcast.models.training import linear_learner
from sheafcast.operators.features import CODE_COLUMNS, INPUTS, SCALED_INPUTS
from sheafcast.runtime import stage
from sheafcast.sources.versions import VersionLog

_PREPARED_INPUTS = [f"input_{name}" for name in INPUTS]
_HAS_KNOWN_LABELS = " AND ".join(f"{code_col} IS NOT NULL" for code_col in CODE_COLUMNS)
_FLAG_UNSEEN_LABELS_SQL = f"""
    SELECT * EXCEPT ({", ".join(_PREPARED_INPUTS)}, features, prediction),
           if({_HAS_KNOWN_LABELS}, 'ok', 'unseen_label') AS status, if({_HAS_KNOWN_LABELS}, prediction, NULL) AS predicted
    FROM __THIS__"""


def fit_pipeline(
    features_df: DataFrame,
    estimator: Estimator | None = None,
    splits: DateSplits = SPLITS,
) -> PipelineModel | None:
    """Fit the label encoder on the full feature table, and the scaler and regressor on the training split.

    ``estimator`` is an MLlib regressor for ``production`` and defaults to least squares. The pipeline adds both
    label codes, ``status`` and the unclamped ``predicted`` value, which is null when the status is 'unseen_label'.
    Returns None if the training split is empty.
    """
    staged_df = stage(features_df, "pipeline-features")
    train_df = staged_df.filter(splits.of() == "train")
    if train_df.isEmpty():
        return None
    encoder = LabelEncoder(inputCols=SERIES_KEYS, outputCols=CODE_COLUMNS).fit(
        staged_df
    )
    encoded_df = encoder.transform(train_df)
    scaler = InputScaler(
        inputCols=INPUTS, outputCols=_PREPARED_INPUTS, scaledCols=SCALED_INPUTS
    ).fit(encoded_df)
    assembler = VectorAssembler(inputCols=_PREPARED_INPUTS, outputCol="features")
    regressor = (estimator or linear_learner()).fit(
        assembler.transform(scaler.transform(encoded_df))
    )
    return PipelineModel(
        [
            encoder,
            scaler,
            assembler,
            regressor,
            SQLTransformer(statement=_FLAG_UNSEEN_LABELS_SQL),
        ]
    )


def save_pipeline(spark: SparkSession, pipeline: PipelineModel, folder: str) -> str:
    """Save the pipeline as a new version in ``folder`` and return its path. Earlier versions remain usable."""
    version_log = VersionLog(spark, folder)
    path = version_log.next_path("full")
    pipeline.save(path)
    write_text(spark, f"{path}/_SUCCESS", "")
    version_log.update_pointer()
    return path


def load_pipeline(spark: SparkSession, path: str) -> PipelineModel:
    """Load the pipeline at ``path``, or the latest committed version if ``path`` is a versioned directory."""
    model_path = next(
        (version.path for version in VersionLog(spark, path).live()), path
    )
    if not glob_paths(spark, model_path, "metadata"):
        raise FileNotFoundError(f"{path} holds no saved pipeline.")
    return PipelineModel.load(model_path)
