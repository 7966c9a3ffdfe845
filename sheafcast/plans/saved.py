"""Model artifacts that training jobs save to the model directory and that scoring and serving jobs load."""

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, posexplode

from sheafcast.functions.labels import GLOBAL_MODELS, matches_series_filter
from sheafcast.models.regressors import Regressor, load_regressors, regressors_to_df
from sheafcast.models.training import TrainingSet
from sheafcast.operators.answers import add_champions
from sheafcast.operators.features import (
    INPUTS,
    add_label_codes,
    assign_label_codes,
    build_scoring_features,
)
from sheafcast.operators.panel import SIDE_MEASURES, monthly_history
from sheafcast.operators.questions import prune_to_requested_series
from sheafcast.operators.series import build_series_state
from sheafcast.runtime import run_concurrently
from sheafcast.sources.store import OutputFolder
from sheafcast.sources.tables import find_table, read_table


class ModelMismatchError(ValueError):
    """Raised when a model is incompatible with the other models in the model directory."""


def save_preprocessing(output: OutputFolder, training_set: TrainingSet) -> None:
    """Save ``label_codes``, ``scaler`` and the ordered ``model_inputs``."""
    inputs_df = output.spark.range(1, numPartitions=1).select(
        posexplode(lit(INPUTS)).alias("input_pos", "feature")
    )
    tables = {
        "label_codes": training_set.codes,
        "scaler": training_set.statistics,
        "model_inputs": inputs_df,
    }
    run_concurrently(
        output.spark,
        *[partial(output.table(name).replace, df) for name, df in tables.items()],
    )


def load_other_regressors(
    output: OutputFolder, training_set: TrainingSet, model_name: str
) -> list[Regressor]:
    """Load the saved models to retain when ``model_name`` is retrained on ``training_set``.

    Each model has its own scaler, but all share one set of label codes, so different codes raise
    :class:`ModelMismatchError`.
    """
    table = output.table("global_models")
    saved_rows = table.read().select("model_name").collect() if table.exists() else []
    other_names = [name for (name,) in saved_rows if name != model_name]
    if not other_names:
        return []
    codes_df = SavedModels(output.spark, output.path).codes
    if (
        not codes_df.exceptAll(training_set.codes)
        .union(training_set.codes.exceptAll(codes_df))
        .isEmpty()
    ):
        raise ModelMismatchError(
            f"{output.path} also holds {' and '.join(other_names)}, fitted on other crops or districts."
            " Train all models together, or choose another folder."
        )
    return list(load_regressors(table.read(), other_names).values())


def save_regressors(
    output: OutputFolder, training_set: TrainingSet, models: Sequence[Regressor]
) -> dict[str, Regressor]:
    """Overwrite ``global_models`` and the preprocessing tables, then return the reloaded models.

    A copy of the label codes is stored in the same table version, so the models keep their codes even if other
    tables are overwritten or deleted.
    """
    save_preprocessing(output, training_set)
    table = output.table("global_models").replace(
        regressors_to_df(output.spark, models), {"label_codes": training_set.codes}
    )
    return load_regressors(table.read(), [model.name for model in models])


class SavedModels:
    """Loads the monthly feed from ``data_dir`` and the models from ``model_dir``, which defaults to ``data_dir``.

    If ``requests`` is given, series that no request references may be pruned.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        model_dir: str | None = None,
        requests: DataFrame | None = None,
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._model_dir = model_dir or data_dir
        self._requests = requests

    @cached_property
    def _whole_feed(self) -> DataFrame:
        return read_table(self._spark, self._data_dir, "monthly_harvest")

    @cached_property
    def feed(self) -> DataFrame:
        """The monthly feed."""
        return (
            self._whole_feed
            if self._requests is None
            else prune_to_requested_series(self._whole_feed, self._requests)
        )

    @cached_property
    def codes(self) -> DataFrame:
        """The label codes saved with the models, falling back to codes derived from the feed."""
        model_codes_df = (
            OutputFolder(self._spark, self._model_dir)
            .table("global_models")
            .companion("label_codes")
        )
        if model_codes_df is not None:
            return model_codes_df
        if find_table(self._spark, self._model_dir, "label_codes"):
            return read_table(self._spark, self._model_dir, "label_codes")
        return assign_label_codes(self._whole_feed)

    def regressors(self, names: Sequence[str] = GLOBAL_MODELS) -> dict[str, Regressor]:
        """Load the global models, keyed by name, each with its scaler and feature list."""
        return load_regressors(
            read_table(self._spark, self._model_dir, "global_models"), names
        )

    def champion_map(self) -> DataFrame:
        """Read the published mapping from each series to its champion global model."""
        return read_table(self._spark, self._model_dir, "champion_map")

    def forecasters(self) -> DataFrame:
        """Read the saved per-series forecasters."""
        return read_table(self._spark, self._model_dir, "series_models")

    def scorable_months(
        self,
        crops: Sequence[str] = (),
        districts: Sequence[str] = (),
        extra_df: DataFrame | None = None,
    ) -> DataFrame:
        """Build evaluation features for the series that have label codes, optionally filtered by crop and district."""
        return add_label_codes(
            build_scoring_features(
                self.feed.filter(matches_series_filter(crops, districts)), extra_df
            ),
            self.codes,
        )

    def coded_series(self) -> DataFrame:
        """Build the state of every series that the global models have label codes for."""
        return add_label_codes(
            build_series_state(monthly_history(self.feed, *SIDE_MEASURES)), self.codes
        )

    def served_series(self) -> DataFrame:
        """Return :meth:`coded_series` with each series' champion model added."""
        return add_champions(self.coded_series(), self.champion_map())
