"""Serialization of global models and column expressions for scoring them.

Linear, random forest and gradient-boosted models share one format and one table, which also stores their scaling
parameters and ordered inputs. The same code therefore scores models trained here and models trained externally.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, greatest, lit, when
from pyspark.sql.pandas.types import to_arrow_schema

from sheafcast.functions.labels import GLOBAL_MODELS
from sheafcast.models.tree_sql import sum_of_trees
from sheafcast.models.trees import Ensemble, Tree, merge_trees_with_same_splits
from sheafcast.sources.schemas import get_schema

COMPILED_NODES_SETTING = "spark.sheafcast.compiledTreeNodes"
_DEFAULT_COMPILED_NODES = 8000

# Maps a batch of unscaled inputs, keyed by feature name, to predictions.
Predictor = Callable[[Mapping[str, np.ndarray]], np.ndarray]


class Input(NamedTuple):
    """A model input: its column name, standardization parameters and linear weight."""

    feature: str
    center: float = 0.0
    spread: float = 1.0
    weight: float = 0.0


@dataclass(frozen=True)
class Regressor:
    """A model that predicts the sum of an intercept, the weighted standardized inputs and one leaf value per tree."""

    name: str
    intercept: float
    inputs: Sequence[Input]
    trees: Sequence[Tree] = ()

    def predictor(self) -> Predictor:
        """Return a lightweight prediction function that can be serialized to executors."""
        intercept = self.intercept
        inputs = self.inputs
        ensemble = Ensemble(self.trees)

        def predict(columns: Mapping[str, np.ndarray]) -> np.ndarray:
            scaled = np.stack(
                [(columns[spec.feature] - spec.center) / spec.spread for spec in inputs]
            )
            linear = sum(
                spec.weight * values
                for spec, values in zip(inputs, scaled)
                if spec.weight
            )
            return intercept + linear + ensemble.predict(scaled)

        return predict


def regressors_to_df(spark: SparkSession, models: Iterable[Regressor]) -> DataFrame:
    """Convert the models to a DataFrame with the ``global_models`` schema."""
    rows = [
        {
            "model_name": model.name,
            "intercept": model.intercept,
            "inputs": [spec._asdict() for spec in model.inputs],
            "trees": [tree.to_nodes() for tree in model.trees],
        }
        for model in models
    ]
    schema = get_schema("global_models")
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    ).coalesce(1)


def load_regressors(
    models_df: DataFrame, names: Sequence[str] = GLOBAL_MODELS
) -> dict[str, Regressor]:
    """Collect the named models from a ``global_models`` table. Model size is independent of data volume."""
    rows_by_name = {
        row["model_name"]: row
        for row in models_df.where(col("model_name").isin(*names)).toArrow().to_pylist()
    }
    missing_names = [name for name in names if name not in rows_by_name]
    if missing_names:
        raise LookupError(f"No saved model is called {', '.join(missing_names)}.")
    return {
        name: Regressor(
            name,
            rows_by_name[name]["intercept"],
            [Input(**spec) for spec in rows_by_name[name]["inputs"]],
            [Tree.from_nodes(nodes) for nodes in rows_by_name[name]["trees"]],
        )
        for name in names
    }


def rename_inputs(model: Regressor, column_mapping: Mapping[str, str]) -> Regressor:
    """Return a copy of the model with its input columns renamed according to ``column_mapping``."""
    return replace(
        model,
        inputs=[
            spec._replace(feature=column_mapping.get(spec.feature, spec.feature))
            for spec in model.inputs
        ],
    )


def prediction_column(model: Regressor, only_where: Column | None = None) -> Column:
    """Build the model's unclamped prediction from the unscaled input columns, treating null inputs as 0.

    The expression runs in the JVM. Planning time grows with the number of tree nodes, so a model with more nodes
    than ``spark.sheafcast.compiledTreeNodes`` falls back to an Arrow UDF that gives the same result.
    Rows that do not match ``only_where`` are skipped and return null.
    """
    should_score = lit(True) if only_where is None else only_where.eqNullSafe(True)
    trees = merge_trees_with_same_splits(model.trees)
    max_nodes = int(
        SparkSession.active().conf.get(
            COMPILED_NODES_SETTING, str(_DEFAULT_COMPILED_NODES)
        )
    )
    if sum(len(tree.input_pos) for tree in trees) > max_nodes:
        return _predict_with_arrow_udf(model, should_score)
    weighted_inputs = (spec for spec in model.inputs if spec.weight)
    terms = [
        f"{spec.weight}D * ((coalesce(`{spec.feature}`, 0) - {spec.center}D) / {spec.spread}D)"
        for spec in weighted_inputs
    ]
    prediction = expr(" + ".join([f"{model.intercept}D", *terms]))
    if trees:
        features, centers, scales, _ = zip(*model.inputs)
        prediction += sum_of_trees(trees, features, np.array(centers), np.array(scales))
    return when(should_score, prediction)


def _predict_with_arrow_udf(model: Regressor, should_score: Column) -> Column:
    predict = model.predictor()
    feature_names = [spec.feature for spec in model.inputs]

    @arrow_udf("double")
    def apply_trees(score_flags: pa.Array, *inputs: pa.Array) -> pa.Array:
        row_mask = score_flags.to_numpy(zero_copy_only=False)
        predictions = np.zeros(len(row_mask))
        predictions[row_mask] = predict(
            {
                name: array.fill_null(0).to_numpy()[row_mask]
                for name, array in zip(feature_names, inputs)
            }
        )
        return pa.array(predictions, mask=~row_mask)

    return apply_trees(should_score, *feature_names)


def forecast_by_model_name(models: Mapping[str, Regressor]) -> Column:
    """Return the prediction of the model selected by each row's ``model_name``, floored at 0."""
    prediction_cols = [
        prediction_column(model, col("model_name") == name)
        for name, model in models.items()
    ]
    return greatest(*prediction_cols, lit(0.0))


def predict_with_each_model(
    df: DataFrame, models: Mapping[str, Regressor], keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per input row and model, with ``keep_cols``, ``actual`` production, ``model_name`` and ``predicted``."""
    prediction_cols = [
        prediction_column(model).alias(name) for name, model in models.items()
    ]
    scored_df = df.select(
        *keep_cols, col("production").alias("actual"), *prediction_cols
    )
    return scored_df.unpivot(
        [*keep_cols, "actual"], list(models), "model_name", "predicted"
    )
