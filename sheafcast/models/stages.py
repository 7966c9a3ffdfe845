"""Feature preprocessing stages for Spark ML that any ``Pipeline`` can fit, save and load."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, zeroifnull

from sheafcast.operators.features import Scaler, compute_scaler_statistics, index_labels
from sheafcast.operators.joins import join_lookup
from sheafcast.sources.schemas import require_columns


class _ColumnwiseStage(
    HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Base class for stages that produce one output column per input column."""

    def _column_pairs(self, dataset: DataFrame) -> list[tuple[str, str]]:
        require_columns(
            dataset.columns, self.getInputCols(), f"The input of {type(self).__name__}"
        )
        return list(zip(self.getInputCols(), self.getOutputCols(), strict=True))


class LabelEncoder(Estimator, _ColumnwiseStage):
    """Assigns zero-based codes to the distinct labels of each input column, in code point order.

    Unlike ``StringIndexer``, it stores labels in a DataFrame rather than on the driver, so cardinality is unlimited.
    """

    def __init__(
        self, *, inputCols: Sequence[str] = (), outputCols: Sequence[str] = ()
    ):
        super().__init__()
        self._set(inputCols=inputCols, outputCols=outputCols)

    def _fit(self, dataset: DataFrame) -> "LabelCoderModel":
        input_cols = [input_col for input_col, _ in self._column_pairs(dataset)]
        return self._copyValues(LabelCoderModel(index_labels(dataset, input_cols)))


class LabelCoderModel(Model, _ColumnwiseStage):
    """Left-joins label codes from ``codes`` (kind, label, code). Rows with null or unseen labels get a null code."""

    def __init__(self, codes: DataFrame | None = None):
        super().__init__()
        self.codes = codes

    def _transform(self, dataset: DataFrame) -> DataFrame:
        base_df = dataset.drop(*self.getOutputCols())
        encoded_df = base_df
        for input_col, output_col in self._column_pairs(dataset):
            lookup_df = (
                self.codes.filter(col("kind") == input_col)
                .select("label", "code")
                .toDF(input_col, output_col)
            )
            encoded_df = join_lookup(
                encoded_df, lookup_df, [input_col], struct(*self.getInputCols()), "left"
            )
        return encoded_df.select(
            *[f"`{name}`" for name in base_df.columns], *self.getOutputCols()
        )

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the codes as Parquet alongside the params."""
        return _LabelEncoderModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader whose loaded model reads its codes lazily from the saved files."""
        return _LabelEncoderModelReader(cls)


class _LabelEncoderModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.codes.write.parquet(f"{path}/data")


class _LabelEncoderModelReader(DefaultParamsReader):
    def load(self, path: str) -> LabelCoderModel:
        model = super().load(path)
        model.codes = self.sparkSession.read.parquet(f"{path}/data")
        return model


class InputScaler(Estimator, _ColumnwiseStage):
    """Computes the mean and population standard deviation of ``scaledCols``; other inputs are left unscaled.

    Constant inputs get a scale of 1. ``StandardScaler`` would zero them out, and uses the sample standard deviation.
    """

    scaledCols = Param(
        Params._dummy(),
        "scaledCols",
        "the inputs to standardise",
        TypeConverters.toListString,
    )

    def __init__(
        self,
        *,
        inputCols: Sequence[str] = (),
        outputCols: Sequence[str] = (),
        scaledCols: Sequence[str] = (),
    ):
        super().__init__()
        self._set(inputCols=inputCols, outputCols=outputCols, scaledCols=scaledCols)

    def _fit(self, dataset: DataFrame) -> "InputScalerModel":
        input_cols = [input_col for input_col, _ in self._column_pairs(dataset)]
        scaled_cols = self.getOrDefault(self.scaledCols)
        scaler = (
            Scaler.from_statistics(
                compute_scaler_statistics(dataset.fillna(0, scaled_cols), scaled_cols)
            )
            if scaled_cols
            else Scaler({})
        )
        centers, scales = zip(*map(scaler.of, input_cols))
        return self._copyValues(InputScalerModel())._set(
            centers=centers, spreads=scales
        )


class InputScalerModel(Model, _ColumnwiseStage):
    """Adds a standardized column, ``(value - center) / spread``, for each input, treating nulls as 0."""

    centers = Param(
        Params._dummy(),
        "centers",
        "what is taken off each input",
        TypeConverters.toListFloat,
    )
    spreads = Param(
        Params._dummy(),
        "spreads",
        "what each input is divided by",
        TypeConverters.toListFloat,
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        column_params = zip(
            self._column_pairs(dataset),
            self.getOrDefault(self.centers),
            self.getOrDefault(self.spreads),
        )
        scaled_cols = {
            output_col: (zeroifnull(input_col) - center) / scale
            for (input_col, output_col), center, scale in column_params
        }
        return dataset.withColumns(scaled_cols)
