"""Common interface and persistence helpers for classifiers and forecasters."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from typing import Protocol

from pyspark.ml import PipelineModel
from pyspark.ml.classification import ProbabilisticClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from hearthwatt.functions.sql import array_of
from hearthwatt.models.forest import Forest, LargeForest
from hearthwatt.models.linear import LinearModel
from hearthwatt.models.scaling import Scaler
from hearthwatt.sources import files


class Predictor(Protocol):
    """A fitted model that predicts one value per row: a forecast, or the probability of a second home."""

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as the column `output_col`."""

    def save(self, spark: SparkSession, folder: str) -> dict:
        """Write any large model artifacts under `folder` and return the keyword arguments for `load`."""


@dataclass(frozen=True)
class Baseline:
    """Uses an input column as the prediction. Only the column name is persisted."""

    column: str

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        return df.withColumn(output_col, col(self.column))

    def save(self, spark: SparkSession, folder: str) -> dict:
        return asdict(self)

    @classmethod
    def load(cls, spark: SparkSession, folder: str, column: str) -> Baseline:
        return cls(column)


@dataclass(frozen=True)
class ScaledClassifier:
    """An MLlib classifier bundled with its feature scaler."""

    scaler: Scaler
    model: PipelineModel

    @classmethod
    def fit(
        cls, estimator: ProbabilisticClassifier, train: DataFrame, scaler: Scaler
    ) -> ScaledClassifier:
        estimator = estimator.setParams(
            featuresCol="_features",
            probabilityCol="_probabilities",
            rawPredictionCol="_raw",
            predictionCol="_class",
        )
        return cls(
            scaler, PipelineModel([estimator.fit(cls._with_vector(train, scaler))])
        )

    @staticmethod
    def _with_vector(df: DataFrame, scaler: Scaler) -> DataFrame:
        return df.withColumn(
            "_features", array_to_vector(expr(array_of(scaler.z_scores().values())))
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        scored = self.model.transform(self._with_vector(df, self.scaler))
        return scored.withColumn(
            output_col, vector_to_array(col("_probabilities"))[1]
        ).selectExpr(*df.columns, output_col)

    def save(self, spark: SparkSession, folder: str) -> dict:
        self.model.write().overwrite().save(f"{folder}/mllib")
        self.scaler.save(spark, folder)
        return {}

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ScaledClassifier:
        return cls(Scaler.load(spark, folder), PipelineModel.load(f"{folder}/mllib"))


_PREDICTOR_CLASSES = {
    cls.__name__: cls
    for cls in (Baseline, Forest, LargeForest, LinearModel, ScaledClassifier)
}


def save_predictor(
    spark: SparkSession, name: str, predictor: Predictor, folder: str
) -> None:
    """Save a predictor under its display name, overwriting any existing predictor in `folder`."""
    metadata = {
        "name": name,
        "kind": type(predictor).__name__,
        "parameters": predictor.save(spark, folder),
    }
    files.write_json(spark, f"{folder}/model.json", metadata)


def load_predictor_name(spark: SparkSession, folder: str) -> str:
    """Read the display name of the predictor saved in `folder`."""
    return files.read_json(spark, f"{folder}/model.json")["name"]


def load_predictor(spark: SparkSession, folder: str) -> tuple[str, Predictor]:
    """Load the display name and predictor from `folder`, resolving the class from the saved metadata."""
    metadata = files.read_json(spark, f"{folder}/model.json")
    return metadata["name"], _PREDICTOR_CLASSES[metadata["kind"]].load(
        spark, folder, **metadata["parameters"]
    )
