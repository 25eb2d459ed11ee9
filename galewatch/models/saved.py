"""A generalized linear model that is saved to a directory after training and always loaded from it for scoring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galewatch.session import cached
from galewatch.sources.files import claim_path, path_exists

BINOMIAL_FAMILY = "binomial"
GAUSSIAN_FAMILY = "gaussian"

_MODEL_NAME = "model"


def clip(value: Column, limit: float) -> Column:
    """Clip ``value`` to ``[-limit, limit]``, so that a single faulty reading cannot dominate a fit."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def _with_features(df: DataFrame, features: Sequence[Column]) -> DataFrame:
    imputed_features = (
        F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features
    )
    return df.withColumn("features", array_to_vector(F.array(*imputed_features)))


@dataclass(frozen=True)
class SavedModel:
    """A persisted GLM using `BINOMIAL_FAMILY` or `GAUSSIAN_FAMILY`. Null features are imputed as 0.

    Fitting aggregates a small matrix on the executors: one pass for Gaussian, a few for binomial.
    """

    folder: str
    family: str

    @property
    def path(self) -> str:
        return f"{self.folder}/{_MODEL_NAME}"

    def train(self, df: DataFrame, features: Sequence[Column], label: Column) -> None:
        """Fit on the rows with a non-null label and save the model. Nothing is saved if there are none."""
        labelled_df = df.withColumn("label", label.cast("double")).filter(
            F.col("label").isNotNull()
        )
        with cached(
            _with_features(labelled_df, features).select("features", "label")
        ) as training_df:
            if not training_df.isEmpty():
                regression = GeneralizedLinearRegression(
                    family=self.family, regParam=1e-4, maxIter=12, tol=1e-3
                )
                claim_path(df.sparkSession, self.folder, _MODEL_NAME)
                regression.fit(training_df).write().overwrite().save(self.path)

    def predict(
        self, df: DataFrame, features: Sequence[Column], untrained: Column
    ) -> DataFrame:
        """Add a ``prediction`` column from the saved model, falling back to ``untrained`` if none exists."""
        if not path_exists(df.sparkSession, self.path):
            return df.withColumn("prediction", untrained.cast("double"))
        model = GeneralizedLinearRegressionModel.load(self.path)
        return model.transform(_with_features(df, features)).drop("features")
