"""Logistic regression without intercept or regularisation, fitted with Spark ML."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp

from pairgauge.functions.literals import alias_columns
from pairgauge.functions.log_text import WEIGHTS_HEADER
from pairgauge.functions.scores import finite
from pairgauge.operators.features import EmptyTrainingSetError, feature_vector


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression with one weight per feature, in feature order."""

    weights: Mapping[str, float]

    @property
    def listing(self) -> str:
        """The weights formatted for the run log."""
        lines = [f"{feature}: {weight}" for feature, weight in self.weights.items()]
        return "\n".join([WEIGHTS_HEADER, *lines])

    def score(self, df: DataFrame) -> DataFrame:
        """Add the match ``probability`` and ``prediction`` (1 if above 0.5) to imputed rows."""
        margin = sum(
            finite(feature) * weight for feature, weight in self.weights.items()
        )
        scored_df = df.withColumn("probability", 1 / (1 + exp(-margin)))
        return scored_df.withColumn(
            "prediction", (col("probability") > 0.5).cast("double")
        )


@dataclass(frozen=True)
class LogisticLearner:
    """Logistic regression trainer with configurable stopping criteria."""

    methodology: ClassVar[str] = "LogisticRegressionWithLBFGS"

    max_iterations: int = 100
    tolerance: float = 1e-6

    def fit(self, labelled_df: DataFrame, features: Sequence[str]) -> LogisticModel:
        """Fit the weights that minimise log loss over all rows, without a shuffle."""
        if labelled_df.isEmpty():
            raise EmptyTrainingSetError()
        # Spark ML gives constant features zero weight, though a model without an intercept may need
        # them. An all-zero row makes them non-constant, and its loss is independent of the weights.
        zero_row_df = labelled_df.sparkSession.range(1, numPartitions=1).select(
            *alias_columns(**dict.fromkeys(features, 0.0), label=1.0)
        )
        training_df = labelled_df.select(*zero_row_df.columns).unionByName(zero_row_df)
        estimator = LogisticRegression(
            family="binomial",
            fitIntercept=False,
            regParam=0.0,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        )
        model = estimator.fit(training_df.select("label", feature_vector(features)))
        return LogisticModel(dict(zip(features, model.coefficients.toArray().tolist())))
