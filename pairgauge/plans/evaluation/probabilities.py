"""Jobs that evaluate raw match probabilities, independently of the predicted class.

Only rows with a label of 0 or 1 and a probability in [0, 1] are included.
"""

from pyspark.sql import DataFrame, SparkSession

from pairgauge.operators.probabilities import (
    area_under_roc,
    compute_calibration,
    sweep_thresholds,
)
from pairgauge.sources.reader import SourceLike, read_table
from pairgauge.sources.schemas import PAIR_PREDICTIONS


def threshold_sweep(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Compute each model's confusion counts, precision and recall at thresholds in 1% steps."""
    return sweep_thresholds(read_table(spark, data, PAIR_PREDICTIONS), ["model_name"])


def probability_auc(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Compute each model's exact ROC AUC, or null if its rows contain only one class."""
    return area_under_roc(read_table(spark, data, PAIR_PREDICTIONS), ["model_name"])


def probability_calibration(
    spark: SparkSession, data: SourceLike, bands: int = 10
) -> DataFrame:
    """Compute calibration metrics for each model over ``bands`` probability bins.

    In a well-calibrated bin, ``mean_probability`` is close to ``match_share``. ``brier_score`` is
    the mean squared error between probability and label.
    """
    return compute_calibration(
        read_table(spark, data, PAIR_PREDICTIONS), ["model_name"], bands
    )
