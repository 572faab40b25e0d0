"""Jobs for error analysis, pairwise model comparison and rule-based baselines."""

from pyspark.sql import DataFrame, SparkSession

from pairgauge.operators.comparison import (
    compute_model_disagreement,
    count_errors_by_county,
    evaluate_hit_rules,
)
from pairgauge.sources.reader import SourceLike, read_table
from pairgauge.sources.schemas import DEED_PAIRS, PAIR_PREDICTIONS
from pairgauge.spec import DEED_LINKAGE


def county_model_errors(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Count false positives and negatives per model and county, with each model's overall error.

    Predictions whose pair is missing or has no county are grouped under a null county.
    """
    predictions = read_table(spark, data, PAIR_PREDICTIONS)
    return count_errors_by_county(predictions, read_table(spark, data, DEED_PAIRS))


def model_disagreement(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Compare models pairwise by whose latest prediction is correct on the pairs both scored."""
    return compute_model_disagreement(read_table(spark, data, PAIR_PREDICTIONS))


def hit_rule_baselines(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Evaluate each feature as a standalone match rule to give a baseline for trained models."""
    return evaluate_hit_rules(read_table(spark, data, DEED_PAIRS), DEED_LINKAGE)
