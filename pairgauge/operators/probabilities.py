"""Threshold-independent evaluation of match probabilities against labels."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    rint,
    sequence,
    when,
)

from pairgauge.functions.literals import alias_columns
from pairgauge.functions.rates import precision, safe_divide
from pairgauge.operators.ordered import with_running_total


def _filter_valid_scores(scored: DataFrame) -> DataFrame:
    """Keep rows with a binary label and a probability in [0, 1]."""
    return scored.filter(col("label").isin(0, 1) & col("probability").between(0, 1))


def _count_labels(scored: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    label = col("label")
    counts = alias_columns(
        positives=count_if(label == 1), negatives=count_if(label == 0)
    )
    return _filter_valid_scores(scored).groupBy(*by).agg(*counts)


def sweep_thresholds(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion matrix counts and rates at thresholds of 0%, 1%, ... 100%.

    A row is a predicted match if its probability is strictly above the threshold. Rows are
    pre-aggregated by the number of thresholds they exceed, so the sweep itself processes at most
    101 rows per model.
    """
    # Multiplying by 100 can introduce rounding error, so compare to the nearest threshold directly.
    nearest_pct = rint(col("probability") * 100)
    num_exceeded = nearest_pct.cast("int") + (
        col("probability") > nearest_pct / 100
    ).cast("int")
    counts = _count_labels(scored, [*by, num_exceeded.alias("exceeded")])

    is_match = col("threshold_pct") < col("exceeded")

    def sum_if(count_col: str, condition: Column) -> Column:
        return F.sum(when(condition, col(count_col)).otherwise(0))

    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    return (
        counts.withColumn("threshold_pct", explode(sequence(lit(0), lit(100))))
        .groupBy(*by, "threshold_pct")
        .agg(
            *alias_columns(
                tp=sum_if("positives", is_match),
                fp=sum_if("negatives", is_match),
                fn=sum_if("positives", ~is_match),
                tn=sum_if("negatives", ~is_match),
            )
        )
        .withColumns(
            {
                "precision": precision(tp, tp + fp),
                "recall": safe_divide(tp, tp + fn, math.nan),
                "fpr": safe_divide(fp, fp + tn, math.nan),
            }
        )
    )


def area_under_roc(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC: the probability that a positive row outranks a negative one.

    Ties count as half. Each distinct probability only needs the running count of negatives below it.
    """
    counts = _count_labels(scored, [*by, "probability"])
    ranked = with_running_total(counts, by, ["probability"], "negatives")
    concordant_pairs = col("positives") * (
        col("negatives_before") + col("negatives") / 2
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    auc = safe_divide(F.sum(concordant_pairs), positives.cast("double") * negatives)
    return ranked.groupBy(*by).agg(
        *alias_columns(positives=positives, negatives=negatives, auc=auc)
    )


def compute_calibration(
    scored: DataFrame, by: Sequence[str], num_bins: int
) -> DataFrame:
    """Compare predicted and observed match rates in equal-width bins; the last bin includes 1."""
    probability = col("probability")
    label = col("label")
    bin_index = least((probability * num_bins).cast("int"), lit(num_bins - 1))
    metrics = alias_columns(
        row_count=count("*"),
        mean_probability=avg(probability),
        match_share=avg(label),
        brier_score=avg((probability - label) ** 2),
    )
    return (
        _filter_valid_scores(scored).groupBy(*by, bin_index.alias("band")).agg(*metrics)
    )
