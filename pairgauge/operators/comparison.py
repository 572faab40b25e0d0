"""Model comparisons: errors by county, pairwise disagreement and single-feature baselines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from pairgauge.functions import rates
from pairgauge.functions.literals import alias_columns, build_struct
from pairgauge.functions.scores import is_hit, is_unambiguous
from pairgauge.operators.evaluation import has_label_and_prediction, is_outcome
from pairgauge.spec import LinkageSpec


def count_errors_by_county(predictions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return error counts and rates per model and county, with each model's overall error rate."""
    label = col("label")
    prediction = col("prediction")
    count_exprs = {
        "test_rows": count("*"),
        "wrong_rows": count_if(label != prediction),
        "false_matches": count_if(is_outcome("fp", label, prediction)),
        "missed_matches": count_if(is_outcome("fn", label, prediction)),
    }
    # Pre-aggregate to one row per model and pair, since a pair may be predicted many times.
    valid_predictions = predictions.filter(has_label_and_prediction())
    pair_counts = valid_predictions.groupBy("model_name", "pair_id").agg(
        *alias_columns(**count_exprs)
    )
    model_window = Window.partitionBy("model_name")
    return (
        pair_counts.join(pairs.select("pair_id", "county_code"), "pair_id", "left")
        .groupBy("model_name", "county_code")
        .agg(*[F.sum(name).alias(name) for name in count_exprs])
        .withColumns(
            {
                "test_error": col("wrong_rows") / col("test_rows"),
                "model_error": F.sum("wrong_rows").over(model_window)
                / F.sum("test_rows").over(model_window),
            }
        )
    )


def compute_model_disagreement(predictions: DataFrame) -> DataFrame:
    """Compare models pairwise using their latest predictions on shared record pairs.

    Predictions are deduplicated to one per record pair and model. Record pairs with identical
    results are aggregated first, so models are compared once per distinct list of results
    (``panel``) rather than once per record pair.
    """
    latest = F.max(struct("predicted_at", "prediction_id", "label", "prediction"))
    model_result = build_struct(
        model=col("model_name"),
        prediction=col("latest.prediction"),
        right=col("latest.prediction") == col("latest.label"),
    )
    # Repartition before collect_list, since map-side aggregation would not reduce the shuffle size.
    result_counts = (
        predictions.filter(has_label_and_prediction())
        .groupBy("pair_id", "model_name")
        .agg(latest.alias("latest"))
        .repartition("pair_id")
        .groupBy("pair_id")
        .agg(sort_array(collect_list(model_result)).alias("panel"))
        .filter(size("panel") > 1)
        .groupBy("panel")
        .count()
    )
    remaining_results = F.slice("panel", col("place") + 2, size("panel"))
    a_correct = col("a.right")
    b_correct = col("b.right")
    conditions = {
        "shared_pairs": lit(True),
        "disagreements": col("a.prediction") != col("b.prediction"),
        "both_right": a_correct & b_correct,
        "only_a_right": a_correct & ~b_correct,
        "only_b_right": ~a_correct & b_correct,
        "both_wrong": ~a_correct & ~b_correct,
    }
    count_exprs = {
        name: F.sum(col("count") * cond.cast("int"))
        for name, cond in conditions.items()
    }
    return (
        result_counts.select("*", posexplode("panel").alias("place", "a"))
        .withColumn("b", explode(remaining_results))
        .groupBy(*alias_columns(model_a=col("a.model"), model_b=col("b.model")))
        .agg(*alias_columns(**count_exprs))
    )


def evaluate_hit_rules(pairs: DataFrame, spec: LinkageSpec) -> DataFrame:
    """Evaluate the baseline "match if this feature hits" for each feature on unambiguous pairs."""
    is_match = col(spec.label.name)
    hits = pairs.filter(is_unambiguous(spec.label)).select(
        *[is_hit(column).alias(column.name) for column in spec.characteristics]
    )
    rule_counts = [
        build_struct(
            feature=name, tp=count_if(col(name) & is_match), predicted=count_if(name)
        )
        for name in spec.feature_names
    ]
    tp, actual, predicted, total = map(col, ("tp", "actual", "predicted", "total"))
    tn = total - actual - predicted + tp
    return (
        hits.agg(
            *alias_columns(
                total=count("*"), actual=count_if(is_match), rules=array(*rule_counts)
            )
        )
        .select(total, actual, inline("rules"))
        .select(
            "feature",
            tp,
            *alias_columns(
                fp=predicted - tp,
                fn=actual - tp,
                tn=tn,
                accuracy=rates.safe_divide(tp + tn, total, 0.0),
                precision=rates.precision(tp, predicted),
                recall=rates.safe_divide(tp, actual, 0.0),
                f1=rates.f1(tp, actual, predicted),
            ),
        )
    )
