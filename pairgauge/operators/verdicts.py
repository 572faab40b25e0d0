"""Evaluation of deed matching methods against manually reviewed pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    inline,
    struct,
)

from pairgauge.functions.literals import alias_columns, build_struct
from pairgauge.functions.rates import safe_divide
from pairgauge.functions.scores import is_hit
from pairgauge.operators.components import connected_components
from pairgauge.operators.evaluation import is_outcome
from pairgauge.operators.pairs import with_deed_fields
from pairgauge.sources.scratch import materialize
from pairgauge.spec import ADDRESS, APN, DEED_PAIR_KEY

OUTCOME_COLUMNS = ("tp", "fp", "fn", "tn")


def _get_reviewed_pairs(pairs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return each reviewed deed pair's latest verdict and whether any of its rows has a hit."""
    review = struct("predicted_at", "prediction_id", "label")
    labelled = predictions.filter(col("label").isin(0, 1))
    latest_reviews = labelled.groupBy("pair_id").agg(F.max(review).alias("stated"))
    return (
        pairs.join(latest_reviews, "pair_id", "left")
        .groupBy(*DEED_PAIR_KEY)
        .agg(
            *alias_columns(
                verdict=F.max("stated")["label"],
                parcel_number=bool_or(is_hit(APN)),
                link=bool_or(is_hit(APN) | is_hit(ADDRESS)),
            )
        )
        .dropna(subset="verdict")
    )


def evaluate_matching_methods(pairs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute metrics for matching by parcel number, direct link and connected component."""
    links = pairs.filter(is_hit(APN) | is_hit(ADDRESS)).select(*DEED_PAIR_KEY)
    components = connected_components(links).toDF("deed_id", "component")
    reviewed_pairs = materialize(_get_reviewed_pairs(pairs, predictions))
    source_component, target_component = (
        coalesce(f"{side}_component", f"{side}_deed_id")
        for side in ("source", "target")
    )
    joined = with_deed_fields(reviewed_pairs, components, ["component"])
    classified_pairs = joined.withColumn("group", source_component == target_component)

    def count_outcomes(method: str) -> Column:
        verdict = col("verdict")
        prediction = col(method).cast("int")
        counts = {
            name: count_if(is_outcome(name, verdict, prediction))
            for name in OUTCOME_COLUMNS
        }
        return build_struct(method=method, **counts)

    method_counts = array(
        *map(count_outcomes, ("parcel_number", "link", "group"))
    ).alias("methods")
    tp, fp, fn = map(col, ("tp", "fp", "fn"))
    rates = {"precision": safe_divide(tp, tp + fp), "recall": safe_divide(tp, tp + fn)}
    return (
        classified_pairs.agg(method_counts).select(inline("methods")).withColumns(rates)
    )
