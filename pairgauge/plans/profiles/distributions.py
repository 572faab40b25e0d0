"""Characteristic distributions: agreement patterns, histograms, correlations and estimates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_format,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
    when,
    zeroifnull,
)

from pairgauge.functions.scores import is_hit
from pairgauge.operators.distributions import (
    compute_correlations,
    count_patterns,
    compute_histograms,
    estimate_quantiles,
    compute_agreement_weights,
)
from pairgauge.sources.reader import SourceLike, read_table
from pairgauge.sources.schemas import DEED_PAIRS
from pairgauge.spec import DEED_LINKAGE, SCORES

# HyperLogLog sketches use 2^14 registers, for a standard error of 0.8%.
SKETCH_LG_CONFIG_K = 14


def agreement_patterns(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return the pair count and true match rate for each agreement pattern of the five features."""
    return count_patterns(read_table(spark, data, DEED_PAIRS), DEED_LINKAGE)


def agreement_weights(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Compute each feature's match weight, in bits, when it agrees, differs or is missing.

    These are the Fellegi-Sunter weights, log2(m / u), where ``m`` is the outcome's frequency among
    matches and ``u`` its frequency among non-matches. The weight is null if either is 0.
    """
    return compute_agreement_weights(read_table(spark, data, DEED_PAIRS), DEED_LINKAGE)


def score_histograms(
    spark: SparkSession, data: SourceLike, bins: int = 32
) -> DataFrame:
    """Compute an equal-width histogram of each score over [0, 1], overall and by label."""
    return compute_histograms(
        read_table(spark, data, DEED_PAIRS), SCORES, DEED_LINKAGE.label, bins
    )


def characteristic_correlations(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Compute pairwise correlations to find redundant or label-correlated characteristics."""
    return compute_correlations(
        read_table(spark, data, DEED_PAIRS), DEED_LINKAGE.characteristics
    )


def approx_score_quantiles(
    spark: SparkSession, data: SourceLike, percents: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute approximate quantiles of each score per county, for choosing thresholds."""
    return estimate_quantiles(
        read_table(spark, data, DEED_PAIRS), SCORES, ["county_code"], percents
    )


def approx_paired_populations(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Estimate distinct counts of paired and matched deeds, per month and overall (``all``).

    The overall counts come from merging the monthly HLL sketches, which avoids shuffling deed ids.
    """
    is_match = is_hit(DEED_LINKAGE.label)
    source_id = col("source_deed_id")
    target_id = col("target_deed_id")
    id_cols = {
        "source_deeds": source_id,
        "target_deeds": target_id,
        "matched_source_deeds": when(is_match, source_id),
        "matched_target_deeds": when(is_match, target_id),
    }
    monthly_sketches = (
        read_table(spark, data, DEED_PAIRS)
        .groupBy(trunc("scored_at", "month").alias("month"))
        .agg(
            count("*").alias("pairs"),
            *[
                hll_sketch_agg(deed_id, SKETCH_LG_CONFIG_K).alias(name)
                for name, deed_id in id_cols.items()
            ],
        )
    )
    overall_sketches = monthly_sketches.agg(
        lit("all").alias("period"),
        zeroifnull(F.sum("pairs")).alias("pairs"),
        *[hll_union_agg(name).alias(name) for name in id_cols],
    )
    return (
        monthly_sketches.select(
            date_format("month", "yyyy-MM").alias("period"), "pairs", *id_cols
        )
        .unionByName(overall_sketches)
        .withColumns({name: hll_sketch_estimate(name) for name in id_cols})
    )
