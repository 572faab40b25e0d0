"""Distributions and correlations of characteristics, each computed in a single scan."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    covar_pop,
    inline,
    isnotnull,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    log2,
    map_from_arrays,
    posexplode,
    stddev_pop,
    substring,
    when,
)

from pairgauge.functions.literals import alias_columns, explode_structs, build_struct
from pairgauge.functions.rates import safe_divide
from pairgauge.functions.scores import is_hit, is_disagreement, is_unambiguous, number
from pairgauge.operators.profile import cast_characteristics_to_double
from pairgauge.sources.schemas import INT, STRING, nullable_struct
from pairgauge.sources.small import create_small_df
from pairgauge.spec import Characteristic, LinkageSpec

# The KLL sketch is exact up to this many values; beyond that, its rank error is about 0.15%.
QUANTILE_SKETCH_SIZE = 2000


def _label_counts(label: Characteristic) -> list[Column]:
    return alias_columns(
        pairs=count("*"),
        matches=count_if(is_hit(label)),
        non_matches=count_if(is_disagreement(label)),
    )


def count_patterns(pairs: DataFrame, spec: LinkageSpec) -> DataFrame:
    """Count pairs per agreement pattern, encoding features as ``1`` (hit), ``0`` or ``?`` (missing)."""
    agreement_codes = [
        when(is_hit(feature), "1")
        .when(number(feature.name).isNull(), "?")
        .otherwise("0")
        for feature in spec.features
    ]
    return (
        pairs.groupBy(concat(*agreement_codes).alias("pattern"))
        .agg(*_label_counts(spec.label))
        .withColumn(
            "match_share", safe_divide("matches", col("matches") + col("non_matches"))
        )
    )


def compute_agreement_weights(pairs: DataFrame, spec: LinkageSpec) -> DataFrame:
    """Compute Fellegi-Sunter m and u probabilities and log2(m / u) weights per feature and outcome."""
    outcome_by_code = map_from_arrays(
        lit(["1", "0", "?"]), lit(["agrees", "differs", "missing"])
    )
    outcomes = explode_structs(
        build_struct(
            feature=name, outcome=outcome_by_code[substring("pattern", position, 1)]
        )
        for position, name in enumerate(spec.feature_names, 1)
    )
    feature_window = Window.partitionBy("feature")
    return (
        count_patterns(pairs.filter(is_unambiguous(spec.label)), spec)
        .select(outcomes, "matches", "non_matches")
        .groupBy("feature", "outcome")
        .agg(*alias_columns(matches=F.sum("matches"), non_matches=F.sum("non_matches")))
        .withColumn(
            "m_probability",
            safe_divide("matches", F.sum("matches").over(feature_window)),
        )
        .withColumn(
            "u_probability",
            safe_divide("non_matches", F.sum("non_matches").over(feature_window)),
        )
        .withColumn("weight", log2(safe_divide("m_probability", "u_probability")))
    )


def compute_histograms(
    pairs: DataFrame,
    scores: Sequence[Characteristic],
    label: Characteristic,
    num_bins: int,
) -> DataFrame:
    """Count scores in equal-width bins over [0, 1], keeping empty bins. The last bin includes 1."""
    values = explode_structs(
        build_struct(characteristic=score.name, value=col(score.name))
        for score in scores
    )
    bin_index = least((col("value") * num_bins).cast("int"), lit(num_bins - 1))
    counts = (
        pairs.select(label.name, values)
        .filter(col("value").between(0, 1))
        .groupBy("characteristic", bin_index.alias("bin"))
        .agg(*_label_counts(label))
    )
    all_bins = create_small_df(
        pairs.sparkSession,
        [
            {"characteristic": score.name, "bin": index}
            for score in scores
            for index in range(num_bins)
        ],
        nullable_struct(characteristic=STRING, bin=INT),
    )
    window = Window.partitionBy("characteristic")
    cumulative_share = safe_divide(
        F.sum("pairs").over(window.orderBy("bin")), F.sum("pairs").over(window)
    )
    return (
        all_bins.join(counts, ["characteristic", "bin"], "left")
        .fillna(0)
        .withColumn("cumulative_share", cumulative_share)
    )


def compute_correlations(
    pairs: DataFrame, characteristics: Sequence[Characteristic]
) -> DataFrame:
    """Compute pairwise Pearson correlations over rows where both characteristics are non-null.

    The correlation is null if either characteristic is constant on those rows.
    """

    def build_correlation_struct(name_a: str, name_b: str) -> Column:
        a = when(isnotnull(name_b), col(name_a))
        b = when(isnotnull(name_a), col(name_b))
        both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
        correlation = safe_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
        return build_struct(
            characteristic_a=name_a,
            characteristic_b=name_b,
            sample=count(a),
            correlation=when(both_vary, correlation),
        )

    column_pairs = combinations([column.name for column in characteristics], 2)
    summaries = array(
        *[build_correlation_struct(*names) for names in column_pairs]
    ).alias("summaries")
    return (
        cast_characteristics_to_double(pairs, characteristics)
        .agg(summaries)
        .select(inline("summaries"))
    )


def estimate_quantiles(
    pairs: DataFrame,
    characteristics: Sequence[Characteristic],
    group_cols: Sequence[str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Estimate quantiles per group by merging KLL sketches instead of shuffling raw values."""
    probabilities = lit([percentile / 100 for percentile in percentiles])

    def build_quantile_struct(name: str) -> Column:
        sample_size = count(name)
        sketch = kll_sketch_agg_double(name, QUANTILE_SKETCH_SIZE)
        estimates = when(
            sample_size > 0, kll_sketch_get_quantile_double(sketch, probabilities)
        )
        return build_struct(
            characteristic=name, sample=sample_size, estimates=estimates
        )

    summaries = [build_quantile_struct(column.name) for column in characteristics]
    percentile = lit(list(percentiles))[col("place")].alias("percent")
    return (
        cast_characteristics_to_double(pairs, characteristics)
        .groupBy(*group_cols)
        .agg(array(*summaries).alias("sketches"))
        .select(*group_cols, inline("sketches"))
        .select("*", posexplode("estimates").alias("place", "estimate"))
        .select(*group_cols, "characteristic", percentile, "sample", "estimate")
    )
