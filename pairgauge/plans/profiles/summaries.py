"""Summary statistics for the characteristics, by linkage spec, region, time and label.

NaN is treated as missing throughout. ``sample`` is the number of non-missing values, and ``hits``
is the number that indicate exact agreement.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    isnull,
    lit,
    to_date,
    trunc,
    when,
)

from pairgauge.functions.literals import alias_columns, explode_structs, build_struct
from pairgauge.functions.rates import safe_divide
from pairgauge.functions.scores import is_hit, is_disagreement, number
from pairgauge.operators.medians import profile_with_median
from pairgauge.operators.pairs import compute_rescoring_changes
from pairgauge.operators.profile import (
    STATISTICS,
    accumulate_profiles,
    merge_profiles,
    profile,
)
from pairgauge.sources.reader import SourceLike, read_table
from pairgauge.sources.schemas import COUNTIES, DEED_PAIRS, LINKAGE_SPECS
from pairgauge.sources.specs import load_specs
from pairgauge.sources.store import Store
from pairgauge.spec import DEED_LINKAGE, SCORES, distinct_characteristics


def spec_profiles(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Profile every characteristic declared by a linkage spec in a single scan."""
    pairs = read_table(spark, data, DEED_PAIRS)
    spec_rows = read_table(spark, data, LINKAGE_SPECS)
    profiles = profile(pairs, distinct_characteristics(load_specs(spec_rows, pairs)))
    join_keys = ["characteristic", "hit_score"]
    return spec_rows.join(profiles, join_keys).select(
        "spec_name", "ordinal", *join_keys, *STATISTICS
    )


def county_score_profile(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Profile pairs by county, by state and overall to find where providers agree least.

    Pairs whose county is not in the lookup table are grouped under ``unknown``. The pairs are
    aggregated once, by county, and those summaries are rolled up to the higher levels.
    """
    pairs = read_table(spark, data, DEED_PAIRS)
    counties = read_table(spark, data, COUNTIES).select("county_code", "state_code")
    county_profiles = profile(pairs, DEED_LINKAGE.characteristics, ["county_code"])

    state = coalesce("state_code", lit("unknown"))
    county = when(isnull("state_code"), "unknown").otherwise(col("county_code"))
    rollup_levels = [
        build_struct(level="county", state_code=state, county_code=county),
        build_struct(level="state", state_code=state, county_code="all"),
        build_struct(level="total", state_code="all", county_code="all"),
    ]
    partial_profiles = county_profiles.join(counties, "county_code", "left").select(
        explode_structs(rollup_levels), "characteristic", "pairs", *STATISTICS
    )
    return merge_profiles(partial_profiles, ["level", "state_code", "county_code"])


def monthly_hit_drift(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Compute monthly hit and missing rates, plus the cumulative hit rate of all prior months.

    A sudden divergence suggests that a provider has changed a field's format.
    """
    month = trunc("scored_at", "month").alias("month")
    pairs = read_table(spark, data, DEED_PAIRS)
    month_window = Window.partitionBy("characteristic").orderBy("month")
    prior_months = month_window.rowsBetween(Window.unboundedPreceding, -1)
    return profile(
        pairs, DEED_LINKAGE.characteristics, [month], ["sample", "hits"]
    ).select(
        "month",
        "characteristic",
        "sample",
        "hits",
        *alias_columns(
            hit_rate=safe_divide("hits", "sample"),
            missing_rate=safe_divide(col("pairs") - col("sample"), "pairs"),
            earlier_hit_rate=safe_divide(
                F.sum("hits").over(prior_months), F.sum("sample").over(prior_months)
            ),
        ),
    )


def rescoring_changes(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Summarize how each characteristic changes between a deed pair's first and latest scoring.

    A gained or lost parcel-number hit means that a label the models rely on has flipped.
    """
    return compute_rescoring_changes(
        read_table(spark, data, DEED_PAIRS), DEED_LINKAGE.characteristics
    )


def profile_by_label(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Profile the features by label group: match, non-match, ambiguous or missing.

    The result includes each feature's exact median in addition to the standard statistics.
    """
    label = DEED_LINKAGE.label
    label_group = (
        when(is_hit(label), "match")
        .when(is_disagreement(label), "non_match")
        .when(number(label.name).isNull(), "missing")
        .otherwise("ambiguous")
    )
    pairs = read_table(spark, data, DEED_PAIRS).withColumn("label_group", label_group)
    profiles = profile_with_median(pairs, DEED_LINKAGE.features, ["label_group"])
    stat_cols = ["pairs", "sample", "avg", "median", "stddev", "hits"]
    return profiles.select(
        "label_group", col("characteristic").alias("feature"), *stat_cols
    )


def incremental_score_profile(
    spark: SparkSession,
    data: SourceLike,
    store_dir: str | None = None,
    days: Sequence[str] = (),
) -> DataFrame:
    """Store daily score summaries and return the cumulative profile as of each stored day.

    If ``days`` (``yyyy-MM-dd``) is given, only those days are read; otherwise, the full input is.
    Summaries for the loaded days are overwritten and all others are retained.
    """
    pairs = read_table(spark, data, DEED_PAIRS).withColumn("day", to_date("scored_at"))
    if days:
        # A timestamp range predicate enables file skipping, which the list of days alone does not.
        start = lit(min(days)).cast("timestamp_ntz")
        end = date_add(lit(max(days)), 1).cast("timestamp_ntz")
        in_range = (col("scored_at") >= start) & (col("scored_at") < end)
        pairs = pairs.filter(in_range & col("day").isin(*days))
    new_summaries = profile(pairs, SCORES, ["day"])

    table = Store(spark, store_dir).snapshot_table(
        "daily_score_summaries", new_summaries.schema
    )
    if days:
        retained_summaries = table.read().filter(~col("day").isin(*days))
    else:
        retained_summaries = table.read().join(
            pairs.select("day").distinct(), "day", "left_anti"
        )
    return accumulate_profiles(
        table.replace(retained_summaries.unionByName(new_summaries)), "day"
    )
