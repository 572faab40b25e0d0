"""Exact medians without a full sort.

One scan builds a fine-grained histogram, which identifies the bucket containing each middle value.
Usually all values in that bucket are equal, which gives the median directly. Otherwise, a second
scan ranks only the values in that bucket.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    stddev_samp,
    when,
)

from pairgauge.functions.literals import alias_columns, explode_structs, build_struct
from pairgauge.functions.scores import is_hit, number
from pairgauge.operators.ordered import with_running_total
from pairgauge.operators.profile import merge_profiles
from pairgauge.operators.skew import lookup_join
from pairgauge.sources.scratch import materialize
from pairgauge.spec import Characteristic

# Number of histogram buckets from 0 to 1, excluding the underflow and overflow buckets.
NUM_BUCKETS = 1 << 15


def _bucketize_values(
    pairs_df: DataFrame,
    characteristics: Sequence[Characteristic],
    group_keys: Sequence[str],
) -> DataFrame:
    """Return one row per pair and characteristic, with its ``value`` and bucket (``step``)."""
    values = explode_structs(
        build_struct(
            characteristic=column.name, value=number(column.name), is_hit=is_hit(column)
        )
        for column in characteristics
    )
    value = col("value")
    bucket = (
        when(value < 0, -1)
        .when(value > 1, NUM_BUCKETS + 1)
        .otherwise(floor(value * NUM_BUCKETS))
    )
    return pairs_df.select(*group_keys, values).withColumn("step", bucket)


def _find_median_buckets(histogram_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the bucket and in-bucket ``rank`` of each group's lower and upper middle values."""
    window = Window.partitionBy(*keys)
    bucket_size = col("sample")
    group_size = F.sum(bucket_size).over(window)
    offset = F.sum(bucket_size).over(window.orderBy("step")) - bucket_size
    ranks = array(floor((group_size - 1) / 2) - offset, floor(group_size / 2) - offset)
    return (
        histogram_df.withColumn("ranks", ranks)
        .withColumn("rank", explode("ranks"))
        .filter(col("rank").between(0, bucket_size - 1))
        .select(*keys, "step", "rank", "min", "max")
    )


def _values_at_ranks(
    values_df: DataFrame, target_ranks_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``value`` at each requested ``rank`` within a bucket."""
    bucket_keys = [*keys, "step"]
    counts_df = (
        lookup_join(values_df, target_ranks_df, bucket_keys, "left_semi")
        .groupBy(*bucket_keys, "value")
        .count()
    )
    ranked_df = with_running_total(counts_df, bucket_keys, ["value"], "count")
    contains_rank = (col("rank") - col("count_before")).between(0, col("count") - 1)
    return (
        lookup_join(ranked_df, target_ranks_df, bucket_keys)
        .filter(contains_rank)
        .select(*keys, "value")
    )


def profile_with_median(
    pairs_df: DataFrame,
    characteristics: Sequence[Characteristic],
    group_keys: Sequence[str],
) -> DataFrame:
    """Profile each characteristic per group, including its ``median``. Keys must not be null."""
    keys = [*group_keys, "characteristic"]
    values_df = _bucketize_values(pairs_df, characteristics, group_keys)
    aggregates = alias_columns(
        pairs=count("*"),
        sample=count("value"),
        min=F.min("value"),
        max=F.max("value"),
        avg=avg("value"),
        stddev=stddev_samp("value"),
        hits=count_if("is_hit"),
    )
    histogram_df = materialize(values_df.groupBy(*keys, "step").agg(*aggregates))
    median_buckets_df = materialize(_find_median_buckets(histogram_df, keys))

    is_constant = col("min") == col("max")
    middle_values_df = median_buckets_df.filter(is_constant).select(
        *keys, col("min").alias("value")
    )
    if not (unresolved_df := median_buckets_df.filter(~is_constant)).isEmpty():
        middle_values_df = middle_values_df.unionByName(
            _values_at_ranks(values_df, unresolved_df, keys)
        )
    medians_df = middle_values_df.groupBy(*keys).agg(avg("value").alias("median"))
    return merge_profiles(histogram_df, group_keys).join(medians_df, keys, "left")
