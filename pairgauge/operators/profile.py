"""Single-scan profiling of characteristics, with mergeable summary statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    sqrt,
    stddev_samp,
    when,
    zeroifnull,
)

from pairgauge.functions.literals import alias_columns, build_struct
from pairgauge.functions.rates import safe_divide
from pairgauge.functions.scores import number
from pairgauge.spec import Characteristic

_AGGREGATES = {
    "sample": lambda column: count(column.name),
    "min": lambda column: F.min(column.name),
    "max": lambda column: F.max(column.name),
    "avg": lambda column: avg(column.name),
    "stddev": lambda column: stddev_samp(column.name),
    "hits": lambda column: count_if(col(column.name) == column.hit_score),
}
STATISTICS = tuple(_AGGREGATES)


def cast_characteristics_to_double(
    pairs: DataFrame, characteristics: Sequence[Characteristic]
) -> DataFrame:
    """Cast the given characteristics to double, replacing NaN with null."""
    return pairs.withColumns(
        {column.name: number(column.name) for column in characteristics}
    )


def profile(
    pairs: DataFrame,
    characteristics: Sequence[Characteristic],
    by: Sequence[Column | str] = (),
    statistics: Sequence[str] = STATISTICS,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per group and characteristic with its ``hit_score`` and requested statistics.

    The ``pairs`` column counts the group's rows and ``sample`` counts non-null values; ``also``
    adds group-level aggregates. This is a single wide aggregation, so it supports streaming, and
    rows are exploded only after being aggregated to one per group.
    """
    summaries = [
        build_struct(
            characteristic=column.name,
            hit_score=column.hit_score,
            **{statistic: _AGGREGATES[statistic](column) for statistic in statistics},
        )
        for column in characteristics
    ]
    return (
        cast_characteristics_to_double(pairs, characteristics)
        .groupBy(*by)
        .agg(count("*").alias("pairs"), *also, array(*summaries).alias("summaries"))
        .select("*", inline("summaries"))
        .drop("summaries")
    )


def _sum() -> Column:
    return col("avg") * col("sample")


def _squared_deviations() -> Column:
    """Return a summary's sum of squared deviations from its own mean."""
    return zeroifnull(col("stddev") ** 2 * (col("sample") - 1))


def _stddev(squared_deviations: Column, sample_size: Column) -> Column:
    return when(sample_size > 1, sqrt(safe_divide(squared_deviations, sample_size - 1)))


def merge_profiles(profiles: DataFrame, by: Sequence[str]) -> DataFrame:
    """Combine the profiles of disjoint sets of pairs into one per group and characteristic.

    Deviations are computed from the merged mean to avoid the precision loss of raw sums of squares.
    """
    keys = [*by, "characteristic"]
    window = Window.partitionBy(*keys)
    delta = col("avg") - safe_divide(
        F.sum(_sum()).over(window), F.sum("sample").over(window)
    )
    return (
        profiles.withColumn(
            "deviations", _squared_deviations() + col("sample") * delta**2
        )
        .groupBy(*keys)
        .agg(
            *alias_columns(
                pairs=F.sum("pairs"),
                sample=F.sum("sample"),
                min=F.min("min"),
                max=F.max("max"),
                avg=safe_divide(F.sum(_sum()), F.sum("sample")),
                stddev=_stddev(F.sum("deviations"), F.sum("sample")),
                hits=F.sum("hits"),
            )
        )
    )


def accumulate_profiles(profiles: DataFrame, period_col: str) -> DataFrame:
    """Convert per-period profiles into cumulative profiles up to and including each period."""
    window = Window.partitionBy("characteristic").orderBy(period_col)
    prior_window = window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    # Each period adds its own squared deviations plus a correction for its shift from the prior mean.
    prior_count = F.sum("sample").over(prior_window)
    delta = col("avg") - safe_divide(F.sum(_sum()).over(prior_window), prior_count)
    weight = col("sample") * safe_divide(prior_count, prior_count + col("sample"))
    increments = profiles.withColumn(
        "deviations", _squared_deviations() + zeroifnull(weight * delta**2)
    )

    sample_size = F.sum("sample").over(running_window)
    return increments.select(
        period_col,
        "characteristic",
        *alias_columns(
            sample=sample_size,
            hits=F.sum("hits").over(running_window),
            min=F.min("min").over(running_window),
            max=F.max("max").over(running_window),
            avg=safe_divide(F.sum(_sum()).over(running_window), sample_size),
            stddev=_stddev(F.sum("deviations").over(running_window), sample_size),
        ),
    )
