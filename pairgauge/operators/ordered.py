"""Running totals and lag columns that scale to groups of any size.

A plain window processes a whole group in one task. Here, rows are range-partitioned by (group,
order) into slices of roughly equal size, and windows run within each slice. A group's rows in a
slice are preceded by a *carry-in* row that summarises its rows in earlier slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lag,
    lit,
    max_by,
    spark_partition_id,
    struct,
    zeroifnull,
)

from pairgauge.session import shuffle_partitions
from pairgauge.sources.scratch import materialize

SLICE_COLUMN = "_slice"
IS_CARRY_IN_COLUMN = "_is_opener"


def _assign_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Assign slice ids, materialized because range boundaries are resampled on each evaluation."""
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    return materialize(partitioned_df.withColumn(SLICE_COLUMN, spark_partition_id()))


def _slice_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, SLICE_COLUMN).orderBy(
        desc(IS_CARRY_IN_COLUMN), *order_by
    )


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _with_window_column(
    sliced_df: DataFrame, carry_in_df: DataFrame, column: Column
) -> DataFrame:
    """Add a window column over each slice's preceding and carry-in rows, with one task per slice."""
    return (
        sliced_df.withColumn(IS_CARRY_IN_COLUMN, lit(False))
        .unionByName(
            carry_in_df.withColumn(IS_CARRY_IN_COLUMN, lit(True)),
            allowMissingColumns=True,
        )
        .repartitionById(shuffle_partitions(sliced_df.sparkSession), SLICE_COLUMN)
        .select("*", column)
        .filter(~col(IS_CARRY_IN_COLUMN))
        .drop(SLICE_COLUMN, IS_CARRY_IN_COLUMN)
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_column: str
) -> DataFrame:
    """Add ``<value_column>_before``, the sum over the group's preceding rows."""
    sliced_df = _assign_range_slices(df, keys, order_by)
    preceding_slices = _preceding_rows_window(
        Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    )
    carry_in_df = (
        sliced_df.groupBy(*keys, SLICE_COLUMN)
        .agg(F.sum(value_column).alias(value_column))
        .withColumn(
            value_column, zeroifnull(F.sum(value_column).over(preceding_slices))
        )
    )
    running_total = F.sum(value_column).over(
        _preceding_rows_window(_slice_window(keys, order_by))
    )
    return _with_window_column(
        sliced_df, carry_in_df, running_total.alias(f"{value_column}_before")
    )


def with_lag_columns(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous_<column>`` from the group's previous row. ``order_by`` must have no ties."""
    lag_struct = struct(*[col(name).alias(f"previous_{name}") for name in columns])
    sliced_df = _assign_range_slices(df, keys, order_by).withColumn(
        "_passed", lag_struct
    )
    carry_in_df = (
        sliced_df.groupBy(*keys, SLICE_COLUMN)
        .agg(max_by("_passed", struct(*order_by)).alias("_passed"))
        .withColumn(
            "_passed",
            lag("_passed").over(Window.partitionBy(*keys).orderBy(SLICE_COLUMN)),
        )
    )
    previous = lag("_passed").over(_slice_window(keys, order_by)).alias("_previous")
    return _with_window_column(sliced_df, carry_in_df, previous).select(
        *df.columns, "_previous.*"
    )
