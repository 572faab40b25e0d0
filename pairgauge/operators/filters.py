"""Filtering on columns that are expensive to compute, such as parsed text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, when


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows at this point in the query plan, preventing predicate pushdown.

    Spark would push down a regular filter and re-evaluate the column expressions at every reference.
    """
    singleton_or_null = when(condition, array(lit(True)))
    return df.withColumn("_met", explode(singleton_or_null)).drop("_met")
