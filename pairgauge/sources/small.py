"""Transfer small datasets, such as settings, models and counters, between Python and Spark."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def collect_small(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising ValueError if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"Expected at most {max_rows} {description}.")
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, which avoids Python workers on the executors."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def materialize_small(df: DataFrame, max_rows: int, description: str) -> DataFrame:
    """Collect and recreate a small DataFrame so that it can be reused without recomputation."""
    rows = [
        row.asDict(recursive=True) for row in collect_small(df, max_rows, description)
    ]
    return create_small_df(df.sparkSession, rows, df.schema.toNullable())
