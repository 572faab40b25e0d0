"""DataFrame pre- and post-processing helpers shared by all corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    length,
    lit,
    make_valid_utf8,
    max_by,
    md5,
    sequence,
    struct,
    substring,
    to_json,
)

from pairgauge.session import default_settings
from pairgauge.sources.scratch import materialize

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = " \t\n\v\f\r"

# Clean up shuffle files after each step, and send text to Python in small Arrow batches.
STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8000000",
}


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def valid_utf8_text() -> Column:
    """Return the text with invalid UTF-8 replaced by U+FFFD, for character-level processing."""
    return make_valid_utf8(text_or_empty())


def deduplicate_by_id(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and keep the row with the highest MD5 digest for each id.

    The duplicate check reads only the id column, so full rows are not shuffled if ids are unique.
    """
    df = df.filter(col(id_col).isNotNull())
    if df.agg(count(id_col) == count_distinct(id_col)).first()[0]:
        return df
    struct_df = df.select(id_col, struct("*").alias("row"))
    selected_row = max_by("row", md5(to_json("row")))
    return struct_df.groupBy(id_col).agg(selected_row.alias("row")).select("row.*")


def select_with_id(docs: DataFrame, **columns: Column) -> DataFrame:
    """Select only ``doc_id`` and ``columns``, so input and intermediate names cannot collide."""
    aliased_cols = [column.alias(name) for name, column in columns.items()]
    return docs.select(col("doc_id").cast("long"), *aliased_cols)


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the corpus, whatever its current size.

    Spark decides to broadcast based on file size, which is a poor estimate for packed arrays.
    """
    return df.hint("merge")


def join_results(
    df: DataFrame, results_df: DataFrame, join_key: str = "doc_id"
) -> DataFrame:
    """Left join ``results_df`` (at most one row per key), replacing columns of the same name."""
    result_cols = [name for name in results_df.columns if name != join_key]
    return df.drop(*result_cols).join(disable_broadcast(results_df), join_key, "left")


def settle(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to the shared scratch directory and clean up its shuffle files."""
    with default_settings(df.sparkSession, STEP_SPARK_CONF):
        return materialize(df)


def split_into_byte_chunks(
    df: DataFrame, chunk_size: int, overlap: int = 0
) -> DataFrame:
    """Split the binary ``data`` column into rows of ``chunk_size`` bytes, each with its ``offset``.

    Each chunk also includes the next ``overlap`` bytes. Empty data produces one empty chunk.
    """
    max_offset = greatest(length("data") - overlap - 1, lit(0))
    return df.withColumn(
        "offset", explode(sequence(lit(0), max_offset, lit(chunk_size)))
    ).withColumn("data", substring("data", col("offset") + 1, chunk_size + overlap))
