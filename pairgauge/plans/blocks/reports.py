"""Reports on block sizes, payloads and candidate pairs."""

from pyspark.sql import DataFrame, SparkSession

from pairgauge.operators.blocking_counts import measure_blocking
from pairgauge.operators.blocks import count_payload_fields, aggregate_blocks
from pairgauge.sources.reader import SourceLike, read_table
from pairgauge.sources.schemas import BLOCK_MEMBERS, DEEDS
from pairgauge.spec import DEED_LINKAGE


def block_totals(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Report each block's member count, counters and age to identify oversized or stale blocks."""
    return aggregate_blocks(read_table(spark, data, BLOCK_MEMBERS))


def block_payload_fields(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Count the fields in the free-form JSON payload, by block type and value type."""
    return count_payload_fields(read_table(spark, data, BLOCK_MEMBERS))


def blocking_quality(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Count the candidate pairs generated and the true matches retained by each block type.

    ``completeness`` is the fraction of true matches that are candidates, and ``quality`` is the
    fraction of candidates that are true matches.
    """
    deeds = read_table(spark, data, DEEDS)
    return measure_blocking(deeds, read_table(spark, data, BLOCK_MEMBERS), DEED_LINKAGE)
