"""Jobs that select pairs for inspection: ad hoc SQL, small extracts and filtering by hits."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number

from pairgauge.functions.literals import alias_columns
from pairgauge.functions.scores import any_of, count_true, is_hit, concat_matching_names
from pairgauge.sources.reader import (
    PAIR_VIEW,
    SourceLike,
    register_pair_view,
    read_table,
)
from pairgauge.sources.schemas import DEED_PAIRS
from pairgauge.spec import DEED_LINKAGE, DEED_PAIR_KEY

# Default query for adhoc_pair_sql: the per-county rate at which two deeds with nearly identical
# addresses have the same parcel number.
CLOSE_ADDRESS_MATCHES_SQL = f"""
    SELECT county_code,
           count(*) AS pairs,
           count_if(apn_lev_ratio_score = 0) AS matches,
           count_if(apn_lev_ratio_score = 0) / count(*) AS match_share
    FROM {PAIR_VIEW}
    WHERE addr_lev_ratio_score BETWEEN 0 AND :max_addr_score
    GROUP BY county_code
"""
CLOSE_ADDRESS_DEFAULTS = {"max_addr_score": 0.25}


def adhoc_pair_sql(
    spark: SparkSession,
    data: SourceLike,
    sql: str | None = None,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a SQL query against the pair table, registered as the ``analysis`` temporary view.

    ``:name`` markers take their values from ``parameters``. Spark binds them as literals, which
    prevents SQL injection through a parameter.
    """
    register_pair_view(spark, data)
    if sql is None:
        return spark.sql(
            CLOSE_ADDRESS_MATCHES_SQL, CLOSE_ADDRESS_DEFAULTS | dict(parameters or {})
        )
    return spark.sql(sql, dict(parameters or {}))


def first_thousand_pairs(
    spark: SparkSession, data: SourceLike, rows: int = 1000
) -> DataFrame:
    """Return the lowest-id pairs and their labels as a deterministic extract for trial runs."""
    # Each task keeps only its lowest ids, and the unpartitioned window runs after the limit.
    first_pairs = read_table(spark, data, DEED_PAIRS).orderBy("pair_id").limit(rows)
    return first_pairs.select(
        "pair_id",
        row_number().over(Window.orderBy("pair_id")).alias("position"),
        is_hit(DEED_LINKAGE.label).cast("long").alias("label"),
        *DEED_LINKAGE.feature_names,
    )


def pairs_with_hits(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return pairs that agree exactly on any characteristic, with the hit count and columns."""
    hit_conditions = {
        column.name: is_hit(column) for column in DEED_LINKAGE.characteristics
    }
    summary_cols = alias_columns(
        hit_count=count_true(hit_conditions.values()),
        hit_columns=concat_matching_names(hit_conditions),
    )
    pairs = read_table(spark, data, DEED_PAIRS)
    has_hit = any_of(
        col(column.name) == column.hit_score for column in DEED_LINKAGE.characteristics
    )
    return pairs.filter(has_hit).select("pair_id", *DEED_PAIR_KEY, *summary_cols)
