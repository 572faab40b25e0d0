"""Validation of stored pair characteristics against values recomputed from the deeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from pairgauge.functions.literals import alias_columns, explode_structs, build_struct
from pairgauge.functions.scores import number
from pairgauge.operators.blocking import normalize_deeds, compute_characteristics
from pairgauge.operators.pairs import with_deed_fields
from pairgauge.spec import DEED_LINKAGE

TOLERANCE = 1e-9


def with_recomputed_characteristics(pairs: DataFrame, deeds: DataFrame) -> DataFrame:
    """Add ``computed``, a struct of all six characteristics; null if either deed is missing."""
    normalized = normalize_deeds(deeds).withColumn("is_known", lit(True))
    joined = with_deed_fields(pairs, normalized, normalized.drop("deed_id").columns)
    has_both_deeds = col("source_is_known") & col("target_is_known")
    computed = when(has_both_deeds, struct(*compute_characteristics()))
    return joined.select(*pairs.columns, computed.alias("computed"))


def find_discrepancies(recomputed: DataFrame) -> DataFrame:
    """Return one row per stored value that is ``missing``, ``unfounded`` or ``wrong``."""
    values = explode_structs(
        build_struct(
            characteristic=column.name,
            stored_value=number(column.name),
            computed_value=number(f"computed.{column.name}"),
        )
        for column in DEED_LINKAGE.characteristics
    )
    stored = col("stored_value")
    computed = col("computed_value")
    problem = (
        when(stored.isNull() & computed.isNotNull(), "missing")
        .when(stored.isNotNull() & computed.isNull(), "unfounded")
        .when(F.abs(stored - computed) > TOLERANCE, "wrong")
    )
    has_binary_value = (stored.isin(0, 1) | computed.isin(0, 1)).eqNullSafe(True)
    changes_label = (
        col("characteristic") == DEED_LINKAGE.label.name
    ) & has_binary_value
    return (
        recomputed.select("pair_id", values)
        .select(
            "pair_id",
            "characteristic",
            *alias_columns(problem=problem),
            stored,
            computed,
        )
        .withColumn("changes_label", changes_label)
        .dropna(subset="problem")
    )
