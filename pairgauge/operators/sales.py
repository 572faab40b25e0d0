"""Merging of linked deeds into one record per sale."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    lit,
    sort_array,
    struct,
    when,
)

from pairgauge.functions.literals import alias_columns, explode_structs, build_struct
from pairgauge.functions.similarity import normalize_text
from pairgauge.operators.links import with_connected_component
from pairgauge.sources.scratch import materialize

MERGED_FIELDS = ("county_code", "apn", "address", "buyer_name", "seller_name")


def _select_most_frequent_values(clustered_deeds: DataFrame) -> DataFrame:
    """Select each field's mode per sale, breaking ties by latest load time, then smallest value."""
    values = explode_structs(
        build_struct(field=name, value=normalize_text(name)) for name in MERGED_FIELDS
    )
    age = lit("1970-01-01").cast("timestamp_ntz") - F.max("loaded_at")
    value_counts = (
        clustered_deeds.select("component", "loaded_at", values)
        .filter(col("value") != "")
        .groupBy("component", "field", "value")
        .agg(*alias_columns(rarity=-count("*"), age=age))
    )
    modes = value_counts.groupBy("component", "field").agg(
        *alias_columns(
            value=F.min(struct("rarity", "age", "value"))["value"], rivals=count("*")
        )
    )
    pivot_cols = {
        name: F.max(when(col("field") == name, col("value"))) for name in MERGED_FIELDS
    }
    conflict_count = count_if(col("rivals") > 1).cast("int")
    return modes.groupBy("component").agg(
        *alias_columns(**pivot_cols, disputed_fields=conflict_count)
    )


def merge_sales(deeds: DataFrame, links: DataFrame) -> DataFrame:
    """Return one row per connected component of linked deeds, and one per unlinked deed.

    Values are counted before the shuffle, so only the IDs of a large sale are collected in one task.
    """
    projected_deeds = deeds.select("deed_id", *MERGED_FIELDS, "sale_date", "loaded_at")
    clustered_deeds = materialize(with_connected_component(projected_deeds, links))
    sales = clustered_deeds.groupBy("component").agg(
        *alias_columns(
            sale_id=F.min("deed_id"),
            deed_ids=sort_array(collect_list("deed_id")),
            sale_date=F.min("sale_date"),
        )
    )
    return (
        sales.join(_select_most_frequent_values(clustered_deeds), "component", "left")
        .select("sale_id", "deed_ids", *MERGED_FIELDS, "sale_date", "disputed_fields")
        .fillna({"disputed_fields": 0})
    )
