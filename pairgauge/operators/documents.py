"""Build metric documents from DataFrames and flatten them back into rows and columns.

A *part* is a DataFrame with at most one row whose columns are document fields.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    first,
    posexplode_outer,
    struct,
    when,
)

from pairgauge.functions.literals import conform_to_schema, alias_columns, build_struct
from pairgauge.functions.similarity import trim_to_null
from pairgauge.operators.profile import STATISTICS
from pairgauge.run import Run
from pairgauge.sources.schemas import CHARACTERISTIC_INFO, METRIC_DOCS, PROVIDER_INFO
from pairgauge.spec import Characteristic, LinkageSpec


def is_eligible() -> Column:
    """Return whether a deed has the non-blank parcel number required for labelling."""
    return trim_to_null("apn").isNotNull()


def to_documents(df: DataFrame, run: Run) -> DataFrame:
    """Conform each row to the metric document schema, filling missing fields from the run."""
    spec = run.spec
    defaults = {
        "run_id": run.run_id,
        "linkage_name": spec.name,
        "linkage_version": spec.version,
        "methodology": run.methodology,
        **run.start_fields,
        "roles_checked": True,
        "source_info": struct(
            *conform_to_schema([], PROVIDER_INFO, {"name": spec.source})
        ),
        "target_info": struct(
            *conform_to_schema([], PROVIDER_INFO, {"name": spec.target})
        ),
    }
    return df.select(*conform_to_schema(df.columns, METRIC_DOCS.all_columns, defaults))


def combine_parts(*parts: DataFrame) -> DataFrame:
    """Merge the columns of all parts into a single row. Columns from empty parts are null."""
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return unioned.agg(
        *[first(name, ignorenulls=True).alias(name) for name in unioned.columns]
    )


def build_populations_part(deeds: DataFrame, spec: LinkageSpec) -> DataFrame:
    """Count each provider's total deeds and deeds eligible for labelling."""

    def build_provider_info(provider: str) -> Column:
        is_provider = col("provider") == provider
        return build_struct(
            name=provider,
            population=count_if(is_provider),
            eligible_population=count_if(is_provider & is_eligible()),
        )

    return deeds.agg(
        build_provider_info(spec.source).alias("source_info"),
        build_provider_info(spec.target).alias("target_info"),
    )


def build_declared_info(characteristic: Characteristic) -> Column:
    """Build a characteristic's info struct with its name and hit score but no statistics."""
    declared_fields = {
        "name": characteristic.name,
        "hit_score": characteristic.hit_score,
    }
    return struct(*conform_to_schema([], CHARACTERISTIC_INFO, declared_fields))


def build_characteristics_section(
    profiles: DataFrame,
    characteristics: Sequence[Characteristic],
    label: Characteristic | None = None,
) -> DataFrame:
    """Build the characteristic list and optional label info from profiles that cover them.

    Documents list their characteristics in reverse declaration order.
    """
    aliases = {"name": col("characteristic"), "mean": col("avg")}
    info = struct(
        *conform_to_schema(["hit_score", *STATISTICS], CHARACTERISTIC_INFO, aliases)
    )

    def get_profile_info(target: Characteristic) -> Column:
        is_target = (col("info.name") == target.name) & (
            col("hit_score") == target.hit_score
        )
        return first(when(is_target, col("info")), ignorenulls=True)

    fields = [
        array(*map(get_profile_info, reversed(characteristics))).alias(
            "characteristic_list"
        )
    ]
    if label:
        fields.append(get_profile_info(label).alias("label_info"))
    return profiles.withColumn("info", info).agg(*fields)


def explode_characteristics(documents: DataFrame) -> DataFrame:
    """Return one row per document and characteristic, with its ``position`` and ``info`` struct.

    A document with no characteristics yields a single row with position -1.
    """
    exploded = posexplode_outer("characteristic_list").alias("position", "info")
    return documents.select("*", exploded).fillna({"position": -1})


def performance_metric_columns() -> list[Column]:
    """Return columns for a document's accuracy and weighted precision, recall, F1 and FPR."""
    performance = col("performance")
    return alias_columns(
        accuracy=performance["accuracy"],
        weighted_precision=performance["precision"],
        weighted_recall=performance["recall"],
        weighted_f1=performance["f1"],
        weighted_fpr=performance["false_positive_rate"],
    )
