"""Strict JSON parsing and schema validation."""

from collections.abc import Iterator
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    is_variant_null,
    lit,
    size,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from pairgauge.functions.json_values import has_type
from pairgauge.functions.literals import build_struct
from pairgauge.session import default_settings

FieldPath = tuple[str, ...]


def allow_duplicate_json_keys(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that allows duplicate JSON keys, keeping each key's last value.

    Spark only exposes this as a session config, so it is set temporarily.
    """
    return default_settings(spark, {"spark.sql.variant.allowDuplicateKeys": "true"})


def with_json_object(df: DataFrame, text_column: str, object_column: str) -> DataFrame:
    """Add the text parsed as a variant, or null unless it is exactly one well-formed JSON object.

    Call this, and evaluate its result, within ``allow_duplicate_json_keys``.
    """
    # Spark ignores anything after the first value. To detect trailing content, wrap the text in an
    # array with its own hash as a sentinel, and check that the sentinel is the second element.
    text = col(text_column)
    sentinel = xxhash64(text)
    wrapped = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    is_object = (try_variant_get("_sealed", "$[1]", "long") == sentinel) & text.rlike(
        r"\A\s*\{"
    )
    parsed = when(is_object, try_variant_get("_sealed", "$[0]", "variant"))
    return (
        df.withColumn("_sealed", wrapped)
        .withColumn(object_column, parsed)
        .drop("_sealed")
    )


def _walk_schema_fields(
    schema: StructType, parent: FieldPath = ()
) -> Iterator[tuple[FieldPath, StructField]]:
    for field in schema:
        yield (*parent, field.name), field
        if isinstance(field.dataType, StructType):
            yield from _walk_schema_fields(field.dataType, (*parent, field.name))


def validate_json(df: DataFrame, text_column: str, schema: StructType) -> DataFrame:
    """Add schema ``violations`` and, for valid rows, the typed ``document``.

    Each violation has a dotted ``field`` path and a ``problem``: ``malformed`` (field ``$``) if the
    text is not a JSON object, ``wrong_type`` for a type mismatch, or ``missing`` if an existing
    object lacks a required field. Names are case-sensitive; undeclared fields are ignored.
    """
    fields = dict(_walk_schema_fields(schema))
    value_columns = {path: f"_value_{index}" for index, path in enumerate(fields)}
    check_columns = {path: f"_fits_{index}" for index, path in enumerate([(), *fields])}

    def extract_value(path: FieldPath) -> Column:
        return try_variant_get(
            "_root", "$" + "".join(f"['{name}']" for name in path), "variant"
        )

    def build_violation(path: FieldPath, field: StructField) -> Column:
        is_missing = col(value_columns[path]).isNull() | is_variant_null(
            value_columns[path]
        )
        problem = when(~is_missing & ~col(check_columns[path]), "wrong_type")
        if not field.nullable:
            problem = problem.when(
                is_missing & col(check_columns[path[:-1]]), "missing"
            )
        return build_struct(field=".".join(path), problem=problem)

    type_checks = {
        check_columns[path]: has_type(col(value_columns[path]), field.dataType)
        for path, field in fields.items()
    }
    candidates = array(
        build_struct(field="$", problem=when(~col(check_columns[()]), "malformed")),
        *[build_violation(path, field) for path, field in fields.items()],
    )
    return (
        with_json_object(df, text_column, "_root")
        .withColumns(
            {column: extract_value(path) for path, column in value_columns.items()}
        )
        .withColumns({check_columns[()]: col("_root").isNotNull(), **type_checks})
        .withColumn(
            "violations", F.filter(candidates, lambda x: x["problem"].isNotNull())
        )
        .withColumn(
            "document", when(size("violations") == 0, col("_root").try_cast(schema))
        )
        .select(*df.columns, "violations", "document")
    )
