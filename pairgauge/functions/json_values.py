"""JSON type detection for variant columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    map_from_arrays,
    schema_of_variant,
    substring,
    try_element_at,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructType,
)

# Maps the prefix of Spark's variant type name to a JSON type. Covers every type except number.
JSON_TYPES_BY_PREFIX = {
    "OBJE": "object",
    "ARRA": "array",
    "STRI": "string",
    "BOOL": "boolean",
    "VOID": "null",
}

# Expected JSON type for each Spark field type.
JSON_TYPES_BY_SPARK_TYPE = {
    ArrayType: "array",
    StringType: "string",
    BooleanType: "boolean",
    DoubleType: "number",
    FloatType: "number",
}


def get_json_type(value: Column) -> Column:
    """Return ``object``, ``array``, ``string``, ``boolean``, ``number`` or ``null``.

    A missing value is also reported as ``null``.
    """
    type_name = coalesce(schema_of_variant(value), lit("VOID"))
    type_map = map_from_arrays(
        lit(list(JSON_TYPES_BY_PREFIX)), lit(list(JSON_TYPES_BY_PREFIX.values()))
    )
    return coalesce(try_element_at(type_map, substring(type_name, 1, 4)), lit("number"))


def has_type(value: Column, data_type: DataType) -> Column:
    """Check whether a JSON value matches ``data_type``. Quoted numbers count as strings.

    Integers must have no fraction or exponent and must fit in the target type.
    """
    if isinstance(data_type, IntegralType):
        return (schema_of_variant(value) == "BIGINT") & value.try_cast(
            data_type
        ).isNotNull()
    if isinstance(data_type, StructType):
        return value.try_cast("map<string,variant>").isNotNull()
    return get_json_type(value) == JSON_TYPES_BY_SPARK_TYPE[type(data_type)]
