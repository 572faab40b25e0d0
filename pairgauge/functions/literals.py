"""Helpers for building literal, struct and array columns."""

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, col, from_json, inline, lit, struct
from pyspark.sql.types import StructType


def alias_columns(**fields: Any) -> list[Column]:
    """Alias each column or literal to its keyword name, for use in ``select`` or ``agg``."""
    return [lit(value).alias(name) for name, value in fields.items()]


def build_struct(**fields: Any) -> Column:
    """Build a struct from columns or literals, using the keywords as field names."""
    return struct(*alias_columns(**fields))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Explode each input row into one row per struct, with the struct fields as columns."""
    return inline(array(*structs))


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build a numeric array literal.

    The values are passed as a single JSON string, which Spark constant-folds during planning;
    ``lit`` would need a JVM call and a plan node per element.
    """
    return from_json(
        lit(json.dumps(values, separators=(",", ":"))), f"array<{element_type}>"
    )


def conform_to_schema(
    input_cols: Sequence[str], schema: StructType, defaults: Mapping[str, Any]
) -> list[Column]:
    """Return columns cast to ``schema``, filling missing ones with their default or null."""
    return [
        (col(field.name) if field.name in input_cols else lit(defaults.get(field.name)))
        .cast(field.dataType)
        .alias(field.name)
        for field in schema
    ]
