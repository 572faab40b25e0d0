"""Field normalization and comparison functions for deed records."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    datediff,
    greatest,
    length,
    levenshtein,
    lit,
    nullif,
    octet_length,
    replace,
    translate,
    trim,
    upper,
    when,
)

from pairgauge.functions.rates import safe_divide


def trim_to_null(col_name: str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return nullif(trim(col_name), lit(""))


def normalize_text(col_name: str) -> Column:
    """Trim leading and trailing spaces and uppercase ASCII letters.

    Other letters are unchanged, as their case mapping is locale-dependent and can alter the length.
    ASCII-only strings use ``upper``, which gives the same result as ``translate`` much faster.
    """
    trimmed = trim(col_name)
    translated = translate(trimmed, ascii_lowercase, ascii_uppercase)
    return when(octet_length(col_name) == length(col_name), upper(trimmed)).otherwise(
        translated
    )


def parcel_number() -> Column:
    """Normalize a deed's ``apn`` and remove spaces and dashes. An empty result becomes null."""
    return nullif(replace(replace(normalize_text("apn"), lit(" ")), lit("-")), lit(""))


def normalized_edit_distance(left: Column, right: Column) -> Column:
    """Return the Levenshtein distance divided by the length of the longer string.

    The result is null if either string is null or both are empty.
    """
    distance = when(left == right, 0).otherwise(levenshtein(left, right))
    return safe_divide(distance, greatest(length(left), length(right)))


def within_days(left: Column, right: Column, days: int) -> Column:
    """Return 1 if the dates are at most ``days`` apart, 0 if not, or null if either is null."""
    return (F.abs(datediff(left, right)) <= days).cast("int")
