"""Ratios and classification metrics with defined results for division by zero.

For a given class, ``tp`` is the number of true positives, ``actual`` the number of rows labeled as
that class, ``predicted`` the number predicted as that class, and ``total`` the overall row count.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_divide

Count = Column | str


def safe_divide(
    numerator: Count, denominator: Count, default: float | None = None
) -> Column:
    """Return ``numerator / denominator``, or ``default`` if the denominator is 0."""
    quotient = try_divide(numerator, denominator)
    return quotient if default is None else coalesce(quotient, lit(default))


def precision(tp: Count, predicted: Count) -> Column:
    """Return the precision for a class, or 0 if the class is never predicted."""
    return safe_divide(tp, predicted, 0.0)


def f1(tp: Column, actual: Column, predicted: Column) -> Column:
    """Return the harmonic mean of precision and recall, or 0 if both are 0."""
    return safe_divide(2 * tp, actual + predicted, 0.0)


def false_positive_rate(
    tp: Column, actual: Column, predicted: Column, total: Column
) -> Column:
    """Return the false positive rate for a class, or NaN if there are no actual negatives."""
    return safe_divide(predicted - tp, total - actual, math.nan)
