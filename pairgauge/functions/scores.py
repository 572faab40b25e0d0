"""Column expressions for a record pair's characteristics: values, hits and labels."""

import math
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, nanvl, signum, when

from pairgauge.spec import Characteristic

# Finite substitute for infinity, since ML estimators reject infinite values.
NEAR_INFINITY = 1e100


def number(name: str) -> Column:
    """Cast a column to double, converting NaN to null."""
    return nanvl(col(name).cast("double"), lit(None))


def fill_missing(characteristic: Characteristic, fill_value: float) -> Column:
    """Return the characteristic's value, replacing null and NaN with ``fill_value``."""
    return coalesce(number(characteristic.name), lit(fill_value))


def is_hit(characteristic: Characteristic) -> Column:
    """Check whether the two records fully agree on the characteristic. False if it is missing."""
    return col(characteristic.name).eqNullSafe(characteristic.hit_score)


def is_unambiguous(characteristic: Characteristic) -> Column:
    """Check whether the value is exactly 0 or 1, so it can be used as a label."""
    return col(characteristic.name).isin(0, 1)


def is_disagreement(characteristic: Characteristic) -> Column:
    """Check whether the two records fully disagree on the characteristic."""
    return is_unambiguous(characteristic) & ~is_hit(characteristic)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, in a form that supports predicate pushdown."""
    return reduce(or_, conditions)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row. Conditions must not be null."""
    return reduce(add, [condition.cast("int") for condition in conditions])


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true as a comma-separated string, in input order."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def finite(name: str) -> Column:
    """Replace infinities in an imputed feature with ``NEAR_INFINITY``, preserving the sign."""
    value = col(name)
    return when(F.abs(value) == math.inf, signum(value) * NEAR_INFINITY).otherwise(
        value
    )
