"""Timestamp formatting in a given time zone, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    struct,
    timestamp_micros,
    to_csv,
    try_multiply,
    when,
)

TIMESTAMP_PATTERN = "yyyy-MM-dd'T'HH:mm:ss"
MONTH_PATTERN = "yyyy-MM"
ZONE_PATTERN = "z"


def format_in_time_zone(millis_col: str, time_zone: str, pattern: str) -> Column:
    """Format epoch milliseconds in ``time_zone``. Return null if outside Spark's timestamp range.

    Uses ``to_csv``, which takes a time zone option; ``date_format`` only uses the session's zone.
    """
    timestamp = timestamp_micros(try_multiply(millis_col, lit(1000)))
    formatted = to_csv(
        struct(timestamp), {"timeZone": time_zone, "timestampFormat": pattern}
    )
    return when(timestamp.isNotNull(), formatted)
