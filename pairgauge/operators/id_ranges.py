"""A data-skipping filter that prunes files which cannot contain any id in a batch."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright

from pairgauge.sources.small import collect_small

# A batch's id range is split into about 2**SLOT_BITS buckets.
SLOT_BITS = 6


def build_id_range_filter(batch_df: DataFrame, key: str) -> Column:
    """Build a range predicate covering the batch's ids. Outliers add ranges rather than widen them."""
    min_id, max_id = batch_df.agg(F.min(key), F.max(key)).first()
    if min_id is None:
        return lit(False)
    bucket = shiftright(key, max(0, (max_id - min_id).bit_length() - SLOT_BITS))
    buckets_df = batch_df.groupBy(bucket).agg(F.min(key), F.max(key))
    ranges, previous_bucket_id = [], None
    for bucket_id, lower, upper in sorted(
        collect_small(buckets_df, 2**SLOT_BITS + 1, "ranges of ids")
    ):
        ranges.append(
            (ranges.pop()[0] if bucket_id - 1 == previous_bucket_id else lower, upper)
        )
        previous_bucket_id = bucket_id
    return reduce(or_, [col(key).between(lower, upper) for lower, upper in ranges])
