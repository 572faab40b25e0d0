"""Near-duplicate detection for embeddings using sorted random projections (Charikar, 2002).

Each pass sorts all vectors by a random-hyperplane bit code and compares each vector with a sliding
window of its successors. If a run of vectors with the same code prefix exceeds the window, the
window extends to the end of the run, so large groups do not lose links. The sorted order is split
into blocks of ``stretch`` vectors, and a task compares one pair of blocks (a tile).

The passes shuffle 32-byte signatures instead of full vectors. Vectors are fetched once per
candidate pair that passes the signature filter, and once per tile for members of dense clusters,
whose pairs are never enumerated.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    expr,
    forall,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    shiftright,
    zeroifnull,
)

from pairgauge.functions.literals import alias_columns
from pairgauge.llm.common.rows import join_results, deduplicate_by_id, settle
from pairgauge.llm.dedup.projections import (
    CODE_BITS,
    CODE_SCHEMA,
    LINK_SCHEMA,
    SIGNATURE_SCHEMA,
    CANDIDATE_SCHEMA,
    Projections,
)
from pairgauge.operators.components import connected_components
from pairgauge.operators.ordered import with_running_total
from pairgauge.operators.skew import lookup_join

PASS_KEYS = ["dimension", "pass"]
TILE_KEYS = [*PASS_KEYS, "first", "second"]


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _windows(
    distinct_df: DataFrame, projections: Projections, window: int
) -> DataFrame:
    """Compute each vector's ``rank`` per pass and its window bounds, ``back`` to ``reach``."""
    codes_df = distinct_df.mapInArrow(projections.code_rows, CODE_SCHEMA).withColumn(
        "rows", lit(1)
    )
    cumulative_df = with_running_total(codes_df, PASS_KEYS, ["code", "vec_id"], "rows")
    code_prefix = shiftright("code", CODE_BITS - projections.run_bits)
    ranked_df = settle(
        cumulative_df.select(
            "vec_id",
            *PASS_KEYS,
            *alias_columns(run=code_prefix, rank=col("rows_before")),
        )
    )
    runs_df = ranked_df.groupBy(*PASS_KEYS, "run").agg(
        *alias_columns(back=F.min("rank"), reach=F.max("rank"))
    )
    long_runs_df = settle(runs_df.filter(col("reach") - col("back") > window))
    return lookup_join(
        ranked_df, long_runs_df, [*PASS_KEYS, "run"], "left"
    ).withColumns(
        {
            "back": greatest(least("back", col("rank") - window), lit(0)),
            "reach": greatest("reach", col("rank") + window),
        }
    )


def _find_candidates(
    distinct_df: DataFrame, projections: Projections, window: int, stretch: int
) -> DataFrame:
    """Find pairs and dense clusters that pass the signature filter in any window of any pass."""
    block, first_block, last_block = (
        expr(f"{name} div {stretch}") for name in ("rank", "back", "reach")
    )
    signatures_df = distinct_df.mapInArrow(projections.sign_rows, SIGNATURE_SCHEMA)
    windows_df = _windows(distinct_df, projections, window).join(
        settle(signatures_df), "vec_id"
    )
    tiles_df = windows_df.withColumn(
        "met", explode(sequence(first_block, last_block))
    ).select(
        *PASS_KEYS,
        *alias_columns(
            stretch=block, first=least(block, "met"), second=greatest(block, "met")
        ),
        *["vec_id", "rank", "reach", "signature"],
    )
    return tiles_df.groupBy(*TILE_KEYS).applyInArrow(
        lambda tile: projections.screen_tile(tile), CANDIDATE_SCHEMA
    )


def _verify_candidates(
    candidates_df: DataFrame, distinct_df: DataFrame, projections: Projections
) -> DataFrame:
    """Verify candidates using the cosine similarity of their full vectors."""
    candidate_pairs_df = candidates_df.filter(isnotnull("other_id"))
    pairs_df = candidate_pairs_df.groupBy("vec_id", "other_id").agg(
        collect_set("pass").alias("passes")
    )
    other_df = distinct_df.withColumnsRenamed(
        {"vec_id": "other_id", "embedding": "other_embedding", "copies": "other_copies"}
    )
    for join_key, lookup_df in {"vec_id": distinct_df, "other_id": other_df}.items():
        pairs_df = lookup_join(
            pairs_df, lookup_df, [join_key], keys_from=candidate_pairs_df
        )
    dense_tiles = lookup_join(
        candidates_df.filter(isnull("other_id")), distinct_df, ["vec_id"]
    ).groupBy(*TILE_KEYS)
    dense_links_df = dense_tiles.applyInArrow(
        lambda tile: projections.link_tile(tile), LINK_SCHEMA
    )
    return pairs_df.mapInArrow(projections.link_pairs, LINK_SCHEMA).unionByName(
        dense_links_df
    )


def _aggregate_links(links_df: DataFrame) -> DataFrame:
    """Aggregate links from all passes into ``n_links`` and ``component_id`` per linked vector."""
    deduped_df = links_df.filter("not is_stray").unionByName(
        links_df.filter("is_stray").distinct()
    )
    counts_df = deduped_df.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    nodes_df = connected_components(links_df.select("vec_id", "other_id")).toDF(
        "vec_id", "component"
    )
    min_ids_df = settle(
        nodes_df.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    )
    return counts_df.join(
        lookup_join(nodes_df, min_ids_df, ["component"]).drop("component"), "vec_id"
    )


def link_similar_vectors(
    vectors_df: DataFrame,
    threshold: float = 0.95,
    window: int = 32,
    recall: float = 0.999,
    stretch: int = 512,
    seed: int = 11,
) -> DataFrame:
    """Link rows, keyed by ``vec_id``, whose ``embedding`` cosine similarity is >= ``threshold``.

    Adds ``n_links`` (number of directly linked vectors), ``component_id`` (smallest id in the
    connected component) and ``kept`` (true for the row with that id). Pairs below the threshold
    are never linked. The number of passes is derived from the table size, so that a pair exactly
    at the threshold is found with probability ``recall``, and more similar pairs with higher
    probability. ``stretch`` is the maximum side length of a tile.

    Vectors that are null, empty or all zeros, or contain a null, NaN or infinity, are never linked,
    nor are vectors of different dimensions. Identical vectors are compared once but counted
    individually. Rows with a null id are dropped, and the rest are deduplicated by id. Other
    columns are passed through unless an output column overwrites them. Empty input produces an
    empty result.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "threshold must be above 0 and at most 1, and recall between 0 and 1."
        )
    vectors_df = deduplicate_by_id(vectors_df, "vec_id")
    valid_df = vectors_df.select(col("vec_id").cast("long"), "embedding").filter(
        _is_finite_nonzero(col("embedding"))
    )
    distinct_df = settle(
        valid_df.groupBy("embedding").agg(
            *alias_columns(vec_id=F.min("vec_id"), copies=count("*"))
        )
    )
    projections = Projections.planned(
        distinct_df.count(), threshold, window, recall, seed
    )
    candidates_df = settle(_find_candidates(distinct_df, projections, window, stretch))
    linked_df = _aggregate_links(
        settle(_verify_candidates(candidates_df, distinct_df, projections))
    )
    link_stats_df = distinct_df.join(linked_df, "vec_id", "left").select(
        "embedding",
        (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
        coalesce("component_id", "vec_id").alias("component_id"),
    )
    matched_df = lookup_join(
        valid_df, settle(link_stats_df.filter("n_links > 0")), ["embedding"]
    ).drop("embedding")
    component_id = coalesce("component_id", "vec_id")
    return join_results(vectors_df, matched_df, "vec_id").withColumns(
        {
            "n_links": zeroifnull("n_links"),
            "component_id": component_id,
            "kept": component_id == col("vec_id"),
        }
    )
