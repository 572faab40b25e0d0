"""Connected components by randomised contraction.

Each node picks as its leader the lowest-ranked node among itself and its neighbours in a
pseudo-random ordering. The edges between leaders form a smaller graph, which is contracted again
until no edges remain. Each iteration is expected to remove a constant fraction of the nodes, so
even a long chain converges in a logarithmic number of iterations
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from pairgauge.functions.literals import alias_columns, explode_structs, build_struct
from pairgauge.operators.skew import lookup_join
from pairgauge.sources.scratch import materialize, drop_materialized

# Reusing an ordering for a few steps collapses small components quickly; changing it breaks up chains.
STEPS_PER_ORDER = 3


def _normalize_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Drop self-loops and materialize the distinct edges as (``a``, ``b``) with ``a < b``."""
    valid_edges = edges.filter(col(src) != col(dst))
    return materialize(
        valid_edges.select(
            *alias_columns(a=least(src, dst), b=greatest(src, dst))
        ).distinct()
    )


def _elect_leaders(edges: DataFrame, order: int) -> DataFrame:
    """Return the ``leader`` of each ``node`` that has at least one edge."""
    a, b = col("a"), col("b")
    rank_a = xxhash64(lit(order), a)
    rank_b = xxhash64(lit(order), b)
    candidates = edges.select(
        *alias_columns(
            first=when(rank_a < rank_b, a).otherwise(b), rank=least(rank_a, rank_b)
        ),
        explode_structs([build_struct(node=a), build_struct(node=b)]),
    )
    return materialize(
        candidates.groupBy("node").agg(min_by("first", "rank").alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    joined = edges
    for endpoint in ("a", "b"):
        joined = lookup_join(
            joined,
            leaders.toDF(endpoint, f"leader_{endpoint}"),
            [endpoint],
            keys_from=edges,
        )
    return _normalize_edges(joined, "leader_a", "leader_b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each non-isolated ``node``, given a two-column edge list.

    A component is identified by one of its node IDs. Each iteration is materialized to shared
    storage, so losing an executor requires recomputing at most one iteration.
    """
    edges = _normalize_edges(edges, *edges.columns)
    levels = []
    while not levels or not edges.isEmpty():
        levels.append(_elect_leaders(edges, order=len(levels) // STEPS_PER_ORDER))
        edges, previous_df = _contract_edges(edges, levels[-1]), edges
        drop_materialized(previous_df)

    components = levels.pop().toDF("node", "component")
    for leaders in reversed(levels):
        joined = lookup_join(
            leaders, components.toDF("leader", "component"), ["leader"], "left"
        )
        component = coalesce("component", "leader").alias("component")
        components, previous_df = (
            materialize(joined.select("node", component)),
            components,
        )
        drop_materialized(previous_df, leaders)
    return components
