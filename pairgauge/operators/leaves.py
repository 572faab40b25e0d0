"""Tree traversal that counts the labelled rows reaching each leaf."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    isnull,
    when,
)

from pairgauge.functions.literals import array_literal, alias_columns
from pairgauge.operators.grid import Grid
from pairgauge.operators.voting import VotingForest
from pairgauge.sources.schemas import DOUBLE, INT, STRING, nullable_struct
from pairgauge.sources.small import create_small_df

# A node with its global index (``place``), its feature index (``axis``) and the global indices
# of its children. A leaf has a null ``axis`` and points to itself.
LINKED_NODE = nullable_struct(
    forest_name=STRING,
    tree_no=INT,
    node_no=INT,
    depth=INT,
    node_class=DOUBLE,
    place=INT,
    axis=INT,
    threshold=DOUBLE,
    left=INT,
    right=INT,
)
TRAVERSAL_COLUMNS = ("axis", "threshold", "left", "right")


def _build_linked_nodes(
    forests: Mapping[str, VotingForest], features: Sequence[str]
) -> list[dict]:
    linked_nodes = []
    for name, forest in forests.items():
        for tree_no, tree in forest.trees.items():
            node_indices = {
                node_no: index for index, node_no in enumerate(tree, len(linked_nodes))
            }
            linked_nodes += [
                {
                    "forest_name": name,
                    "tree_no": tree_no,
                    "node_no": node_no,
                    "depth": node_no.bit_length() - 1,
                    "node_class": node.node_class,
                    "place": node_indices[node_no],
                    "axis": None if node.is_leaf else features.index(node.feature),
                    "threshold": node.threshold,
                    "left": node_indices[node_no if node.is_leaf else 2 * node_no],
                    "right": node_indices[node_no if node.is_leaf else 2 * node_no + 1],
                }
                for node_no, node in tree.items()
            ]
    return linked_nodes


def count_rows_per_leaf(
    labelled_df: DataFrame, forests: Mapping[str, VotingForest], features: Sequence[str]
) -> DataFrame:
    """Return every leaf of the forests with the number of rows and matches that reach it.

    Rows are first aggregated by grid cell, and the cells traverse the trees one level per join.
    The nodes are safe to broadcast because their count was checked when the forests were loaded.
    """
    spark = labelled_df.sparkSession
    grid = Grid.of_splits(
        features, [split for forest in forests.values() for split in forest.splits]
    )
    linked_nodes = _build_linked_nodes(forests, features)
    nodes_df = create_small_df(spark, linked_nodes, LINKED_NODE)
    root_indices = array_literal(
        [node["place"] for node in linked_nodes if node["depth"] == 0], "int"
    )

    # Cells are small but compute-heavy, so repartition explicitly to prevent partition coalescing.
    traversal_df = (
        grid.locate(labelled_df)
        .groupBy(*grid.bin_columns)
        .agg(
            *alias_columns(row_count=count("*"), match_rows=count_if(col("label") == 1))
        )
        .repartition(spark.sparkContext.defaultParallelism, *grid.bin_columns)
        .select("row_count", "match_rows", array(*grid.inner_points()).alias("point"))
        .withColumn("place", explode(root_indices))
    )
    node_lookup_df = broadcast(nodes_df.select("place", *TRAVERSAL_COLUMNS))
    goes_left = col("point")[col("axis")] <= col("threshold")
    child_index = when(goes_left, col("left")).otherwise(col("right"))
    for _ in range(max((node["depth"] for node in linked_nodes), default=0)):
        traversal_df = (
            traversal_df.join(node_lookup_df, "place", "left")
            .withColumn("place", child_index)
            .drop(*TRAVERSAL_COLUMNS)
        )
    leaf_counts_df = traversal_df.groupBy("place").agg(
        *alias_columns(row_count=F.sum("row_count"), match_rows=F.sum("match_rows"))
    )
    return (
        nodes_df.filter(isnull("axis"))
        .join(leaf_counts_df, "place", "left")
        .drop("place", *TRAVERSAL_COLUMNS)
        .fillna(0, ["row_count", "match_rows"])
    )
