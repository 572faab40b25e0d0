"""Random forest training, using Spark ML or aggregated counts. Trees are stored as node tables."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession

from pairgauge.operators import counted_forest
from pairgauge.operators.features import (
    EmptyTrainingSetError,
    deterministic_rand,
    feature_vector,
)
from pairgauge.operators.voting import MAX_NODES, Node, Tree, VotingForest
from pairgauge.sources.scratch import cached, new_scratch_folder
from pairgauge.sources.small import collect_small
from pairgauge.spec import SEED

# Every partition shuffles statistics for all active nodes, so the partition count scales with the
# table: n rows use sqrt(n / PARTITION_SCALE) partitions, until each holds MAX_PARTITION_ROWS.
PARTITION_SCALE = 1024
MAX_PARTITION_ROWS = 250_000

# Tells Spark ML that there are two classes, even if the training data contains only one.
BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class _FittedForest(RandomForestClassificationModel):
    """Stops PySpark from eagerly wrapping every tree, which takes longer than the fit itself."""

    @property
    def trees(self):
        return super().trees


class _ForestClassifier(RandomForestClassifier):
    def _create_model(self, java_model) -> _FittedForest:
        return _FittedForest(java_model)


@dataclass(frozen=True)
class ForestModel(VotingForest):
    """A fitted forest with impurity-based feature importances."""

    importances: Mapping[str, float]


def read_trees(
    spark: SparkSession, model: RandomForestClassificationModel, features: Sequence[str]
) -> dict[int, Tree]:
    """Extract the trees of a Spark ML forest by saving it and reading back the node data."""
    model_path = new_scratch_folder(spark)
    model.write().session(spark).save(model_path)
    nodes_df = spark.read.parquet(f"{model_path}/data").select(
        "treeID",
        *[
            f"nodeData.{name}"
            for name in ("id", "prediction", "leftChild", "rightChild")
        ],
        *[
            f"nodeData.split.{name}"
            for name in ("featureIndex", "leftCategoriesOrThreshold")
        ],
    )
    # Spark ML numbers a tree's nodes from 0, with every parent before its children.
    trees, node_numbers = defaultdict(dict), {}
    for row in sorted(collect_small(nodes_df, MAX_NODES, "forest nodes")):
        tree_no, node_id, node_class, left, right, feature_index, threshold = row
        node_no = node_numbers.get((tree_no, node_id), 1)
        if left < 0:
            trees[tree_no][node_no] = Node(node_class=node_class)
        else:
            trees[tree_no][node_no] = Node(
                features[feature_index], threshold[0], node_class
            )
            node_numbers |= {
                (tree_no, left): 2 * node_no,
                (tree_no, right): 2 * node_no + 1,
            }
    return dict(trees)


def _cached_vectors(
    labelled_df: DataFrame, num_rows: int, features: Sequence[str]
) -> AbstractContextManager[DataFrame]:
    num_partitions = math.ceil(
        max(math.sqrt(num_rows / PARTITION_SCALE), num_rows / MAX_PARTITION_ROWS)
    )
    sorted_df = labelled_df.repartition(num_partitions, "pair_id").sortWithinPartitions(
        "pair_id"
    )
    vectors_df = sorted_df.select("label", feature_vector(features))
    return cached(vectors_df.withMetadata("label", BINARY_LABEL_METADATA))


@dataclass(frozen=True)
class ForestLearner:
    """Random forest hyperparameters. A single-tree forest uses all rows and all features.

    By default the forest is fitted on every training row. With ``max_fit_rows``, it is fitted on a
    deterministic sample of about that size; testing and scoring always use all rows.

    Spark ML stores a bootstrap draw per row and tree, and scans them all at every level. If there
    would be more than ``max_row_draws``, the forest is trained on aggregated counts of the same
    rows instead. The same rules apply, so the result differs only as it would with another seed.
    Set it to ``None`` to always use Spark ML.
    """

    methodology: ClassVar[str] = "RandomForest"

    num_trees: int = 256
    max_depth: int = 4
    max_bins: int = 32
    impurity: str = "gini"
    feature_subset: str = "auto"
    seed: int = SEED
    max_fit_rows: int | None = None
    max_row_draws: int | None = 1 << 25

    def _rows_to_fit(self, labelled_df: DataFrame) -> tuple[DataFrame, int]:
        num_rows = labelled_df.count()
        if self.max_fit_rows is not None and num_rows > self.max_fit_rows:
            labelled_df = labelled_df.filter(
                deterministic_rand(["pair_id"], ~self.seed)
                < self.max_fit_rows / num_rows
            )
            num_rows = labelled_df.count()
        if not num_rows:
            raise EmptyTrainingSetError()
        return labelled_df, num_rows

    def prepared(
        self, labelled_df: DataFrame, features: Sequence[str]
    ) -> AbstractContextManager[DataFrame]:
        """Return a context manager that yields the training rows as cached feature vectors.

        Partitioning and order depend only on ``pair_id``, so a fit is reproducible on any cluster.
        """
        return _cached_vectors(*self._rows_to_fit(labelled_df), features)

    def grow(self, vectors_df: DataFrame) -> RandomForestClassificationModel:
        """Fit a Spark ML random forest on prepared feature vectors."""
        return _ForestClassifier(
            numTrees=self.num_trees,
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            impurity=self.impurity,
            featureSubsetStrategy=self.feature_subset,
            bootstrap=self.num_trees > 1,
            seed=self.seed,
        ).fit(vectors_df)

    def _fit_counted(
        self, labelled_df: DataFrame, num_rows: int, features: Sequence[str]
    ) -> ForestModel:
        if self.max_bins < 2 or not 0 <= self.max_depth <= 30:
            raise ValueError(
                "A forest needs two or more bins and a depth from 0 to 30."
            )
        grid = counted_forest.build_bin_grid(
            labelled_df, features, num_rows, self.max_bins, self.seed
        )
        splits = counted_forest.find_splits(
            counted_forest.count_cells(labelled_df, grid),
            grid,
            num_trees=self.num_trees,
            max_depth=self.max_depth,
            impurity=self.impurity,
            feature_subset=self.feature_subset,
            seed=self.seed,
        )
        trees = {
            tree_no: counted_forest.build_tree(tree_splits, grid, self.max_depth)
            for tree_no, tree_splits in enumerate(splits)
        }
        return ForestModel(
            features,
            trees,
            counted_forest.compute_feature_importances(trees, splits, features),
        )

    def fit(self, labelled_df: DataFrame, features: Sequence[str]) -> ForestModel:
        """Fit a forest on rows with ``pair_id``, ``label`` and imputed features."""
        labelled_df, num_rows = self._rows_to_fit(labelled_df)
        if (
            self.max_row_draws is not None
            and num_rows * self.num_trees > self.max_row_draws
        ):
            return self._fit_counted(labelled_df, num_rows, features)
        with _cached_vectors(labelled_df, num_rows, features) as vectors_df:
            model = self.grow(vectors_df)
        importances = dict(zip(features, model.featureImportances.toArray().tolist()))
        trees = read_trees(labelled_df.sparkSession, model, features)
        return ForestModel(features, trees, importances)
