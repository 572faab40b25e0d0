"""A persistable forest bundled with the metadata needed to score raw pairs.

A model directory contains ``nodes``, a Parquet table with the ``saved_forests`` schema, and
``metadata``, a single JSON line with the linkage spec, feature order, fill values and null policy.
The metadata is written last, so its presence marks a complete save.
"""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from pairgauge.functions.scores import count_true, number
from pairgauge.operators.features import NullPolicy, fill_features
from pairgauge.operators.voting import VotingForest, load_forest
from pairgauge.spec import LinkageSpec, parse_spec

FOREST_NAME = "model"
SCORES = ("match_votes", "probability", "prediction")


@dataclass(frozen=True)
class MatchModel:
    """A forest with the linkage spec and null policy used to train it."""

    forest: VotingForest
    spec: LinkageSpec
    null_policy: str = NullPolicy.ONE

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, failing if the path already exists."""
        policy = NullPolicy(self.null_policy)
        fill_values = {
            feature.name: policy.fill_value(feature) for feature in self.spec.features
        }
        metadata = {
            "spec": asdict(self.spec),
            "null_policy": policy,
            "fill_values": fill_values,
        }
        self.forest.node_table(spark, FOREST_NAME).coalesce(1).write.parquet(
            f"{path}/nodes"
        )
        metadata_df = spark.range(1, numPartitions=1).select(lit(json.dumps(metadata)))
        metadata_df.write.text(f"{path}/metadata")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MatchModel":
        metadata = json.loads(spark.read.text(f"{path}/metadata").first()[0])
        spec = parse_spec(json.dumps(metadata["spec"]))
        nodes = spark.read.parquet(f"{path}/nodes")
        forest = load_forest(nodes, FOREST_NAME, spec.feature_names)
        return cls(forest, spec, metadata["null_policy"])

    def score(self, pairs: DataFrame) -> DataFrame:
        """Impute missing features as in training and add the ``SCORES`` columns.

        Under ``NullPolicy.DROP``, pairs with missing features get null scores.
        """
        if self.null_policy != NullPolicy.DROP:
            return self.forest.score(fill_features(pairs, self.spec, self.null_policy))
        null_count = count_true(
            number(name).isNull() for name in self.spec.feature_names
        )
        scored = self.forest.score(
            fill_features(pairs.withColumn("_missing", null_count), self.spec)
        )
        masked_scores = {name: when(col("_missing") == 0, col(name)) for name in SCORES}
        return scored.withColumns(masked_scores).drop("_missing")
