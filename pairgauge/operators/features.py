"""Prepare training data from scored pairs: labelling, null handling and deterministic splits."""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from pairgauge.functions.literals import alias_columns, explode_structs, build_struct
from pairgauge.functions.scores import (
    any_of,
    fill_missing,
    finite,
    is_hit,
    is_unambiguous,
)
from pairgauge.operators.profile import cast_characteristics_to_double, profile
from pairgauge.spec import SEED, Characteristic, LinkageSpec


class EmptyTrainingSetError(ValueError):
    """Raised when there are no labelled rows to train a model on."""

    def __init__(self):
        super().__init__("There are no labelled rows to train on.")


class NullPolicy(StrEnum):
    """Strategy for handling missing feature values."""

    ZERO = "zero"
    """Impute 0, which for a score means perfect agreement."""
    ONE = "one"
    """Impute the feature's fill value, which represents full disagreement (1 for a score)."""
    DROP = "drop"
    """Drop rows with any missing feature."""

    def fill_value(self, feature: Characteristic) -> float:
        return feature.fill_value if self is NullPolicy.ONE else 0.0


def fill_features(
    pairs: DataFrame, spec: LinkageSpec, null_policy: str = NullPolicy.ONE
) -> DataFrame:
    """Cast the spec's features to double and impute or drop missing values per ``null_policy``."""
    policy = NullPolicy(null_policy)
    if policy is NullPolicy.DROP:
        return cast_characteristics_to_double(
            pairs.dropna(subset=spec.feature_names), spec.features
        )
    return pairs.withColumns(
        {
            feature.name: fill_missing(feature, policy.fill_value(feature))
            for feature in spec.features
        }
    )


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble imputed features into the ``features`` vector column expected by Spark ML."""
    metadata = {"ml_attr": {"num_attrs": len(features)}}
    return array_to_vector(array(*map(finite, features))).alias(
        "features", metadata=metadata
    )


def label_all(
    pairs: DataFrame, spec: LinkageSpec, null_policy: str = NullPolicy.ONE
) -> DataFrame:
    """Apply the null policy and add ``label``: 1 if the label characteristic hits, otherwise 0."""
    label = is_hit(spec.label).cast("double")
    return fill_features(pairs, spec, null_policy).withColumn("label", label)


def label_unambiguous(
    pairs: DataFrame, spec: LinkageSpec, null_policy: str = NullPolicy.ONE
) -> DataFrame:
    """Apply ``label_all`` to pairs that fully agree or fully disagree on the label characteristic."""
    return label_all(pairs.filter(is_unambiguous(spec.label)), spec, null_policy)


def label_by_specs(pairs: DataFrame, specs: Sequence[LinkageSpec]) -> DataFrame:
    """Label the unambiguous pairs for each spec in a single scan, returning features as an array."""
    training_rows = [
        when(
            is_unambiguous(spec.label),
            build_struct(
                spec_name=spec.name,
                pair_id=col("pair_id"),
                label=is_hit(spec.label).cast("double"),
                features=array(
                    *[
                        fill_missing(column, column.fill_value)
                        for column in spec.features
                    ]
                ),
            ),
        )
        for spec in specs
    ]
    unambiguous_pairs = pairs.filter(
        any_of(is_unambiguous(spec.label) for spec in specs)
    )
    return unambiguous_pairs.select(explode_structs(training_rows)).filter(
        col("spec_name").isNotNull()
    )


def profile_null_policies(pairs: DataFrame, spec: LinkageSpec) -> DataFrame:
    """Compute row count, imputed count, mean and hit count per null policy, label and feature.

    Pairs are profiled once, with complete and incomplete rows grouped separately. The results for
    each policy are derived from those statistics.
    """
    flagged_pairs = cast_characteristics_to_double(
        pairs.filter(is_unambiguous(spec.label)), spec.features
    ).withColumns(
        {
            "label": is_hit(spec.label).cast("double"),
            "complete": least(lit(True), *map(isnotnull, spec.feature_names)),
        }
    )
    profiles = profile(
        flagged_pairs, spec.features, ["label", "complete"], ["sample", "avg", "hits"]
    )

    def get_fill_value(policy: NullPolicy) -> Column:
        fill_values = [policy.fill_value(feature) for feature in spec.features]
        return map_from_arrays(lit(spec.feature_names), lit(fill_values))[
            col("characteristic")
        ]

    policies = explode_structs(
        build_struct(policy=policy.value, fill=get_fill_value(policy))
        for policy in NullPolicy
    )
    missing_count = col("pairs") - col("sample")
    value_sum = zeroifnull("avg") * col("sample") + col("fill") * missing_count
    imputed_hits = when(col("fill") == col("hit_score"), missing_count).otherwise(0)
    return (
        profiles.select("*", policies)
        .filter(col("complete") | (col("policy") != NullPolicy.DROP.value))
        .groupBy("policy", "label", col("characteristic").alias("feature"))
        .agg(
            *alias_columns(
                row_count=F.sum("pairs"),
                filled=F.sum(missing_count),
                avg=F.sum(value_sum) / F.sum("pairs"),
                hits=F.sum(col("hits") + imputed_hits),
            )
        )
    )


def deterministic_rand(keys: Sequence[str], seed: int = SEED) -> Column:
    """Return a pseudo-random value in [0, 1) by hashing the key columns and the seed.

    Unlike ``rand`` or ``randomSplit``, it is stable across row orderings, clusters and task retries.
    """
    num_buckets = 1 << 53
    return pmod(xxhash64(lit(seed), *keys), lit(num_buckets)) / num_buckets


@dataclass(frozen=True)
class TrainTestSplit:
    """A deterministic, hash-based train/test split.

    Rows with the same values for ``keys`` are assigned to the same set.
    """

    train_share: float = 0.6
    keys: Sequence[str] = ("pair_id",)
    seed: int = SEED

    def __post_init__(self):
        if not 0 <= self.train_share <= 1:
            raise ValueError(
                f"The training share must be from 0 to 1, not {self.train_share}."
            )

    def is_training(self) -> Column:
        return deterministic_rand(self.keys, self.seed) < self.train_share

    def side(self) -> Column:
        return when(self.is_training(), "train").otherwise("test")


def assign_fold(
    num_folds: int, keys: Sequence[str] = ("pair_id",), seed: int = SEED
) -> Column:
    """Assign each row a zero-based cross-validation fold, deterministically like ``TrainTestSplit``."""
    return (deterministic_rand(keys, seed) * num_folds).cast("int")
