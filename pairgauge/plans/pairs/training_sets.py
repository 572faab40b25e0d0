"""Jobs that build training sets and train/test splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, floor

from pairgauge.functions.literals import alias_columns
from pairgauge.operators.features import (
    NullPolicy,
    TrainTestSplit,
    profile_null_policies,
    label_all,
    label_by_specs,
    label_unambiguous,
)
from pairgauge.sources.reader import SourceLike, register_pair_view, read_table
from pairgauge.sources.schemas import DEED_PAIRS, LINKAGE_SPECS
from pairgauge.sources.specs import load_specs
from pairgauge.spec import DEED_LINKAGE, DEED_PAIR_KEY, SEED


def binary_label_features(
    spark: SparkSession, data: SourceLike, null_policy: str = NullPolicy.ONE
) -> DataFrame:
    """Build the production training set from pairs with equal or fully different parcel numbers.

    ``label`` is 1 for equal parcel numbers; ``features`` holds the other five characteristics.
    """
    labelled_pairs = label_unambiguous(
        read_table(spark, data, DEED_PAIRS), DEED_LINKAGE, null_policy
    )
    features = array(*DEED_LINKAGE.feature_names)
    return labelled_pairs.select("pair_id", "label", features.alias("features"))


def floor_label_features(
    spark: SparkSession, data: SourceLike, null_policy: str = NullPolicy.ONE
) -> DataFrame:
    """Build a training set from all pairs, labelling only equal parcel numbers as matches.

    Pairs are read through the ``analysis`` temporary view, which stays registered in the session.
    """
    labelled_pairs = label_all(
        register_pair_view(spark, data), DEED_LINKAGE, null_policy
    )
    features = array(*DEED_LINKAGE.feature_names)
    return labelled_pairs.select(
        "pair_id", *alias_columns(label=floor("label"), features=features)
    )


def spec_label_features(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Build a training set for every linkage spec defined in ``linkage_specs``."""
    pairs = read_table(spark, data, DEED_PAIRS)
    return label_by_specs(
        pairs, load_specs(read_table(spark, data, LINKAGE_SPECS), pairs)
    )


def null_policy_effects(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Compare the training set under each null policy: impute 0, impute disagreement or drop."""
    return profile_null_policies(read_table(spark, data, DEED_PAIRS), DEED_LINKAGE)


def train_test_split(
    spark: SparkSession, data: SourceLike, seed: int = SEED
) -> DataFrame:
    """Assign each pair to train or test in deterministic 60/40 and 80/20 splits.

    The splits are keyed on the two deed ids, so a rescored pair keeps its assignment.
    """
    split_cols = alias_columns(
        split_60=TrainTestSplit(0.6, DEED_PAIR_KEY, seed).side(),
        split_80=TrainTestSplit(0.8, DEED_PAIR_KEY, seed).side(),
    )
    return read_table(spark, data, DEED_PAIRS).select(
        "pair_id", *DEED_PAIR_KEY, *split_cols
    )
