"""A grid of feature bins, which lets tree models operate on cells instead of rows.

Every tree split tests ``feature <= threshold``, so a tree cannot distinguish rows that fall
between the same thresholds. The number of such cells does not grow with the table.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from pairgauge.functions.literals import array_literal

# The condition ``feature <= threshold``. It is always false if the threshold is None.
SplitCondition = tuple[str, float | None]


def _next_float_up(value: float) -> float:
    return math.nextafter(value, math.inf)


@dataclass(frozen=True)
class Grid:
    """One or more ascending cut points per feature. A value's bin is the number of cuts below it."""

    cuts: Mapping[str, Sequence[float]]

    @classmethod
    def of_splits(
        cls, features: Sequence[str], splits: Iterable[SplitCondition]
    ) -> "Grid":
        """Build a grid whose cut points are the thresholds of the given splits."""
        thresholds = {feature: set() for feature in features}
        for feature, threshold in splits:
            if threshold is not None and _next_float_up(threshold) < math.inf:
                thresholds[feature].add(threshold)
        return cls(
            {feature: sorted(cuts or {0.0}) for feature, cuts in thresholds.items()}
        )

    @property
    def features(self) -> list[str]:
        return list(self.cuts)

    @property
    def bin_columns(self) -> list[str]:
        return [f"_{feature}_bin" for feature in self.cuts]

    @property
    def shape(self) -> tuple[int, ...]:
        return tuple(len(cuts) + 1 for cuts in self.cuts.values())

    @property
    def size(self) -> int:
        return math.prod(self.shape)

    def bins_up_to(self, feature: str, threshold: float | None) -> int:
        """Count a feature's bins at or below one of its split thresholds."""
        if threshold is None:
            return 0
        cuts = self.cuts[feature]
        return cuts.index(threshold) + 1 if threshold in cuts else len(cuts) + 1

    def bucketizer(self) -> Bucketizer:
        """Build the Spark ML stage that bins the features into ``bin_columns``."""
        # Buckets include their lower edge, but a value equal to a cut belongs to the bin below.
        edges = [
            [-math.inf, *map(_next_float_up, cuts), math.inf]
            for cuts in self.cuts.values()
        ]
        return Bucketizer(
            splitsArray=edges, inputCols=self.features, outputCols=self.bin_columns
        )

    def locate(self, df: DataFrame) -> DataFrame:
        """Add ``bin_columns`` to each row. Feature values must not be missing."""
        int_bins = {column: col(column).cast("int") for column in self.bin_columns}
        return self.bucketizer().transform(df).withColumns(int_bins)

    def cell_number(self) -> Column:
        """Return a binned row's index in the flattened grid, with the last feature varying fastest."""
        cell_index = lit(0)
        for column, num_bins in zip(self.bin_columns, self.shape):
            cell_index = cell_index * num_bins + col(column)
        return cell_index

    def inner_points(self) -> list[Column]:
        """Return feature columns holding a representative point in each binned row's cell."""
        return [
            array_literal([*cuts, _next_float_up(cuts[-1])], "double")[
                col(column)
            ].alias(feature)
            for (feature, cuts), column in zip(self.cuts.items(), self.bin_columns)
        ]
