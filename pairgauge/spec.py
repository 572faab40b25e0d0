"""Linkage definitions: which similarity columns a linkage has and what their values mean."""

import json
from collections.abc import Iterable
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Characteristic:
    """A similarity column of the pair table.

    ``hit_score`` is the value that indicates perfect agreement. ``fill_value`` replaces missing
    values when the column is used as a feature.
    """

    name: str
    hit_score: float
    fill_value: float


@dataclass(frozen=True)
class LinkageSpec:
    """The label and feature characteristics for linking records from two providers."""

    name: str
    label: Characteristic
    features: tuple[Characteristic, ...]
    version: str = "1"
    source: str = "source"
    target: str = "target"

    @property
    def characteristics(self) -> tuple[Characteristic, ...]:
        return (self.label, *self.features)

    @property
    def feature_names(self) -> list[str]:
        return [feature.name for feature in self.features]


# Scores are edit distance ratios, where 0 is a match; for flags, 1 is a match. Missing values are
# imputed with the opposite end of the scale so that they never count as a match.
APN = Characteristic("apn_lev_ratio_score", hit_score=0.0, fill_value=1.0)
ADDRESS = Characteristic("addr_lev_ratio_score", hit_score=0.0, fill_value=1.0)
BUYER = Characteristic("buyer_lev_ratio_score", hit_score=0.0, fill_value=1.0)
SELLER = Characteristic("seller_lev_ratio_score", hit_score=0.0, fill_value=1.0)
DATE_INTERVAL = Characteristic("date_interval_match", hit_score=1.0, fill_value=0.0)
DATE_EXACT = Characteristic("date_exact_match", hit_score=1.0, fill_value=0.0)

SCORES = (APN, ADDRESS, BUYER, SELLER)
FLAGS = (DATE_INTERVAL, DATE_EXACT)

DEED_LINKAGE = LinkageSpec(
    "deed linkage", label=APN, features=(ADDRESS, BUYER, SELLER, *FLAGS)
)
DEED_SCORES = replace(DEED_LINKAGE, features=(ADDRESS, BUYER, SELLER))

# The natural key of a deed pair, which stays the same when the pair is rescored.
DEED_PAIR_KEY = ("source_deed_id", "target_deed_id")

# Random seed for all data splits and random forests.
SEED = 11


def parse_spec(text: str) -> LinkageSpec:
    """Parse a JSON object into a spec, using ``DEED_LINKAGE`` defaults for omitted fields."""
    overrides = json.loads(text)
    if "label" in overrides:
        overrides["label"] = Characteristic(**overrides["label"])
    if "features" in overrides:
        overrides["features"] = tuple(
            Characteristic(**feature) for feature in overrides["features"]
        )
    return replace(DEED_LINKAGE, **overrides)


def distinct_characteristics(specs: Iterable[LinkageSpec]) -> list[Characteristic]:
    """Return the characteristics to profile for all specs, deduplicated by name and hit score."""
    columns = [column for spec in specs for column in spec.characteristics]
    return list(
        {(column.name, column.hit_score): column for column in columns}.values()
    )
