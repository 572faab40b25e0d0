"""Load linkage specs from the spec table."""

from itertools import groupby

from pyspark.sql import DataFrame

from pairgauge.sources.reader import SchemaError
from pairgauge.sources.small import collect_small
from pairgauge.spec import Characteristic, LinkageSpec

MAX_SPEC_ROWS = 10_000


def _parse_specs(specs_df: DataFrame) -> list[LinkageSpec]:
    """Parse rows into specs. Ordinal 0 is the label; the rest are features, in ordinal order."""
    rows = collect_small(specs_df, MAX_SPEC_ROWS, "rows of linkage specs")
    rows.sort(key=lambda row: (row.spec_name, row.ordinal != 0, row.ordinal))
    specs = []
    for name, group in groupby(rows, key=lambda row: row.spec_name):
        spec_rows = list(group)
        if spec_rows[0].ordinal != 0 or len(spec_rows) < 2:
            raise ValueError(
                f"Spec {name} needs a label at ordinal 0 and at least one feature."
            )
        label, *features = [
            Characteristic(row.characteristic, row.hit_score, row.fill_value)
            for row in spec_rows
        ]
        specs.append(LinkageSpec(name, label, tuple(features)))
    return specs


def load_specs(specs_df: DataFrame, pairs: DataFrame) -> list[LinkageSpec]:
    """Load all specs, sorted by name, and validate that their columns exist in the pair table."""
    specs = _parse_specs(specs_df)
    for spec in specs:
        missing = [
            col.name for col in spec.characteristics if col.name not in pairs.columns
        ]
        if missing:
            raise SchemaError(
                f"Spec {spec.name} names columns that the pair table lacks: {missing}."
            )
    return specs


def load_spec(specs_df: DataFrame, name: str) -> LinkageSpec:
    """Load a single linkage spec by name."""
    specs = _parse_specs(specs_df.filter(specs_df["spec_name"] == name))
    if not specs:
        raise ValueError(f"There is no linkage spec named {name}.")
    return specs[0]
