"""Shared fixtures for the Spark session and input data."""

import os
import random
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple

import pytest

from pairgauge.session import build_session
from pairgauge.sources import schemas
from tests.support import add_rows, read_table_rows


class PerturbationSpec(NamedTuple):
    """A table's non-null columns, its hot-key columns, and whether it allows duplicate rows."""

    filled: Sequence[str]
    hot: Sequence[str] = ()
    may_repeat: bool = True


PERTURBATION_SPECS = {
    schemas.DEED_PAIRS: PerturbationSpec(
        filled=["pair_id", "source_deed_id", "target_deed_id", "scored_at"],
        hot=["source_deed_id", "county_code"],
        may_repeat=False,
    ),
    schemas.DEEDS: PerturbationSpec(
        filled=["deed_id", "entity_id", "provider", "loaded_at"],
        hot=["county_code", "apn"],
        may_repeat=False,
    ),
    schemas.BLOCK_MEMBERS: PerturbationSpec(filled=[], hot=["group_type", "group_id"]),
    schemas.BLOCK_UPDATES: PerturbationSpec(
        filled=["update_id", "batch_dt"], hot=schemas.BLOCK_KEY
    ),
    schemas.PAIR_PREDICTIONS: PerturbationSpec(
        filled=["prediction_id", "model_name", "pair_id", "predicted_at"],
        hot=["pair_id"],
    ),
    schemas.METRIC_DOCS: PerturbationSpec(
        schemas.METRIC_DOCS.schema.names[:8], hot=["linkage_name"]
    ),
    schemas.RUN_LOGS: PerturbationSpec(
        schemas.RUN_LOGS.schema.names[:4], hot=["run_id"]
    ),
    schemas.METRIC_SUBMISSIONS: PerturbationSpec(filled=["submission_id", "sent_at"]),
    schemas.SAVED_FORESTS: PerturbationSpec(
        filled=["forest_name", "tree_no", "node_no", "node_class"], may_repeat=False
    ),
    schemas.LINKAGE_SPECS: PerturbationSpec(
        schemas.LINKAGE_SPECS.schema.names, may_repeat=False
    ),
    schemas.COUNTIES: PerturbationSpec(schemas.COUNTIES.schema.names, may_repeat=False),
}
NULL_SHARE = 0.04


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("pairgauge tests", settings)
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(folder / "shared"))
    return session


@pytest.fixture
def without_broadcast(spark):
    """Disable automatic broadcast joins, since most tables on a cluster are too large for them."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def without_coalescing(spark):
    """Disable AQE partition coalescing so that small tables keep all shuffle partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def store_dir(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


def _perturb_row(row: dict, hot_values: dict, non_null_columns: Sequence[str]) -> dict:
    """Randomly inject hot keys and nulls, seeding from the row so duplicates stay identical."""
    rng = random.Random(repr(row))
    if rng.random() < 1 / 3:
        row = row | hot_values
    return row | {
        name: None
        for name in row
        if name not in non_null_columns and rng.random() < NULL_SHARE
    }


@pytest.fixture(scope="session")
def rough_tables(small_tables, tmp_path_factory) -> str:
    """Write a copy of the small tables with extra nulls, duplicate rows and hot keys."""
    folder = tmp_path_factory.mktemp("rough")
    for table, (
        non_null_columns,
        hot_columns,
        allow_duplicates,
    ) in PERTURBATION_SPECS.items():
        rows = read_table_rows(small_tables, table)
        sample_row = next(row for row in rows if all(row[name] for name in hot_columns))
        hot_values = {name: sample_row[name] for name in hot_columns}
        rows = [_perturb_row(row, hot_values, non_null_columns) for row in rows]
        duplicates = rows[::10] if allow_duplicates else []
        add_rows(folder, table, rows[::2])
        add_rows(folder, table, rows[1::2] + duplicates)
    return str(folder)
