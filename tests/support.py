"""Helpers for building small tables and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from pairgauge.sources.schemas import Table
from pairgauge.spec import DEED_LINKAGE

NAN = math.nan
VALUE_COLUMNS = [column.name for column in DEED_LINKAGE.characteristics]
FEATURES = DEED_LINKAGE.feature_names


def day(day_of_month: int, month: int = 1) -> datetime:
    return datetime(2024, month, day_of_month, 12)


def make_pair(pair_id: int, *values: float | None, **columns) -> dict:
    """Build a pair row from characteristic values in schema order; omitted values are null."""
    defaults = {
        "source_deed_id": pair_id,
        "target_deed_id": -pair_id,
        "scored_at": day(1),
    }
    return {
        "pair_id": pair_id,
        **defaults,
        **dict(zip(VALUE_COLUMNS, values)),
        **columns,
    }


def deed(deed_id: int, provider: str = "source", **columns) -> dict:
    """Build a deed row with an entity id derived from ``deed_id``."""
    defaults = {"deed_id": deed_id, "entity_id": f"e{deed_id}", "provider": provider}
    return {**defaults, "loaded_at": day(1), **columns}


def make_block_member(
    group_id: str | None, deed_id: int, group_type: str = "street", **columns
) -> dict:
    """Build a block member row for the entity of the corresponding ``deed``."""
    return {
        "group_id": group_id,
        "entity_id": f"e{deed_id}",
        "group_type": group_type,
        **columns,
    }


def predictions(
    model_name: str, outcomes: Iterable[Sequence], first_id: int = 0
) -> list[dict]:
    """Build prediction rows from (label, prediction) or (label, prediction, probability) tuples."""
    common_fields = {"model_name": model_name, "predicted_at": day(1)}
    return [
        {"prediction_id": row_id, "pair_id": row_id, **common_fields}
        | dict(zip(("label", "prediction", "probability"), outcome))
        for row_id, outcome in enumerate(outcomes, first_id)
    ]


def update(
    update_id: int, batch_day: int, group_id: str | None = "g", **columns
) -> dict:
    """Build a block update row for deed 1."""
    return make_block_member(
        group_id, 1, update_id=update_id, batch_dt=day(batch_day), **columns
    )


def make_log_line(run_id: int, millis: int, message: str | None, **columns) -> dict:
    time_fields = {
        "time_stamp": "2024-01-01T00:00:00",
        "time_zone": "UTC",
        "date_time_millis": millis,
    }
    return {"run_id": run_id, **time_fields, "message": message, **columns}


def make_spec_rows(
    name: str, columns: Iterable[tuple[str, float, float]]
) -> list[dict]:
    """Build linkage spec rows from (characteristic, hit score, fill value) tuples, label first."""
    fields = ("characteristic", "hit_score", "fill_value")
    return [
        {"spec_name": name, "ordinal": ordinal, **dict(zip(fields, column))}
        for ordinal, column in enumerate(columns)
    ]


def add_rows(data_dir: Path, table: Table, rows: Iterable[Mapping]) -> str:
    """Append rows to a table as a new Parquet part file and return ``data_dir``."""
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema)), part_file
    )
    return str(data_dir)


def read_table_rows(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict by unique key, using tuples for composite keys."""
    rows = df.collect()
    rows_by_key = {
        (tuple(row[key] for key in keys) if keys[1:] else row[keys[0]]): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{keys} is not a key"
    return rows_by_key


def _is_close(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, int | float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _row_sort_key(row: Sequence) -> list[str]:
    return [
        f"{value + 0.0:.6f}" if type(value) in (int, float) else repr(value)
        for value in row
    ]


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``df`` has exactly the expected rows, in any order, within float tolerance."""
    actual_rows = sorted(df.collect(), key=_row_sort_key)
    expected_rows = sorted(expected, key=_row_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(row, expected_row), f"{row} should be {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows should be {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` matches DuckDB's result for ``sql`` over the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        expected = conn.sql(sql)
        assert df.columns == expected.columns
        assert_rows(df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan; after an action on ``df``, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def find_leaf(tree: Mapping, feature_values: Mapping) -> int:
    """Traverse a tree keyed by node id and return the leaf id for a row's feature values."""
    node_id = 1
    while (node := tree[node_id]).feature is not None:
        goes_left = (
            node.threshold is not None
            and feature_values[node.feature] <= node.threshold
        )
        node_id = 2 * node_id + (not goes_left)
    return node_id


def fit_reference_weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit logistic regression weights without an intercept using Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        probability = 1 / (1 + np.exp(-features @ weights))
        hessian = (features.T * probability * (1 - probability)) @ features
        weights += np.linalg.solve(hessian, features.T @ (labels - probability))
    return weights
