"""Compare each job that has an equivalent SQL query with DuckDB's result for that query."""

import pytest

from pairgauge.catalog import JOBS, get_duckdb_sql
from tests.support import assert_matches_sql, get_physical_plan

PLAIN_SQL_JOBS = [name for name, job in JOBS.items() if get_duckdb_sql(job)]

# Jobs that switch join strategy when a table is too large to broadcast.
JOBS_WITH_LOOKUPS = [
    "block_payload_fields",
    "build_blocks_job",
    "export_run_history",
    "label_conflicts",
    "linked_deed_groups",
    "model_location_collisions",
    "score_new_candidates",
    "validate_blocks",
]


@pytest.mark.parametrize("name", PLAIN_SQL_JOBS)
def test_job_matches_reference_sql(spark, rough_tables, name):
    result_df = JOBS[name](spark, rough_tables)
    assert_matches_sql(result_df, get_duckdb_sql(JOBS[name]), rough_tables)
    for slow_operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert slow_operator not in get_physical_plan(result_df)


@pytest.mark.parametrize("name", JOBS_WITH_LOOKUPS)
def test_job_matches_reference_sql_with_salted_joins(
    spark, rough_tables, without_broadcast, name
):
    assert_matches_sql(
        JOBS[name](spark, rough_tables), get_duckdb_sql(JOBS[name]), rough_tables
    )
