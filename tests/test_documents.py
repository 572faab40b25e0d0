"""Tests for metric document storage, submission validation, and document and log queries."""

import math
from datetime import UTC, datetime
from pathlib import Path

import pytest

from pairgauge.plans.documents.history import (
    hit_rate_history,
    latest_linkage_models,
    logged_label_metrics,
    model_location_collisions,
    unfinished_runs,
)
from pairgauge.plans.documents.intake import (
    archive_metric_documents,
    correct_stored_forest_metrics,
    validate_metric_submissions,
)
from pairgauge.plans.documents.reports import (
    full_metric_document,
    linkage_registration_job,
    score_profile_job,
)
from pairgauge.sources import schemas
from pairgauge.sources.reader import Source, read_table
from pairgauge.sources.schemas import DEED_PAIRS, DEEDS, METRIC_DOCS, RUN_LOGS
from pairgauge.sources.store import Store
from pairgauge.spec import APN
from tests.support import (
    NAN,
    add_rows,
    assert_rows,
    day,
    deed,
    collect_by_key,
    make_log_line,
    make_pair,
    get_physical_plan,
)

# Submitted JSON bodies mapped to their expected violations. The invalid bodies are synthetic.
JSON_BODY_CASES = {
    '{"name": "a\\u00e9", "source": {"population": -2147483648}, "extra": [1]}': {},
    ' {"Name": 1, "source": null, "characteristics": null}\n': {},
    '{"name": 1, "name": "the last counts"}': {},
    None: {"$": "malformed"},
    "": {"$": "malformed"},
    '[{"name": "a"}]': {"$": "malformed"},
    '{"name": "cut': {"$": "malformed"},
    '{"name": "a"} {"name": "b"}': {"$": "malformed"},
    '{"name": "a"}, 1]': {"$": "malformed"},
    "{'name': 'a'}": {"$": "malformed"},
    '{"name": 7, "source": [], "target": "{}"}': dict.fromkeys(
        ["name", "source", "target"], "wrong_type"
    ),
    '{"source": {"population": "1", "eligible_population": 2147483648}}': dict.fromkeys(
        ["source.population", "source.eligible_population"], "wrong_type"
    ),
    '{"target": {"population": 1.0, "eligible_population": 1e2}}': dict.fromkeys(
        ["target.population", "target.eligible_population"], "wrong_type"
    ),
    '{"characteristics": {"name": null, "hits": 3, "score": 1}}': dict.fromkeys(
        ["characteristics.name", "characteristics.methodology"], "missing"
    ),
}


def document(run_id: int, millis: int = 0, **fields) -> dict:
    defaults = {
        "doc_index": "linkage_models",
        "linkage_name": "deeds",
        "linkage_version": "1",
    }
    time_fields = {
        "time_stamp": "2024-01-01T00:00:00",
        "time_zone": "UTC",
        "date_time_millis": millis,
    }
    return {"run_id": run_id, **defaults, **time_fields, **fields}


def test_registration_counts_source_and_target_and_preserves_history(
    spark, tmp_path, store_dir
):
    deeds = [
        deed(1, apn="7"),
        deed(2, apn="  "),
        deed(3),
        deed(4, apn="\t"),
        deed(5, "Target"),
    ]
    data_dir = add_rows(tmp_path, DEEDS, deeds)
    linkage_registration_job(spark, data_dir, store_dir)
    rows_by_side = collect_by_key(
        linkage_registration_job(spark, data_dir, store_dir), "side"
    )
    assert rows_by_side["source"][1:6] == (4, 2, "1", APN.name, 0.0)
    assert rows_by_side["target"][1:3] == (0, 0)
    started_at = datetime.fromtimestamp(
        rows_by_side["source"].date_time_millis // 1000, UTC
    )
    assert rows_by_side["source"][6:8] == (f"{started_at:%Y-%m-%dT%H:%M:%S}", "UTC")
    assert Store(spark, store_dir).documents.read("metric_test").count() == 2


def test_hit_rate_history_tracks_profiles_across_runs(spark, tmp_path, store_dir):
    score_profile_job(
        spark, add_rows(tmp_path, DEED_PAIRS, [make_pair(1, 0.0)]), store_dir
    )
    score_profile_job(
        spark, add_rows(tmp_path, DEED_PAIRS, [make_pair(2, 0.4)]), store_dir
    )
    history_df = hit_rate_history(spark, Source(store_dir, "json"))
    rates_df = history_df.select("characteristic", "hit_rate", "previous_hit_rate")
    assert_rows(rates_df, [(APN.name, 1.0, None), (APN.name, 0.5, 1.0)])


def test_document_read_prunes_other_month_partitions(spark, small_tables, store_dir):
    # Put a synthetic corrupt file in an older partition; the job would fail if it opened it.
    old_partition_dir = Path(
        store_dir, "metric_docs.json/index=linkage_metrics/run_month=2001-01"
    )
    old_partition_dir.mkdir(parents=True)
    (old_partition_dir / "part-0.json.gz").write_text("not compressed")
    assert len(score_profile_job(spark, small_tables, store_dir).collect()) == 4


def test_report_is_complete_for_empty_tables(spark, tmp_path):
    for table in (DEED_PAIRS, DEEDS, schemas.PAIR_PREDICTIONS):
        add_rows(tmp_path, table, [])
    rows = collect_by_key(full_metric_document(spark, str(tmp_path)), "position")
    assert len(rows) == 6
    assert rows[5] == (5, APN.name, True, 0, None, 0, 0, 0, None, None)


def test_archived_documents_round_trip_without_duplicates(spark, tmp_path, store_dir):
    characteristics = [{"name": "", "avg": NAN, "max": math.inf, "hits": 0}, None, {}]
    first = document(
        1, doc_index="odd/name", methodology="", characteristic_list=characteristics
    )
    second = document(
        2, doc_index="", source_info={}, performance={"confusion_matrix": "1 2\n3 4"}
    )
    archive_metric_documents(
        spark, add_rows(tmp_path, METRIC_DOCS, [first, first]), store_dir
    )
    data_dir = add_rows(tmp_path, METRIC_DOCS, [second])
    flattened_df = archive_metric_documents(spark, data_dir, store_dir)
    assert set(collect_by_key(flattened_df, "run_id", "position")) == {
        (1, 0),
        (1, 1),
        (1, 2),
        (2, -1),
    }
    expected_df = read_table(spark, data_dir, METRIC_DOCS).dropDuplicates(["run_id"])
    assert_rows(Store(spark, store_dir).documents.read(), expected_df.collect())
    assert len(list(Path(store_dir).glob("metric_docs.json/index=*"))) == 2


def test_submissions_are_split_into_valid_and_quarantined(spark, tmp_path, store_dir):
    rows = [
        {"submission_id": submission_id, "sent_at": day(1), "body_json": body}
        for submission_id, body in enumerate(JSON_BODY_CASES)
    ]
    data_dir = add_rows(tmp_path, schemas.METRIC_SUBMISSIONS, rows * 2)
    expected = [
        (n, *violation)
        for n, violations in enumerate(JSON_BODY_CASES.values())
        for violation in violations.items()
    ]
    assert_rows(validate_metric_submissions(spark, data_dir, store_dir), expected)
    valid_df = read_table(spark, store_dir, schemas.VALID_SUBMISSIONS)
    parsed_df = valid_df.select("document.name", "document.source.population")
    assert_rows(parsed_df, [("aé", -(2**31)), (None, None), ("the last counts", None)])
    quarantined_df = read_table(spark, store_dir, schemas.QUARANTINED_SUBMISSIONS)
    assert_rows(
        quarantined_df.select("body_json"),
        [(body,) for body in JSON_BODY_CASES if JSON_BODY_CASES[body]],
    )


def test_swapped_metrics_are_recomputed_from_valid_confusion_matrices(
    spark, tmp_path, store_dir
):
    # Synthetic confusion matrices; only the first two are valid square matrices of counts.
    matrices = [
        "6.0  1.0E0 \n 2.0  1.0  \n",
        "4.0",
        "1 2\n3",
        "1 x\n2 3",
        "1 -1\n2 3",
        "0 0\n0 0",
        "",
    ]
    documents = [
        document(
            run_id, methodology="RandomForest", performance={"confusion_matrix": matrix}
        )
        for run_id, matrix in enumerate(matrices)
    ]
    data_dir = add_rows(tmp_path, METRIC_DOCS, documents * 2)
    assert_rows(
        correct_stored_forest_metrics(spark, data_dir, store_dir),
        [
            (
                0,
                2,
                10,
                0.8 * 6 / 7 + 0.2 / 3,
                0.8 * 12 / 15 + 0.2 * 2 / 5,
                0.8 / 2 + 0.2 / 4,
            ),
            (1, 1, 4, 1.0, 1.0, NAN),
        ],
    )
    corrected_docs = collect_by_key(
        Store(spark, store_dir).snapshot_table("corrected_metric_docs").read(), "run_id"
    )
    assert corrected_docs[0].performance.confusion_matrix == "6.0 2.0\n1.0 1.0"


@pytest.fixture
def model_runs(tmp_path) -> str:
    runs = [(1, 10, "a", 0.9), (3, 20, "b", NAN), (4, 20, "a", 0.7), (5, 30, "", 1.0)]
    documents = [
        document(
            run_id,
            millis,
            performance={"model_location": location, "accuracy": accuracy},
        )
        for run_id, millis, location, accuracy in runs
    ]
    return add_rows(tmp_path, METRIC_DOCS, documents * 2)


def test_latest_model_query_applies_window_limit_before_shuffle(spark, model_runs):
    latest_df = latest_linkage_models(spark, model_runs)
    assert_rows(latest_df, [("deeds", "1", 4, 20, "a", 0.7, NAN, 0.9, 3)])
    assert "row_number(), 2, Partial" in get_physical_plan(latest_df)


def test_location_collisions_ignore_duplicate_documents(spark, model_runs):
    assert_rows(model_location_collisions(spark, model_runs), [(4, "deeds", "a", 1, 2)])


def test_logged_metrics_skip_malformed_lines(spark, tmp_path):
    # Synthetic log messages; the malformed ones are deliberately truncated or misspelt.
    valid = ["Recall(1.0) = 0.1", "Recall(1) = 9.5E-1  ", "FPR(+1.0) = NaN"]
    malformed = [
        "Recall(1) = ",
        "recall(1) = 0.2",
        " Recall(1) = 0.3",
        "Recall(1) = 0.4\n",
        None,
    ]
    lines = [
        make_log_line(1, millis, message)
        for millis, message in enumerate(valid + malformed)
    ]
    metrics_df = logged_label_metrics(spark, add_rows(tmp_path, RUN_LOGS, lines))
    assert_rows(metrics_df, [(1, 1.0, None, 0.95, NAN, None)])


def test_run_without_document_is_unfinished(spark, tmp_path):
    lines = [
        make_log_line(1, 5, "Test Error = 0.1"),
        make_log_line(1, 6, "later"),
        make_log_line(1, 7, None),
    ]
    add_rows(
        tmp_path, RUN_LOGS, [*lines, *lines, make_log_line(2, 5, "storing model to: a")]
    )
    unfinished_df = unfinished_runs(
        spark, add_rows(tmp_path, METRIC_DOCS, [document(2)])
    )
    assert_rows(unfinished_df, [(1, 3, 5, 7, "evaluating", "later")])
