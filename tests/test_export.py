"""Tests for exporting run history to sinks in different file formats."""

from pathlib import Path

import pytest

from pairgauge.plans.documents.export import export_run_history
from pairgauge.sources.schemas import METRIC_DOCS, RUN_LOGS
from pairgauge.sources.tables import Sink
from tests.support import NAN, add_rows, assert_rows, make_log_line

# 2024-02-01T03:00:00.999 and 2024-07-01T12:00:00 in UTC.
WINTER = 1_706_756_400_999
SUMMER = 1_719_835_200_000
MESSAGES = [None, "", ' two,\r\n"lines" \\ 😀 ', "x" * 200_000]


def document(run_id: int, millis: int, **columns) -> dict:
    defaults = {"doc_index": "metrics", "linkage_name": "deeds", "linkage_version": "1"}
    return {"run_id": run_id, "date_time_millis": millis, **defaults, **columns}


@pytest.mark.parametrize(
    "sink",
    [
        Sink(),
        Sink("orc"),
        Sink("json", {"compression": "gzip"}),
        Sink("csv"),
        Sink("text"),
    ],
)
def test_export_preserves_edge_case_values_and_is_idempotent(
    spark, tmp_path, store_dir, sink
):
    documents = [
        document(1, WINTER, performance={"accuracy": NAN}),
        document(3, 0, doc_index=""),
    ]
    lines = [make_log_line(1, SUMMER, message) for message in MESSAGES]
    add_rows(tmp_path, METRIC_DOCS, documents * 2)
    data_dir = add_rows(tmp_path, RUN_LOGS, lines * 2)
    export_run_history(spark, data_dir, store_dir, sink)

    add_rows(
        tmp_path,
        RUN_LOGS,
        [make_log_line(2, SUMMER, None), make_log_line(2, SUMMER, None, metric={})],
    )
    n_chars = sum(len(message or "") for message in MESSAGES)
    expected = [
        (
            1,
            "2024-01",
            "2024-01-31T22:00:00",
            "EST",
            WINTER,
            "metrics",
            NAN,
            4,
            n_chars,
        ),
        (2, "2024-07", "2024-07-01T08:00:00", "EDT", SUMMER, None, None, 2, 0),
        (3, "1969-12", "1969-12-31T19:00:00", "EST", 0, "", None, 0, 0),
    ]
    assert_rows(export_run_history(spark, data_dir, store_dir, sink), expected)
    partition_dirs = Path(store_dir).glob("exported_log.*/month=*")
    assert sorted(path.name for path in partition_dirs) == [
        "month=2024-01",
        "month=2024-07",
    ]
