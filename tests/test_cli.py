"""Tests for the command-line interface."""

import inspect
import json
from pathlib import Path

import pytest

from pairgauge.catalog import JOBS
from pairgauge.cli import build_parser, main
from pairgauge.sources.store import Store
from tests.support import assert_rows


def test_every_job_has_a_subcommand_with_matching_defaults():
    parser = build_parser()
    for name, job in JOBS.items():
        args = vars(parser.parse_args([name]))
        _, _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            assert args[parameter.name] == parameter.default


def test_help_and_readme_list_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name for name in JOBS if name not in help_text or f"`{name}`" not in readme
    ] == []


def test_forest_model_job_runs_from_cli(spark, small_tables, store_dir, capsys):
    options = [
        "--data",
        small_tables,
        "--store-dir",
        store_dir,
        "--forest",
        '{"num_trees": 3}',
    ]
    address_feature = {"name": "addr_lev_ratio_score", "hit_score": 0, "fill_value": 1}
    spec = json.dumps({"version": "2", "features": [address_feature]})
    assert main(["forest_model_job", *options, "--spec", spec]) == 0
    assert "RandomForest" in capsys.readouterr().out
    (document,) = Store(spark, store_dir).documents.read("linkage_models").collect()
    assert (document.linkage_version, len(document.characteristic_list)) == ("2", 2)


def test_writes_result_to_output_path(spark, small_tables, tmp_path):
    query_args = [
        "--sql",
        "SELECT count(*) > :n AS many FROM analysis",
        "--parameters",
        '{"n": 9}',
    ]
    output_dir = str(tmp_path / "answer")
    assert (
        main(
            [
                "adhoc_pair_sql",
                "--data",
                small_tables,
                *query_args,
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert_rows(spark.read.parquet(output_dir), [(True,)])


def test_accepts_custom_job_registry(spark, tmp_path):
    def count_up(spark, data, stop: int = 1):
        """Return the integers from 0 up to, but excluding, ``stop``."""
        return spark.range(stop)

    output_dir = str(tmp_path / "numbers")
    assert (
        main(
            ["count_up", "--stop", "2", "--output", output_dir], {"count_up": count_up}
        )
        == 0
    )
    assert_rows(spark.read.parquet(output_dir), [(0,), (1,)])


def test_job_failure_is_logged_and_exits_nonzero(spark, tmp_path, store_dir, caplog):
    assert (
        main(["single_tree_job", "--data", str(tmp_path), "--store-dir", store_dir])
        == 1
    )
    assert "Job single_tree_job failed" in caplog.text
    messages = [
        entry.message for entry in Store(spark, store_dir).run_log.read().collect()
    ]
    assert any(message.startswith("Error running job:") for message in messages)
