"""Tests for the command-line interface."""

import pytest

from termcast import jobs
from termcast.cli import main


def test_runs_job_with_options_and_writes_output(spark, small_data, work):
    main(
        [
            "dashboard_overview",
            "--data",
            small_data,
            "--set",
            "shown=3",
            "--output",
            work,
        ]
    )
    assert sorted(row.position for row in spark.read.parquet(work).collect()) == [
        1,
        2,
        3,
    ]


def test_training_settings_are_parsed_from_json(spark, small_data, work, capsys):
    options = [
        "--set",
        'settings={"model_types": ["Linear Regression"]}',
        "--set",
        "version=2024",
    ]
    main(["train_select_model", "--data", small_data, "--work", work, *options])
    stdout = capsys.readouterr().out
    assert "Linear Regression" in stdout and "Ridge Regression" not in stdout


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(jobs.__all__) <= set(capsys.readouterr().out.split())


@pytest.mark.parametrize(
    ("setting", "message"), [("rows=3", "it has: shown"), ("shown=three", "not JSON")]
)
def test_invalid_option_exits_with_error_message(capsys, setting, message):
    with pytest.raises(SystemExit):
        main(["dashboard_overview", "--data", "anywhere", "--set", setting])
    assert message in capsys.readouterr().err
