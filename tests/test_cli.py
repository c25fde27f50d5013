"""Tests for the command-line interface."""

import json

import pytest

from halfstar import cli
from halfstar.operators.sampling import SampleSpec
from halfstar.plans import serving_sql
from halfstar.plans.comparison import STANDARD_RUNS
from halfstar.plans.settings import StudySettings
from tests.support import assert_matches_sql


def test_help_lists_every_job_with_description(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert {"run_study", "load_ratings", "lambda_sweep", "stream_top_titles"} <= set(
        cli.discover_jobs()
    )
    assert all(
        name in help_text and job.__doc__ for name, job in cli.discover_jobs().items()
    )


def test_options_are_derived_from_job_signature():
    parser = cli.build_parser()
    args = parser.parse_args(
        ["movie_effects", "--data-dir", "tables", "--penalty", "2"]
    )
    assert (args.data_dir, args.penalty) == ("tables", 2.0)
    with pytest.raises(SystemExit):
        parser.parse_args(["run_study", "--input-dir", "downloads"])


def test_study_settings_are_parsed_from_json():
    command = ["run_study", "--input-dir", "in", "--output-dir", "out", "--settings"]
    args = cli.build_parser().parse_args(
        [*command, '{"test": {"share": 0.3, "seed": 7}}']
    )
    assert args.settings == StudySettings(test=SampleSpec(0.3, seed=7))
    for settings in STANDARD_RUNS.values():
        assert StudySettings.from_json(json.dumps(settings.to_dict())) == settings
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args([*command, '{"seed": 7}'])


def test_score_command_uses_model_saved_by_fit_command(
    spark, sample_dir, tmp_path, capsys
):
    model_dir = str(tmp_path / "fit")
    predictions_dir = str(tmp_path / "saved")
    data_args = ["--data-dir", sample_dir]
    cli.main(["fit_regularized_model", *data_args, "--output-dir", model_dir])
    cli.main(
        [
            "--save",
            predictions_dir,
            "score_request_batch",
            *data_args,
            "--model-dir",
            model_dir,
        ]
    )
    assert "n_unseen" in capsys.readouterr().out
    assert_matches_sql(
        spark.read.parquet(predictions_dir), serving_sql.REQUEST_PREDICTIONS, sample_dir
    )
