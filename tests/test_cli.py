"""Tests for the command-line interface."""

from datetime import date

from assayloom.cli import build_parser, main
from assayloom.jobs import all_jobs
from tests.support import read_exported_rows, collect_tuples


def test_every_job_has_a_subcommand():
    parser = build_parser()
    assert parser.format_help()
    assert all(
        parser.parse_args([name, "folder"]).job is job
        for name, job in all_jobs().items()
    )


def test_options_are_parsed_as_job_parameter_types():
    args = build_parser().parse_args(
        ["forecast_daily_orders", "folder", "--start", "2026-01-05", "--days", "7"]
    )
    assert (args.start, args.days, args.output_dir) == (date(2026, 1, 5), 7, None)


def test_job_writes_tables_and_saves_result(spark, lab, out, tmp_path):
    source = lab(patients=[{"gender": "F"}])
    save_path = str(tmp_path / "saved")
    assert (
        main(
            [
                "patient_demographics_board",
                source,
                "--output-dir",
                out,
                "--save-to",
                save_path,
            ]
        )
        == 0
    )
    result_df = spark.read.parquet(save_path)
    assert collect_tuples(result_df) == collect_tuples(
        read_exported_rows(spark, out, "patient_demographics_board.parquet"),
        *result_df.columns
    )


def test_validation_failure_returns_nonzero_exit_code(spark, lab, caplog):
    assert main(["validate_datasets", lab(), "--strict"]) == 1
    assert "lab_orders fails not_empty" in caplog.text
