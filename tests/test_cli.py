"""Tests for the command-line interface."""

from datetime import date

import pytest

from comptoir.cli import build_parser, main
from comptoir.plans.catalogue import JOBS
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_every_job_has_a_command_and_a_description():
    help_text = " ".join(build_parser().format_help().split())
    assert all(
        f"{name} {job.__doc__.split()[0]}" in help_text for name, job in JOBS.items()
    )


def test_options_match_job_parameters():
    args = build_parser().parse_args(["rfm_clusters", "shop", "--k", "3"])
    assert (args.k, args.as_of) == (3, date.today())
    with pytest.raises(SystemExit):
        build_parser().parse_args(["resume_refresh", "shop"])


def test_date_defaults_are_relative_to_run_date():
    assert build_parser().parse_args(["churn_risk", "shop"]).cutoff == date.today()
    args = build_parser().parse_args(["rfm_segment_migration", "shop"])
    assert (args.end, (args.end - args.start).days) == (date.today(), 182)


def test_prints_result_to_stdout(example, capsys):
    assert main(["top_cities", example, "--n", "1"]) == 0
    stdout = capsys.readouterr().out
    assert "sao paulo - SP" in stdout and " - MG" not in stdout


def test_writes_result_to_parquet(spark, example, tmp_path):
    arguments = [
        "--model",
        "stg_customers",
        "--column",
        "etat",
        "--values",
        "SP",
        "RJ",
        "MG",
        "PR",
    ]
    assert (
        main(
            [
                "check_accepted_values",
                example,
                *arguments,
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), [("MS", 1), ("BA", 1)])


def test_loads_extra_quality_checks_from_file(spark, example, tmp_path):
    (tmp_path / "more.toml").write_text(
        '[mart_general]\nexpression.price = "price < 100"\n'
    )
    main(
        [
            "quality_report",
            example,
            "--extra-checks",
            f"{tmp_path}/more.toml",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    report_df = spark.read.parquet(f"{tmp_path}/out")
    assert (
        report_df.count(),
        report_df.filter("model = 'mart_general'").first().failures,
    ) == (67, 2)


def test_missing_source_table_logs_error(tmp_path, caplog):
    assert main(["stg_orders", str(tmp_path)]) == 1
    assert "table raw_orders is missing" in caplog.text
