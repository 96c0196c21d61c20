"""Command-line interface: ``comptoir JOB SOURCE [options]``. Job options are derived from the job's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from pathlib import Path
from typing import get_type_hints

from pyspark.sql import DataFrame

from comptoir.plans.catalogue import JOBS
from comptoir.quality.checks import Check
from comptoir.quality.suite import parse_suite
from comptoir.session import build_session, checkpoint
from comptoir.sources.raw import Source, SourceError

EXIT_CHECKS_FAILED = 3
_COMPARISON_PERIOD = timedelta(weeks=26)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, show or write its result, and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    job, location, file_format, output, num_rows, spark_conf, is_strict = map(
        options.pop, ("job", "source", "format", "output", "rows", "conf", "strict")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger = logging.getLogger("comptoir")
    logger.setLevel(logging.INFO)

    spark = build_session(dict(spark_conf))
    try:
        result = JOBS[job](spark, Source(spark, location, file_format), **options)
    except SourceError as error:
        logger.error("Cannot read the source: %s", error)
        return 1
    result = checkpoint(result) if is_strict else result
    if output:
        result.write.parquet(output)
    else:
        result.show(num_rows, truncate=60)
    return EXIT_CHECKS_FAILED if is_strict and _has_failed_checks(result) else 0


def _has_failed_checks(result: DataFrame) -> bool:
    failure_cols = {"should_error", "failed_checks"} & set(result.columns)
    return any(
        not result.filter(result[name].cast("boolean")).isEmpty()
        for name in failure_cols
    )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="comptoir", description="An online shop's reporting warehouse on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        subparser.add_argument(
            "source", help="folder or catalog database that holds the raw tables"
        )
        subparser.add_argument(
            "--format",
            default="parquet",
            help="format of the raw files: parquet, orc, csv or json",
        )
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            help="write the result to this new folder as Parquet",
        )
        subparser.add_argument(
            "--rows",
            type=int,
            default=70,
            help="how many rows to show without --output",
        )
        subparser.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            help="a Spark setting, as KEY=VALUE",
        )
        subparser.add_argument(
            "--strict",
            action="store_true",
            help=f"exit with {EXIT_CHECKS_FAILED} if any check fails",
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    hints = get_type_hints(job)
    group = subparser.add_argument_group("job options")
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        is_required = parameter.default is parameter.empty
        default = None if is_required else parameter.default
        # Make date defaults relative to today, so scheduled runs report and predict as of their run date.
        if isinstance(default, date):
            default = date.today() - (
                _COMPARISON_PERIOD if name == "start" else timedelta()
            )
        group.add_argument(
            "--" + name.replace("_", "-"),
            required=is_required,
            default=default,
            help="default: %(default)s" if default else None,
            **_get_argparse_kwargs(hints[name]),
        )


def _get_argparse_kwargs(hint: object) -> dict[str, object]:
    if hint == tuple[Check, ...]:
        return {
            "type": lambda path: parse_suite(Path(path).read_text(encoding="utf-8")),
            "metavar": "TOML_FILE",
        }
    if hint == tuple[str, ...]:
        return {"nargs": "+"}
    if hint in (date, date | None):
        return {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    return {
        "type": next(
            arg_type
            for arg_type in (str, int, float)
            if hint in (arg_type, arg_type | None)
        )
    }


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value
