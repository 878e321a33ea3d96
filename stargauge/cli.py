"""Command-line interface to list jobs, run a job, load raw files, or run the full study."""

import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from inspect import getdoc, signature

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from stargauge.models.least_squares import FactorSettings
from stargauge.operators.splitting import Split
from stargauge.plans.registry import get_all_jobs
from stargauge.session import build_session
from stargauge.sources.tables import write_table
from stargauge.workflows.loading import load_files
from stargauge.workflows.study import run_study


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        descriptions = {
            name: getdoc(job).splitlines()[0] for name, job in get_all_jobs().items()
        }
        print(
            "".join(
                f"{name:32}{description}\n"
                for name, description in descriptions.items()
            ),
            end="",
        )
        return
    if options.command == "run":
        unknown_params = set(_build_job_kwargs(options)) - _get_accepted_params(
            get_all_jobs()[options.job]
        )
        if unknown_params:
            parser.error(f"{options.job} takes no {', '.join(sorted(unknown_params))}")

    logging.basicConfig(format="%(message)s")
    logging.getLogger("stargauge").setLevel(logging.INFO)
    result_df = options.action(build_session(options.master), options)
    if options.result:
        result_df = write_table(result_df, options.result)
    result_df.show(30, truncate=40)


def _build_parser() -> ArgumentParser:
    common_parser = ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    common_parser.add_argument(
        "--result", metavar="PATH", help="write the result as a new Parquet table"
    )

    parser = ArgumentParser(prog="stargauge", description="Ratings analytics on Spark.")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run a job on a folder of tables"
    )
    run_parser.add_argument("job", choices=get_all_jobs(), metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--output-dir", help="where the job keeps its tables, models and checkpoints"
    )
    run_parser.add_argument(
        "--set", type=_parse_setting, action="append", default=[], metavar="NAME=VALUE"
    )
    run_parser.set_defaults(action=_run_job)

    for name, action, help_text in (
        ("load", _run_load, "turn raw files into a development and a validation table"),
        (
            "study",
            _run_study,
            "tune, compare and validate the predictors, starting from raw files",
        ),
    ):
        subparser = subparsers.add_parser(name, parents=[common_parser], help=help_text)
        subparser.add_argument("ratings_path")
        subparser.add_argument("movies_path")
        subparser.add_argument("output_dir")
        subparser.add_argument(
            "--force", action="store_true", help="start anew instead of resuming"
        )
        subparser.set_defaults(action=action)
    return parser


def _parse_setting(text: str) -> tuple[str, float | str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _get_accepted_params(job: Callable) -> set[str]:
    param_names = set(signature(job).parameters)
    if "settings" in param_names:
        param_names |= {field.name for field in fields(FactorSettings)}
    return param_names - {"settings"}


def _build_job_kwargs(options: Namespace) -> dict:
    output_kwargs = {"output_dir": options.output_dir} if options.output_dir else {}
    return dict(options.set) | output_kwargs


def _run_job(spark: SparkSession, options: Namespace) -> DataFrame:
    return get_all_jobs()[options.job](
        spark, options.data_dir, **_build_job_kwargs(options)
    )


def _run_load(spark: SparkSession, options: Namespace) -> DataFrame:
    paths = options.ratings_path, options.movies_path, options.output_dir
    data = load_files(spark, *paths, force=options.force)
    subsets_df = (
        Split(data.dev, data.validation).labelled("dev", "validation").select("subset")
    )
    return (
        subsets_df.union(data.quarantine.select(lit("quarantine")))
        .groupBy("subset")
        .count()
    )


def _run_study(spark: SparkSession, options: Namespace) -> DataFrame:
    paths = options.ratings_path, options.movies_path, options.output_dir
    return (
        run_study(spark, *paths, force=options.force)
        .summary()
        .orderBy("stage", desc("rmse"))
    )
