"""Command-line interface to `publish` a release, `run` a job, or list the available `jobs`."""

import argparse
import ast
import inspect
import sys
from collections.abc import Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import SparkSession

from regiometer.catalogue import JOBS, JOBS_BY_TOPIC
from regiometer.operators.quality import InputError
from regiometer.plans.portal.release import publish_all_indicators
from regiometer.session import build_session
from regiometer.storage.publication import Publication
from regiometer.storage.stored_table import save_table


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. On invalid input, print an error and return exit status 1."""
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        _list_jobs()
        return 0
    spark_conf = dict(setting.partition("=")[::2] for setting in options.conf)
    try:
        options.action(build_session(options.master, spark_conf), options)
    except (InputError, FileNotFoundError, FileExistsError) as error:
        print(f"regiometer: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "regiometer", description="Regional indicators on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs")

    publish_parser = subparsers.add_parser(
        "publish", help="publish all indicators as one release"
    )
    publish_parser.add_argument(
        "--name", help="the release's name; use it again to finish a stopped run"
    )
    publish_parser.add_argument(
        "--only",
        nargs="+",
        default=[],
        metavar="CODE",
        help="publish only these indicators",
    )
    publish_parser.add_argument(
        "--files", metavar="FOLDER", help="also write one <code>.csv for each"
    )
    publish_parser.set_defaults(action=_publish)

    run_parser = subparsers.add_parser(
        "run", help="run one job and store what it returns as `result`"
    )
    run_parser.add_argument(
        "job", choices=JOBS, metavar="job", help="a name that `jobs` lists"
    )
    run_parser.set_defaults(action=_run)

    for subparser in (publish_parser, run_parser):
        subparser.add_argument(
            "input_dir", help="the folder with the source tables or deliveries"
        )
        subparser.add_argument("output_dir", help="the folder to write to")
        subparser.add_argument(
            "--master", help="the Spark master, if spark-submit does not set it"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            type=_parameter,
            metavar="NAME=VALUE",
            help="a parameter of the job, such as years=[2022,2024]",
        )
    return parser


def _parameter(text: str) -> tuple[str, object]:
    """Parse `NAME=VALUE`, reading the value as an ISO date, a Python literal, or else a string."""
    name, _, value = text.partition("=")
    parse = date.fromisoformat if value.count("-") == 2 else ast.literal_eval
    with suppress(ValueError, SyntaxError):
        return name, parse(value)
    return name, value


def _list_jobs() -> None:
    lines = []
    for topic, jobs in JOBS_BY_TOPIC.items():
        lines.append(f"{topic}:\n")
        lines += [
            f"  {job.__name__}\n      {job.__doc__.splitlines()[0]}\n" for job in jobs
        ]
    sys.stdout.write("".join(lines))


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    job_kwargs = {"name": options.name, "only": options.only, **dict(options.set)}
    shapes = publish_all_indicators(
        spark, options.input_dir, options.output_dir, **job_kwargs
    )
    shapes.show(truncate=False)
    if options.files:
        Publication(spark, options.output_dir).export_files(options.files)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    accepted_params = list(inspect.signature(job).parameters)[2:]
    job_kwargs = dict(options.set)
    if unknown_params := sorted(set(job_kwargs) - set(accepted_params)):
        raise InputError(f"{options.job} does not take {', '.join(unknown_params)}")
    if "output_dir" in accepted_params:
        job_kwargs["output_dir"] = options.output_dir
    result = job(spark, options.input_dir, **job_kwargs)
    save_table(result, f"{options.output_dir}/result").show()
