"""Command-line interface that exposes each job as a subcommand and its parameters as arguments."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from caseloom.plans import (
    aggregates,
    baselines,
    encoding,
    features,
    ingest,
    matrices,
    noise,
    profiling,
    scoring,
    training,
    validation,
    variants,
)
from caseloom.session import build_session
from caseloom.sources.parquet import write_table
from caseloom.streaming import jobs as streams

JOB_MODULES = (
    ingest,
    aggregates,
    features,
    profiling,
    matrices,
    encoding,
    validation,
    training,
    variants,
    baselines,
    scoring,
    noise,
    streams,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public function in a job module whose first parameter is ``spark``."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    hint = parameter.annotation
    options = {
        "type": next(iter(get_args(hint)), hint),
        "nargs": "+" if get_origin(hint) is Sequence else None,
    }
    if parameter.default is inspect.Parameter.empty:
        subparser.add_argument(parameter.name, **options)
    else:
        flag = "--" + parameter.name.replace("_", "-")
        subparser.add_argument(
            flag, default=parameter.default, help="default: %(default)s", **options
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="caseloom",
        description="Per-case features and default-risk models on Spark.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in get_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names one"
        )
        subparser.add_argument(
            "--result-dir",
            help="write the result there as JOB.parquet instead of previewing it",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then write its result or show the first rows."""
    arguments = vars(build_parser().parse_args(argv))
    name, master, result_dir = (
        arguments.pop(key) for key in ("job", "master", "result_dir")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("caseloom").setLevel(logging.INFO)
    result_df = get_jobs()[name](build_session(master), **arguments)
    if result_dir:
        write_table(result_df, result_dir, name)
    else:
        result_df.show()
