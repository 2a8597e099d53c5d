"""Run a job from the command line: ``python -m tastemill JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tastemill.jobs import (
    evaluation,
    factors,
    ingestion,
    neighbors,
    preparation,
    profiling,
    rebuild,
    recommendations,
    staged,
    tuning,
)
from tastemill.session import get_spark_session
from tastemill.streaming import live_factors, plays

JOB_MODULES = (
    *(
        ingestion,
        profiling,
        preparation,
        staged,
        neighbors,
        recommendations,
        factors,
        evaluation,
        tuning,
        rebuild,
    ),
    *(plays, live_factors),
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` whose first parameter is ``spark``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        if next(iter(inspect.signature(job).parameters)) == "spark"
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one argument per job parameter."""
    parser = argparse.ArgumentParser(
        prog="tastemill", description="Run a job on the tables of a data folder."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new folder as Parquet",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=30,
            help="else print this many rows",
        )
        subparser.add_argument(
            "--partitions", help="value for spark.sql.shuffle.partitions"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    args = vars(build_parser(modules).parse_args(argv))
    job, save_path, num_rows, partitions = (
        args.pop(key) for key in ("job", "save", "show", "partitions")
    )
    spark = get_spark_session(
        f"tastemill {job.__name__}",
        partitions and {"spark.sql.shuffle.partitions": partitions},
    )
    result = job(spark, **args)
    if save_path:
        result.write.parquet(save_path)
    else:
        sort_columns = [
            column for column in (result.columns[0], "rank") if column in result.columns
        ]
        result.orderBy(*sort_columns).show(num_rows, truncate=60)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name, default = parameter.name, parameter.default
    flag = f"--{name.replace('_', '-')}"
    help_text = f"default: {default}"
    if default is inspect.Parameter.empty:
        parser.add_argument(name)
    elif name == "users":
        parser.add_argument(
            "--user", dest=name, metavar="ID", help="serve only this user"
        )
    elif default is None:
        parser.add_argument(flag)
    elif isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default, help=help_text
        )
    elif isinstance(default, tuple):
        parser.add_argument(
            flag, nargs="+", type=type(default[0]), default=default, help=help_text
        )
    else:
        parser.add_argument(flag, type=type(default), default=default, help=help_text)
