"""Run the warehouse, or any single job, from the command line."""

from __future__ import annotations

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import SparkSession

from starloom.clock import utc_now
from starloom.jobs import Job, discover_jobs
from starloom.plans import catalog, refresh, runs
from starloom.plans.datasets import open_datasets
from starloom.session import build_session
from starloom.storage.locations import Location
from starloom.storage.warehouse import Warehouse

Command = Callable[[SparkSession, argparse.Namespace], None]

# Maps a job parameter's type to the argparse settings for its option.
_ARGPARSE_KWARGS_BY_TYPE: dict[Any, dict[str, Any]] = {
    str: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    Sequence[str]: {"nargs": "*"},
    Sequence[date]: {"nargs": "*", "type": date.fromisoformat},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command on the active Spark session, creating one if needed."""
    options = _build_parser().parse_args(argv)
    options.command(SparkSession.getActiveSession() or build_session(), options)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest new landing files into the warehouse and republish the star schema."""
    landing = Location(spark, options.landing)
    warehouse = Warehouse(spark, options.warehouse)
    refresh.load(
        landing, warehouse, options.run_time, options.infer_types, options.recover_files
    )


def _rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild every dataset from the raw feed history."""
    refresh.rebuild(
        open_datasets(spark, options.history),
        Warehouse(spark, options.warehouse),
        options.run_time,
    )


def _build(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build one dataset from its stored upstream datasets, or from landing files for a bronze dataset."""
    landing = Location(spark, options.landing) if options.landing else None
    refresh.build(
        catalog.dataset(options.dataset),
        Warehouse(spark, options.warehouse),
        options.run_time,
        landing,
    )


def _roll_back_loads(spark: SparkSession, options: argparse.Namespace) -> None:
    """Roll back the warehouse loads for the given days."""
    refresh.withdraw(
        options.days, Warehouse(spark, options.warehouse), options.run_time
    )


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Continuously ingest new landing files until stopped."""
    landing = Location(spark, options.landing)
    warehouse = Warehouse(spark, options.warehouse)
    runs.watch(landing, warehouse, options.interval).awaitTermination()


def _show_status(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show each dataset's size, the latest expectation counts, and the superseded folders that can be removed."""
    warehouse = Warehouse(spark, options.warehouse)
    runs.inventory(warehouse).orderBy("layer", "dataset").show(
        len(catalog.DATASETS), truncate=False
    )
    runs.recorded_checks(warehouse).orderBy("run_time", ascending=False).show(
        truncate=False
    )
    for folder in runs.unused_folders(warehouse):
        print(f"unused: {folder.path}")


def _register(spark: SparkSession, options: argparse.Namespace) -> None:
    """Register the datasets in the session catalog. The registered names reflect all subsequent loads."""
    Warehouse(spark, options.warehouse).register(catalog.DATASETS)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    result = options.job(
        spark,
        **{name: getattr(options, name) for name in _get_job_parameters(options.job)},
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *folders: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for folder in folders:
            subparser.add_argument(folder, help=f"the {folder} folder")
        return subparser

    load_parser = add_command("load", _load, "landing", "warehouse")
    load_parser.add_argument(
        "--infer-types",
        action="store_true",
        help="on a first load, widen bronze types to fit the files",
    )
    load_parser.add_argument(
        "--recover-files",
        action="store_true",
        help="also take the files set aside, by column names",
    )
    build_parser = add_command("build", _build, "warehouse")
    build_parser.add_argument(
        "dataset", choices=[spec.name for spec in catalog.DATASETS], metavar="dataset"
    )
    build_parser.add_argument(
        "--landing", help="the landing folder, for a bronze dataset"
    )
    withdraw_parser = add_command("withdraw", _roll_back_loads, "warehouse")
    withdraw_parser.add_argument(
        "days",
        nargs="+",
        **_ARGPARSE_KWARGS_BY_TYPE[date],
        help="the days of the loads, in UTC",
    )
    for command_parser in (
        load_parser,
        build_parser,
        withdraw_parser,
        add_command("rebuild", _rebuild, "history", "warehouse"),
    ):
        command_parser.add_argument(
            "--run-time",
            **_ARGPARSE_KWARGS_BY_TYPE[datetime],
            default=utc_now(),
            help="UTC; by default, now",
        )
    watch_parser = add_command("watch", _watch, "landing", "warehouse")
    watch_parser.add_argument(
        "--interval", default="1 minute", help="how often to look for new files"
    )
    add_command("status", _show_status, "warehouse")
    add_command("register", _register, "warehouse")

    job_subparsers = subparsers.add_parser(
        "run", help="Run a single job."
    ).add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        _add_job_options(
            job_subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(command=_run_job, job=job)
    parser.add_argument(
        "--output",
        help="a new folder for the whole result; without it, the first rows are shown",
    )
    type_hints = typing.get_type_hints(job)
    for name, parameter in _get_job_parameters(job).items():
        if parameter.default is parameter.empty:
            parser.add_argument(name)
            continue
        arg_kwargs = next(
            kwargs
            for arg_type, kwargs in _ARGPARSE_KWARGS_BY_TYPE.items()
            if type_hints[name] in (arg_type, arg_type | None)
        )
        default = utc_now() if name == "run_time" else parameter.default
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            **arg_kwargs,
            default=default,
            help="default: %(default)s",
        )


def _get_job_parameters(job: Job) -> dict[str, inspect.Parameter]:
    return {
        name: parameter
        for name, parameter in inspect.signature(job).parameters.items()
        if name != "spark"
    }
