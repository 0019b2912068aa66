"""CLI entry point: ``python -m airgauge <job> <data folder> [--output-dir <folder>] [options]``.

Every job in :mod:`airgauge.plans` is a subcommand, and its parameters are the subcommand's options.
Only this module reads the system clock: ``--as-of`` defaults to now and ``--run-date`` to today,
both in UTC.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from typing import get_args

from pyspark.sql import DataFrame

from airgauge.plans import (
    analyses,
    cycle,
    dashboard,
    exports,
    files,
    learning,
    pages,
    replies,
    reports,
    streams,
)
from airgauge.plans.steps import advice, feeds, scoring, values
from airgauge.session import build_session

DAILY_MODULES = (cycle, dashboard, reports, replies, files, pages, exports)
JOB_MODULES = (*DAILY_MODULES, analyses, learning, streams)
STEP_MODULES = (feeds, scoring, advice, values)

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs and individual steps, keyed by name."""
    return {
        name: function
        for module in (*JOB_MODULES, *STEP_MODULES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="airgauge", description="Wi-Fi driver quality on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    now = datetime.now(timezone.utc).replace(microsecond=0)
    time_defaults = {"as_of": now, "run_date": now.date()}
    for name, job in jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result here as Parquet"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            param_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
            default = time_defaults.get(parameter.name, parameter.default)
            required = default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_PARSERS.get(param_type, param_type),
                default=default,
                required=required,
                help="required" if required else "default: %(default)s",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and save its result or show its first rows."""
    options = vars(build_parser().parse_args(argv))
    job = jobs()[options.pop("job")]
    save_path = options.pop("save")
    result = job(build_session(), **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(truncate=False)
