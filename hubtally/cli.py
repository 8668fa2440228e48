"""Command-line interface: `python -m hubtally <job> <source> [options]`."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from datetime import date
from typing import Any, get_args, get_type_hints

from pyspark.sql import DataFrame

from hubtally import periods
from hubtally.jobs import JOBS
from hubtally.session import build_session
from hubtally.sources.tables import publish

Jobs = Mapping[str, Callable[..., DataFrame]]

_PARSERS: dict[type, Callable[[str], Any]] = {
    date: periods.parse_day,
    int: int,
    float: float,
    str: str,
}


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's keyword-only arguments as options."""
    parser = argparse.ArgumentParser(
        prog="hubtally", description="Run a marketplace or fleet reporting job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.add_argument("source", help="the folder to read, or catalog:<database>")
        _add_job_options(command, job)
        command.add_argument(
            "--save",
            metavar="TABLE",
            help="publish the result: a path or catalog:<database>.<name>",
        )
        command.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print (default: 20)",
        )
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
    return parser


def _add_job_options(
    command: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    hints = get_type_hints(job)
    defaults = inspect.getfullargspec(job).kwonlydefaults or {}
    for name, default in _resolve_date_defaults(defaults).items():
        option_type = next(iter(get_args(hints[name])), hints[name])
        help_text = None if default is None else f"default: {default!s}"
        option = "--" + name.replace("_", "-")
        command.add_argument(
            option, type=_PARSERS[option_type], default=default, help=help_text
        )


def _resolve_date_defaults(defaults: dict[str, Any]) -> dict[str, Any]:
    """Default dates to today, yesterday or the half month containing yesterday, since scheduled runs pass no dates."""
    yesterday = periods.parse_day("yesterday")
    overrides = {"as_of": periods.today(), "last_day": yesterday}
    if {"first_day", "last_day"} <= set(defaults):
        overrides |= asdict(periods.Period.half_month(yesterday))
    return {name: overrides.get(name, default) for name, default in defaults.items()}


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> int:
    """Run the job specified in `argv` and return the exit status."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, source, save, show, master = (
        options.pop(name) for name in ("job", "source", "save", "show", "master")
    )
    try:
        result = jobs[job](build_session(master), source, **options)
    except ValueError as error:
        print(f"hubtally: {error}", file=sys.stderr)
        return 2
    if save:
        result = publish(result, save)
    if show:
        result.show(show, truncate=40)
    return 0
