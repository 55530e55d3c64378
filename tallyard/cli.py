"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import NoneType
from typing import get_args

from tallyard.catalog import COMMANDS, Job, get_job_summary
from tallyard.session import build_session
from tallyard.sources.store import Store


def build_parser(jobs: Mapping[str, Job] = COMMANDS) -> argparse.ArgumentParser:
    """Build the parser for ``tallyard JOB INPUT [--output FOLDER] [options]``."""
    parser = argparse.ArgumentParser(prog="tallyard", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name, help=get_job_summary(job), description=inspect.getdoc(job)
        )
        subparser.add_argument("input", help="folder of the input tables")
        subparser.add_argument(
            "--output", help="folder to publish to; without it nothing is kept"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_get_argument_options(parameter.annotation),
                    default=parameter.default,
                    required=required,
                    help=None if required else "default: %(default)s",
                )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = COMMANDS) -> None:
    """Run a job. If it does not write its own output, publish its result under the job name."""
    options = vars(build_parser(jobs).parse_args(argv))
    name, data_dir, out_dir, show_rows = map(
        options.pop, ("job", "input", "output", "show")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    job = jobs[name]
    spark = build_session(f"tallyard {name}")
    if "out_dir" in inspect.signature(job).parameters:
        result_df = job(spark, data_dir, out_dir, **options)
    else:
        result_df = job(spark, data_dir, **options)
        if out_dir:
            Store(spark, data_dir).publish(out_dir, **{name: result_df})
    if show_rows:
        result_df.show(show_rows, truncate=False)


def _get_argument_options(annotation: type) -> dict[str, Callable]:
    arg_type = next((t for t in get_args(annotation) if t is not NoneType), annotation)
    if arg_type is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": arg_type.fromisoformat if issubclass(arg_type, date) else arg_type}
