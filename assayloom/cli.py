"""CLI: ``python -m assayloom JOB SOURCE [options]``. Options are generated from each job's keyword parameters."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Mapping, Sequence
from datetime import date, datetime

from assayloom.errors import MissingTableError, ValidationError
from assayloom.jobs import Job, all_jobs
from assayloom.session import build_session
from assayloom.sources.formats import FORMAT_OPTIONS

logger = logging.getLogger("assayloom")

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run the selected job, save or preview its result, and return the exit code.

    ``jobs`` defaults to all laboratory jobs.
    """
    options = vars(build_parser(jobs).parse_args(argv))
    job, master, save_to, file_format, preview = map(
        options.pop, ("job", "master", "save_to", "format", "preview")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        result_df = job(build_session(master), options.pop("source"), **options)
    except (MissingTableError, ValidationError) as error:
        logger.error("%s failed: %s", job.__name__, error)
        return 1
    if save_to:
        result_df.write.save(save_to, file_format, **FORMAT_OPTIONS[file_format])
    else:
        result_df.show(preview)
    return 0


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="assayloom", description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or all_jobs()).items():
        description = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(job=job)
        command.add_argument("source", help="folder with the input tables")
        _add_job_options(command, job)
        command.add_argument(
            "--save-to", metavar="FOLDER", help="write the result to this new folder"
        )
        command.add_argument(
            "--format",
            choices=FORMAT_OPTIONS,
            default="parquet",
            help="format for --save-to",
        )
        command.add_argument(
            "--preview",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print without --save-to",
        )
        command.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
    return parser


def _add_job_options(command: argparse.ArgumentParser, job: Job) -> None:
    hints = typing.get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.default is parameter.empty:
            continue
        flag, (param_type, *_) = f"--{name.replace('_', '-')}", typing.get_args(
            hints[name]
        ) or (hints[name],)
        if param_type is bool:
            command.add_argument(flag, action="store_true")
        elif name == "output_dir":
            command.add_argument(
                flag,
                help="folder for the job's tables; without it they are discarded at the end",
            )
        else:
            parse = _PARSERS.get(param_type, param_type)
            command.add_argument(
                flag, type=parse, default=parameter.default, help="default: %(default)s"
            )
