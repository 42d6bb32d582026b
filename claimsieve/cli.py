"""Command-line interface for listing, describing and running jobs."""

from __future__ import annotations

import argparse
import ast
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from claimsieve.catalog import JOBS, JOBS_BY_TOPIC
from claimsieve.functions.verdicts import FAIL, exceeds_threshold
from claimsieve.plans import runs
from claimsieve.session import build_session

# Exit code returned when a batch fails, so that a scheduler can raise an alert.
EXIT_BATCH_FAILED = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_jobs()
        return 0
    job = JOBS[args.job]
    if args.command == "describe":
        _describe_job(job)
        return 0

    try:
        job_kwargs = _parse_job_arguments(
            job, args.set + ([f"output_dir={args.output}"] if args.output else [])
        )
    except (ValueError, SyntaxError) as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("claimsieve").setLevel(logging.INFO)
    result_df = job(build_session(args.master), args.source, **job_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows, truncate=False)
    return EXIT_BATCH_FAILED if _any_batch_failed(job, result_df) else 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="claimsieve", description="Check and profile medical-claim lines."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    describe = subparsers.add_parser(
        "describe", help="explain a job and its parameters"
    )
    describe.add_argument("job", choices=JOBS, metavar="JOB")
    run = subparsers.add_parser("run", help="run a job")
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument(
        "--source",
        required=True,
        help="folder of the input tables, or catalog:DATABASE",
    )
    run.add_argument("--output", help="folder of the tables that the jobs keep")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    run.add_argument(
        "--save",
        help="write the result as Parquet to this new path instead of showing it",
    )
    run.add_argument("--rows", type=int, default=20, help="how many rows to show")
    run.add_argument("--master", help="Spark master, unless spark-submit sets it")
    return parser


def _list_jobs() -> None:
    for topic, jobs in JOBS_BY_TOPIC.items():
        print(topic)
        for job in jobs:
            print(f"  {job.__name__:<30}{inspect.getdoc(job).splitlines()[0]}")


def _describe_job(job: Callable) -> None:
    print(inspect.getdoc(job), end="\n\n")
    for param in _get_job_parameters(job).values():
        default = (
            ", required" if param.default is param.empty else f" = {param.default!r}"
        )
        print(f"  {param.name}: {param.annotation}{default}")


def _get_job_parameters(job: Callable) -> dict[str, inspect.Parameter]:
    """Return a job's parameters, excluding the leading session and source."""
    return dict(list(inspect.signature(job).parameters.items())[2:])


def _parse_job_arguments(
    job: Callable, assignments: Sequence[str]
) -> dict[str, object]:
    params = _get_job_parameters(job)
    job_kwargs = {}
    for assignment in assignments:
        name, _, text = assignment.partition("=")
        if name not in params:
            raise ValueError(
                f"{job.__name__} takes {', '.join(params) or 'no parameters'}, not {name}"
            )
        job_kwargs[name] = _parse_value(
            text, params[name].annotation.removesuffix(" | None")
        )
    if missing := [
        name
        for name, param in params.items()
        if param.default is param.empty and name not in job_kwargs
    ]:
        raise ValueError(f"{job.__name__} needs {', '.join(missing)}")
    return job_kwargs


def _parse_value(text: str, type_name: str) -> object:
    """Parse an argument by type: timestamps in ISO format, durations in seconds, lists as Python literals."""
    if type_name in ("str", "Expression"):
        return text
    if type_name == "datetime":
        timestamp = datetime.fromisoformat(text)
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
    if type_name == "timedelta":
        return timedelta(seconds=float(text))
    if type_name == "Fraction":
        return Fraction(text)
    return ast.literal_eval(text)


def _any_batch_failed(job: Callable, result_df: DataFrame) -> bool:
    if job is runs.run_worklist:
        return not result_df.filter(
            (col("profiling_status") == FAIL) | (col("validation_status") == FAIL)
        ).isEmpty()
    return (
        job is runs.run_single_batch
        and not result_df.filter(exceeds_threshold()).isEmpty()
    )
