"""Command-line interface for listing, describing and running jobs."""

import argparse
import dataclasses
import inspect
import json
import typing
from collections.abc import Mapping, Sequence
from datetime import date

from webcorpus.jobs import Job, all_jobs
from webcorpus.session import build_session
from webcorpus.sources.outputs import Outputs

RESULT_TABLE = "result"


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="webcorpus", description="Spark jobs around a recurring web crawl."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job with its options")
    describe_parser = subparsers.add_parser("describe", help="explain one job")
    describe_parser.add_argument("job", choices=jobs, metavar="JOB")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=jobs, metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    run_parser.add_argument(
        "--output",
        help=f"folder for the job's tables; a job that has none writes `{RESULT_TABLE}`",
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="OPTION=VALUE",
        help="a job option, as text or JSON",
    )
    run_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )
    run_parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    return parser


def _get_job_options(job: Job) -> dict[str, inspect.Parameter]:
    """Return the job parameters that can be configured with `--set`."""
    parameters = inspect.signature(job).parameters
    return {
        name: option
        for name, option in parameters.items()
        if name not in ("spark", "data_dir", "output")
    }


def _convert_value(value: typing.Any, annotation: typing.Any) -> typing.Any:
    """Convert a JSON value to the annotated type, such as an object to a dataclass or an ISO string to a date."""
    if dataclasses.is_dataclass(annotation):
        return annotation(**value)
    if annotation is date:
        return date.fromisoformat(value)
    if typing.get_origin(annotation) is Sequence:
        if not isinstance(value, list):
            raise ValueError(f"expected a JSON list, not {value!r}")
        return [
            _convert_value(element, *typing.get_args(annotation)) for element in value
        ]
    return value


def parse_options(job: Job, assignments: Sequence[str]) -> dict[str, typing.Any]:
    """Parse `option=value` strings into job keyword arguments. Values that are not valid JSON are treated as strings."""
    job_options, kwargs = _get_job_options(job), {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in job_options:
            raise ValueError(
                f"{job.__name__} has no option {name!r}; its options are: {', '.join(job_options) or 'none'}"
            )
        try:
            value = json.loads(raw_value)
        except ValueError:
            value = raw_value
        kwargs[name] = _convert_value(value, job_options[name].annotation)
    return kwargs


def _list_jobs(jobs: Mapping[str, Job]) -> None:
    for name, job in sorted(jobs.items()):
        print(
            f"{name}({', '.join(_get_job_options(job))})\n    {inspect.getdoc(job).splitlines()[0]}"
        )


def _describe_job(job: Job) -> None:
    print(inspect.getdoc(job))
    for name, option in _get_job_options(job).items():
        print(f"\n--set {name}=... (default: {option.default!r})")


def _run_job(
    job: Job, options: dict[str, typing.Any], args: argparse.Namespace
) -> None:
    spark = build_session(args.master)
    if "output" in inspect.signature(job).parameters:
        result_df = job(spark, args.data, args.output, **options)
    else:
        result_df = job(spark, args.data, **options)
        if args.output:
            result_df = Outputs(spark, args.output).publish(RESULT_TABLE, result_df)
    if args.show:
        result_df.show(args.show, truncate=60)


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Parse `argv` (default: `sys.argv[1:]`) and run the selected command."""
    jobs = jobs or all_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_jobs(jobs)
    elif args.command == "describe":
        _describe_job(jobs[args.job])
    else:
        job = jobs[args.job]
        try:
            options = parse_options(job, args.set)
        except (TypeError, ValueError) as error:
            parser.error(str(error))
        _run_job(job, options, args)
