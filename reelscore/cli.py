"""Run any job from the command line: `python -m reelscore JOB DATA_DIR [options]`."""

import argparse
import ast
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from types import ModuleType

from pyspark.sql import DataFrame

from reelscore.plans import (
    experiments,
    explore,
    features,
    ingest,
    neighbors,
    quality,
    recommendations,
    scoring,
    training,
    tuning,
    updates,
)
from reelscore.session import build_session
from reelscore.sources.store import write_table
from reelscore.streaming import jobs as streams

MODULES = (
    ingest,
    updates,
    quality,
    explore,
    features,
    training,
    experiments,
    tuning,
    scoring,
    recommendations,
    neighbors,
    streams,
)


def find_jobs(
    modules: Sequence[ModuleType] = MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions that take `spark` and `data_dir` first and return a DataFrame, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(function).return_annotation is DataFrame
    }


def job_arguments(
    job: Callable[..., DataFrame], assignments: Sequence[str]
) -> dict[str, object]:
    """Parse assignments such as 'k=5' or 'settings.weights.low_boost=3' into keyword arguments for a job."""
    parameters = inspect.signature(job).parameters
    kwargs = {}
    for assignment in assignments:
        path, _, text = assignment.partition("=")
        name, *fields = path.split(".")
        if name not in list(parameters)[2:]:
            raise ValueError(f"{job.__name__} has no parameter {name}")
        kwargs[name] = _replace_nested_field(
            kwargs.get(name, parameters[name].default), fields, _parse(text)
        )
    for name, parameter in list(parameters.items())[2:]:
        if parameter.default is parameter.empty and name not in kwargs:
            raise ValueError(f"{job.__name__} needs {name}=VALUE")
    return kwargs


def _parse(text: str) -> object:
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def _replace_nested_field(
    settings: object, fields: Sequence[str], value: object
) -> object:
    if not fields:
        return value
    if not hasattr(settings, fields[0]):
        raise ValueError(f"{type(settings).__name__} has no field {fields[0]}")
    return replace(
        settings,
        **{
            fields[0]: _replace_nested_field(
                getattr(settings, fields[0]), fields[1:], value
            )
        },
    )


def _parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelscore", description="Run a job on the tables of a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="the folder with the input tables or raw files"
        )
        param_names = ", ".join(list(inspect.signature(job).parameters)[2:]) or "none"
        subparser.add_argument(
            "parameters",
            nargs="*",
            metavar="NAME=VALUE",
            help=f"this job's parameters: {param_names}",
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result as Parquet instead of showing it",
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show (default: 20)"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = MODULES
) -> None:
    """Run the requested job from `modules`, then show or save its result."""
    jobs = find_jobs(modules)
    parser = _parser(jobs)
    args = parser.parse_args(argv)
    try:
        job_kwargs = job_arguments(jobs[args.job], args.parameters)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reelscore").setLevel(logging.INFO)
    result_df = jobs[args.job](
        build_session(f"reelscore {args.job}"), args.data_dir, **job_kwargs
    )
    if args.save:
        write_table(result_df, args.save)
    else:
        result_df.show(args.rows, truncate=60)
