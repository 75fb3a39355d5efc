"""Command-line interface that exposes each job as a subcommand and its keyword arguments as options."""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import pkgutil
import types
import typing
from collections.abc import Callable, Iterator, Sequence
from typing import Any

from pyspark.sql import DataFrame

from ebbwatch import plans, streaming
from ebbwatch.session import build_session

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Discover the public functions in the job packages that take ``spark`` and ``data_dir``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                positional_args = inspect.getfullargspec(function).args
                is_local_public = (
                    function.__module__ == module.__name__ and not name.startswith("_")
                )
                if is_local_public and positional_args == ["spark", "data_dir"]:
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def _get_job_options(job: Job) -> Iterator[tuple[str, Any, Any]]:
    """Yield the name, type and default of each job option, expanding dataclasses into their fields."""
    hints = typing.get_type_hints(job)
    for name, default in (job.__kwdefaults__ or {}).items():
        if dataclasses.is_dataclass(default):
            field_hints = typing.get_type_hints(type(default))
            for field, value in dataclasses.asdict(default).items():
                yield field, field_hints[field], value
        else:
            yield name, hints[name], default


def _assignments(text: str) -> dict[str, float]:
    return {
        name: float(value)
        for name, value in (pair.split("=") for pair in text.split(","))
    }


def _get_argparse_kwargs(hint: Any) -> dict[str, Any]:
    if isinstance(hint, types.UnionType):
        hint = typing.get_args(hint)[0]
    if hint is bool:
        return {"action": "store_true"}
    if typing.get_origin(hint) is tuple:
        return {"type": typing.get_args(hint)[0], "nargs": "+"}
    if typing.get_origin(hint) is dict:
        return {"type": _assignments, "metavar": "NAME=VALUE,..."}
    return {"type": hint}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="ebbwatch", description="Run a churn analytics job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs().items():
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=job.__doc__)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        subparser.add_argument(
            "--save-to", help="a new Parquet folder for the whole result"
        )
        for option, hint, default in _get_job_options(job):
            flag = "--" + option.replace("_", "-")
            subparser.add_argument(
                flag,
                default=default,
                help=f"default: {default}",
                **_get_argparse_kwargs(hint),
            )
    return parser


def build_job_kwargs(args: argparse.Namespace) -> dict[str, Any]:
    """Convert parsed options into keyword arguments for the selected job."""
    kwargs = {}
    for name, default in (args.job.__kwdefaults__ or {}).items():
        if dataclasses.is_dataclass(default):
            overrides = {
                field: getattr(args, field) for field in dataclasses.asdict(default)
            }
            kwargs[name] = dataclasses.replace(default, **overrides)
        else:
            kwargs[name] = getattr(args, name)
    return kwargs


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the first rows of its result."""
    args = build_parser().parse_args(argv)
    result_df = args.job(build_session(), args.data_dir, **build_job_kwargs(args))
    if args.save_to:
        result_df.write.parquet(args.save_to)
        result_df = result_df.sparkSession.read.parquet(args.save_to)
    result_df.orderBy(result_df.columns[0]).show(args.show, truncate=False)
