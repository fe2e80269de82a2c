"""Command-line interface. Each job is a subcommand, with its parameters exposed as options."""

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType

from pyspark.sql import DataFrame

from basketwise import plans
from basketwise.session import build_session
from basketwise.sources.tables import DataFolder
from basketwise.sources.versions import publish

JobRegistry = dict[str, Callable[..., DataFrame]]

_PARSERS = {
    int: int,
    float: float,
    str: str,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}
_FOLDER_OPTIONS = dataclasses.fields(DataFolder)[1:]


def discover_jobs(*modules: ModuleType) -> JobRegistry:
    """Return the modules' public functions that take ``(spark, data_dir, ...)``, keyed by name."""
    jobs = {}
    for module in modules:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            leading_params = list(inspect.signature(function).parameters)[:2]
            is_public_api = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_public_api and leading_params == ["spark", "data_dir"]:
                jobs[name] = function
    return dict(sorted(jobs.items()))


def get_plan_jobs() -> JobRegistry:
    """Return the jobs defined in the ``plans`` package."""
    submodules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return discover_jobs(
        *(importlib.import_module(submodule.name) for submodule in submodules)
    )


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [p for p in parameters if p.name not in ("spark", "data_dir", "output_dir")]


def _add_option(
    parser: argparse.ArgumentParser, name: str, type_: type, default: object
) -> None:
    """Add an option for a supported scalar type, which may be optional or a sequence."""
    scalar_type = (typing.get_args(type_) or (type_,))[0]
    if scalar_type in _PARSERS:
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=_PARSERS[scalar_type],
            nargs="+" if typing.get_origin(type_) is Sequence else None,
            default=default,
            help="default: %(default)s",
        )


def build_parser(offered: JobRegistry | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="basketwise", description="Run one job on a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (offered or get_plan_jobs()).items():
        docstring = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        command.add_argument("--data", required=True, help="folder of the input tables")
        command.add_argument(
            "--output", help="folder for the result and all that the job stores"
        )
        for field in _FOLDER_OPTIONS:
            _add_option(command, field.name, field.type, field.default)
        for param in _get_job_parameters(job):
            if dataclasses.is_dataclass(param.default):
                for field in dataclasses.fields(param.default):
                    default = getattr(param.default, field.name)
                    _add_option(command, field.name, field.type, default)
            else:
                _add_option(command, param.name, param.annotation, param.default)
    return parser


def _build_job_kwargs(job: Callable, options: dict) -> dict:
    """Build the job's keyword arguments from the parsed options."""
    kwargs = {}
    for param in _get_job_parameters(job):
        if dataclasses.is_dataclass(param.default):
            values = {
                f.name: options[f.name] for f in dataclasses.fields(param.default)
            }
            kwargs[param.name] = type(param.default)(**values)
        elif param.name in options:
            kwargs[param.name] = options[param.name]
    if "output_dir" in inspect.signature(job).parameters:
        kwargs["output_dir"] = options["output"]
    return kwargs


def main(argv: Sequence[str] | None = None, offered: JobRegistry | None = None) -> None:
    """Run a job and show its result. With ``--output``, also publish it to ``results/<job>``."""
    offered = offered or get_plan_jobs()
    options = build_parser(offered).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("basketwise").setLevel(logging.INFO)
    job = offered[options.job]
    data = DataFolder(
        options.data, *(getattr(options, field.name) for field in _FOLDER_OPTIONS)
    )
    result = job(build_session(), data, **_build_job_kwargs(job, vars(options)))
    if options.output is not None:
        result = publish(result, f"{options.output}/results/{options.job}")
    result.show(truncate=60)
