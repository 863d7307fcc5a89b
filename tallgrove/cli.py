"""Run any built-in job from the command line."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from tallgrove import plans
from tallgrove.session import build_session

_OPTION_TYPES = {int: int, float: float, str: str, date: date.fromisoformat}
# Type and help text for arguments that default to None.
_OPTIONAL_ARGUMENTS = {
    "output": (str, "where the job keeps its tables, models and progress"),
    "contributions": (
        str,
        "Shapley values that were stored earlier, to be read instead of computed",
    ),
    "max_fit_rows": (
        int,
        "fit classifiers on a stratified sample of at most this many rows",
    ),
}


def find_jobs(
    modules: Sequence[ModuleType] = (),
) -> dict[str, Callable[..., DataFrame]]:
    """Find public functions whose first parameters are ``spark`` and ``data_dir``, by default in ``tallgrove.plans``."""
    plan_modules = pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    jobs = {}
    for module in modules or [
        importlib.import_module(module_info.name) for module_info in plan_modules
    ]:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public_member = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_public_member and list(inspect.signature(function).parameters)[
                :2
            ] == ["spark", "data_dir"]:
                jobs[name] = function
    return dict(sorted(jobs.items()))


def build_parser(modules: Sequence[ModuleType] = ()) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each numeric, string or date parameter."""
    parser = argparse.ArgumentParser(prog="tallgrove", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in find_jobs(modules).items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder of the job's input")
        command.add_argument(
            "--result",
            help="store the result as Parquet in this new folder instead of showing it",
        )
        for parameter in inspect.signature(job).parameters.values():
            option = f"--{parameter.name.replace('_', '-')}"
            default = parameter.default
            if default is None and parameter.name in _OPTIONAL_ARGUMENTS:
                option_type, help_text = _OPTIONAL_ARGUMENTS[parameter.name]
                command.add_argument(option, type=option_type, help=help_text)
            elif type(default) in _OPTION_TYPES:
                command.add_argument(
                    option,
                    type=_OPTION_TYPES[type(default)],
                    default=default,
                    help="default: %(default)s",
                )
    return parser


def main(argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = ()) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    result_df = job(build_session(), **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=60)
