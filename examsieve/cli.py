"""Command-line interface: list the jobs, or run one and show or save its result."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from examsieve import plans
from examsieve.cleaning import CleaningSettings
from examsieve.operators.matrices import MatrixStyle
from examsieve.session import build_session
from examsieve.streaming import jobs as streaming_jobs

_JSON_PARSERS = {
    "settings": CleaningSettings.from_json,
    "style": lambda codes: MatrixStyle(**codes),
}


def find_jobs(
    modules: Sequence[ModuleType] = (),
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: the public functions whose first parameters are ``(spark, data_dir)``.

    Searches ``modules``, which defaults to all modules that define jobs on exam data.
    """
    plan_modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return {
        name: func
        for module in modules
        or [*(import_module(m.name) for m in plan_modules), streaming_jobs]
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(modules: Sequence[ModuleType] = ()) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job-specific parameter."""
    parser = argparse.ArgumentParser(
        "examsieve", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(find_jobs(modules).items()):
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result there, as Parquet"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            is_text = param.annotation in ("str", "str | None")
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=str if is_text else json.loads,
                metavar="TEXT" if is_text else "JSON",
                default=argparse.SUPPRESS,
            )
    return parser


def main(argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = ()) -> None:
    """Parse the command-line arguments and run the selected job."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("examsieve").setLevel(logging.INFO)
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    for name in options.keys() & _JSON_PARSERS.keys():
        options[name] = _JSON_PARSERS[name](options[name])
    result = job(build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=40)
