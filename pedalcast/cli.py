"""Run any job from the command line: ``python -m pedalcast JOB DATA_DIR [options]``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Iterable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from pedalcast import incremental, learning, plans, streaming
from pedalcast.session import start_session
from pedalcast.sources.tables import replace_table
from pedalcast.streaming.runner import Pace

Job = Callable[..., DataFrame]


def main(
    argv: Sequence[str] | None = None, offered: dict[str, Job] | None = None
) -> None:
    """Parse the arguments, run the selected job, and show and optionally save its result."""
    options = vars(_build_parser(offered or get_jobs()).parse_args(argv))
    job, master, save_dir, num_rows = (
        options.pop(name) for name in ("job", "master", "save", "show")
    )
    if "interval" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("interval"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    result = job(start_session(master), **options)
    if save_dir:
        result = replace_table(result, save_dir, job.__name__)
    result.show(num_rows)


def get_jobs() -> dict[str, Job]:
    """Return the accident and weather jobs, keyed by name."""
    return discover_jobs(
        importlib.import_module(module.name)
        for package in (plans, learning, incremental, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )


def discover_jobs(modules: Iterable[ModuleType]) -> dict[str, Job]:
    """Find public functions defined in ``modules`` whose first parameters are ``(spark, data_dir)``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _build_parser(offered: dict[str, Job]) -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "data_dir", help="folder of Parquet tables or of delivered files"
    )
    common_parser.add_argument(
        "--master", help="Spark master, unless spark-submit names one"
    )
    common_parser.add_argument(
        "--save", metavar="DIR", help="store the result as a table of this folder"
    )
    common_parser.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="rows to print"
    )

    parser = argparse.ArgumentParser(prog="pedalcast")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in offered.items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=summary, description=description
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Expose a job parameter as a command-line option if its type is supported."""
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if parameter.name == "output":
        parser.add_argument(flag, metavar="DIR", help="folder for what the job stores")
    elif isinstance(default, Pace):
        parser.add_argument(
            "--files-per-batch", type=int, help="most files in one batch"
        )
        parser.add_argument(
            "--interval", help='keep running, with a batch every "5 minutes", say'
        )
    elif isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, int | float | str):
        parser.add_argument(
            flag, type=type(default), default=default, help=f"default: {default}"
        )
