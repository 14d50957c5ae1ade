"""Command-line interface: ``python -m signalframe JOB DATA_DIR [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import get_args, get_origin

from signalframe.config import load_settings
from signalframe.plans.catalog import JOBS
from signalframe.session import build_session

_PARSERS = {str: str, int: int, float: float, date: date.fromisoformat}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run one job, then write its result to Parquet or print the first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    master = options.pop("master")
    result_dir = options.pop("result_dir")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = job(build_session(master), **options)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(truncate=False)


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="signalframe",
        description="Signals, models and monitoring for fund prices.",
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--result-dir", help="a new folder to store the result in, as Parquet"
        )
        _add_options(subparser, job)
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        flag = f"--{parameter.name.replace('_', '-')}"
        annotation = parameter.annotation
        if parameter.name == "settings":
            kwargs = {"type": load_settings, "metavar": "TOML_FILE"}
        elif annotation is bool:
            kwargs = {"action": "store_true"}
        else:
            kwargs = {
                "type": _PARSERS[(get_args(annotation) or [annotation])[0]],
                "help": "default: %(default)s",
            }
            if get_origin(annotation) in (tuple, Sequence):
                kwargs["nargs"] = "+"
        required = parameter.default is parameter.empty
        subparser.add_argument(
            flag,
            required=required,
            default=None if required else parameter.default,
            **kwargs,
        )
