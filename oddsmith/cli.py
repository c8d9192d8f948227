"""Command-line interface: ``python -m oddsmith <query> --input <folder> [--output <folder>]``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from oddsmith import plans, streaming
from oddsmith.session import build_session, single_machine_settings
from oddsmith.sources.progress import CARD_STEPS
from oddsmith.streaming.runner import Pace

# Maps each query parameter exposed on the command line to its flag and argparse settings.
OPTIONS = {
    "data_dir": (
        "--input",
        {"required": True, "metavar": "FOLDER", "help": "folder of the input tables"},
    ),
    "output": (
        "--output",
        {
            "required": True,
            "metavar": "FOLDER",
            "help": "folder whose tables are replaced",
        },
    ),
    "staging": (
        "--staging",
        {"metavar": "FOLDER", "help": "folder for the staged gzip files"},
    ),
    "model": (
        "--model",
        {"metavar": "FOLDER", "help": "use the card that was saved in this folder"},
    ),
    "steps": (
        "--steps",
        {"nargs": "+", "choices": CARD_STEPS, "help": "run only these steps"},
    ),
    "display_names": (
        "--display-names",
        {"type": json.loads, "metavar": "JSON", "help": "names by feature"},
    ),
    "appetites": (
        "--appetites",
        {
            "nargs": "+",
            "type": float,
            "metavar": "RATE",
            "help": "tolerated default rates",
        },
    ),
    "declined_bands": (
        "--declined-bands",
        {"type": int, "metavar": "N", "help": "refuse the N riskiest score bands"},
    ),
    "false_alarm_rate": (
        "--false-alarm-rate",
        {"type": float, "metavar": "RATE", "help": "level of the drift test"},
    ),
    "strict": (
        "--strict",
        {"action": "store_true", "help": "stop if any row is rejected"},
    ),
    "pace": (
        "--every",
        {
            "type": Pace,
            "metavar": "INTERVAL",
            "help": "keep running, as in --every '5 minutes'",
        },
    ),
}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Find the public ``plans`` and ``streaming`` functions that take ``(spark, data_dir)`` and return a DataFrame."""
    queries = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, prefix=f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                signature = inspect.signature(function)
                if (
                    not name.startswith("_")
                    and list(signature.parameters)[:2] == ["spark", "data_dir"]
                    and signature.return_annotation == "DataFrame"
                ):
                    queries[name] = function
    return queries


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per query."""
    parser = argparse.ArgumentParser(
        prog="oddsmith", description="Run one job or report."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in discover_queries().items():
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="N",
            help="rows of the result to print",
        )
        subparser.add_argument(
            "--cores", type=int, metavar="N", help="run on this machine, with N cores"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        for parameter, (flag, settings) in OPTIONS.items():
            if parameter in inspect.signature(query).parameters:
                subparser.add_argument(
                    flag, dest=parameter, default=argparse.SUPPRESS, **settings
                )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the selected query and print the first rows of its result."""
    options = vars(build_parser().parse_args(arguments))
    query, num_rows, cores, overrides = (
        options.pop(name) for name in ("query", "show", "cores", "conf")
    )
    settings = single_machine_settings(cores) if cores else {}
    settings.update(override.split("=", 1) for override in overrides)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("oddsmith").setLevel(logging.INFO)
    query(build_session(f"oddsmith {query.__name__}", settings), **options).show(
        num_rows, truncate=False
    )
