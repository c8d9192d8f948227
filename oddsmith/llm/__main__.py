"""Command-line interface: ``python -m oddsmith.llm <job> --input <folder> --output <new folder>``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from oddsmith.llm.queries import JOBS
from oddsmith.session import build_session, single_machine_settings


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one corpus job and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="oddsmith.llm", description=main.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--input",
            required=True,
            metavar="FOLDER",
            help="folder of the corpus tables",
        )
        subparser.add_argument(
            "--output",
            required=True,
            metavar="FOLDER",
            help="new folder for the result",
        )
        subparser.add_argument(
            "--cores", type=int, metavar="N", help="run on this machine, with N cores"
        )
    options = parser.parse_args(arguments)
    settings = single_machine_settings(options.cores) if options.cores else {}
    spark = build_session(f"oddsmith {options.job.__name__}", settings)
    options.job(spark, options.input).write.parquet(options.output)


if __name__ == "__main__":
    main()
