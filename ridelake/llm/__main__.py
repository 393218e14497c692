"""Run a corpus job on a data directory."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ridelake.llm import jobs
from ridelake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m ridelake.llm", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(
        jobs, lambda member: inspect.getmodule(member) is jobs
    ):
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("data_dir", help="the folder that holds <table>.parquet")
        subparser.add_argument(
            "--output",
            help="a new folder for the whole result; without it the first rows are shown",
        )
        subparser.set_defaults(job=job)

    options = parser.parse_args(argv)
    result = options.job(
        SparkSession.getActiveSession() or build_session(options.master),
        options.data_dir,
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
