"""Command-line interface: `python -m coldshelf <command> ...`.

A database is specified as a directory of Parquet tables or a JDBC URL. Passwords are read from
files to keep them out of process lists, shell history and logs.

Exit codes: 0 on success; 1 if the job failed or is incomplete, or an audit reported findings;
2 if the job is invalid.
"""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from coldshelf.cli import archiving, reports, retention, schedules, storage
from coldshelf.cli.context import FAILURE, SUCCESS, UNUSABLE, Context
from coldshelf.errors import ColdshelfError, InvalidJob
from coldshelf.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        "coldshelf", description="Archive and purge relational data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for module in (archiving, retention, reports, schedules, storage):
        for command in module.COMMANDS:
            command.add_to(subparsers)
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("coldshelf").setLevel(logging.INFO)
    try:
        spark = SparkSession.getActiveSession() or build_session()
        return options.run(Context(spark, options)) or SUCCESS
    except (ColdshelfError, AnalysisException) as error:
        print(f"coldshelf: {error}", file=sys.stderr)
        return UNUSABLE if isinstance(error, InvalidJob) else FAILURE
