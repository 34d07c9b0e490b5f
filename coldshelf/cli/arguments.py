"""Helpers for declaring CLI commands and options, plus the options shared across commands."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from coldshelf.cli.context import Context
from coldshelf.pace import DEFAULT_BATCH_SIZE
from coldshelf.plans.batches import MAX_COMMITS
from coldshelf.sources.jdbc import TEXT_KEY_CHARS

Option = Callable[[ArgumentParser], object]
Action = Callable[[Context], int | None]

TIME_FORMAT = "YYYY-MM-DD [HH:MM:SS]"


@dataclass(frozen=True)
class Command:
    """A subcommand whose name and help text come from its handler, `run`, which may return an exit code."""

    run: Action
    options: Sequence[Option]

    def add_to(self, subparsers) -> None:
        name = self.run.__name__.replace("_", "-")
        help_text = inspect.getdoc(self.run)
        parser = subparsers.add_parser(
            name, help=help_text.splitlines()[0], description=help_text
        )
        parser.set_defaults(run=self.run, output=None, tables=(), tenants=())
        for add_option in self.options:
            add_option(parser)


def command(*options: Option) -> Callable[[Action], Command]:
    return lambda handler: Command(handler, options)


def option(*names: str, **kwargs) -> Option:
    return lambda parser: parser.add_argument(*names, **kwargs)


def required_option(name: str, help: str, **kwargs) -> Option:
    return option(name, required=True, help=help, **kwargs)


def flag_option(name: str, help: str) -> Option:
    return option(name, action="store_true", help=help)


def database_options(*roles: str, optional: Sequence[str] = ()) -> Option:
    """Declare one option per database role, plus the policy, throttling and JDBC options."""

    def add_options(parser: ArgumentParser) -> None:
        jdbc_group = parser.add_argument_group("JDBC")
        throttle_group = parser.add_argument_group("load limit")
        for role in (*roles, *optional):
            parser.add_argument(
                f"--{role}", required=role in roles, help="a folder or a JDBC URL"
            )
            jdbc_group.add_argument(f"--{role}-user", metavar="NAME")
            jdbc_group.add_argument(f"--{role}-password-file", metavar="FILE")
            jdbc_group.add_argument(f"--{role}-ca", metavar="CERTIFICATE")
        jdbc_group.add_argument(
            "--connections", type=int, default=8, help="the most to open per table"
        )
        jdbc_group.add_argument(
            "--text-key-chars", type=int, default=TEXT_KEY_CHARS, help="in a new table"
        )
        throttle_group.add_argument(
            "--batch-size",
            type=int,
            help=f"keys per commit; {DEFAULT_BATCH_SIZE} by default",
        )
        throttle_group.add_argument(
            "--pause", type=float, help="seconds between commits; none by default"
        )
        throttle_group.add_argument(
            "--max-commits", type=int, default=MAX_COMMITS, help="per Parquet table"
        )
        POLICIES_OPTION(parser)

    return add_options


POLICIES_OPTION = option(
    "--policies", default="shop", help="a TOML file or a preset's name"
)
SINGLE_DATABASE_OPTIONS = database_options("database")
LIVE_AND_ARCHIVE_OPTIONS = database_options("live", "archive")

DATE_RANGE_OPTIONS = (
    required_option("--start-date", f"{TIME_FORMAT}, included"),
    required_option("--end-date", f"{TIME_FORMAT}, included"),
)
TENANTS_OPTION = option(
    "--tenants", "--shop-ids", nargs="*", metavar="ID", help="all tenants by default"
)
TABLES_OPTION = option(
    "--tables", nargs="*", metavar="TABLE", help="all tables by default"
)
SCOPE_OPTIONS = (*DATE_RANGE_OPTIONS, TENANTS_OPTION, TABLES_OPTION)
CUTOFF = required_option("--cutoff", TIME_FORMAT)

DRY_RUN_OPTION = flag_option("--dry-run", "only count the selected rows")
OUTPUT_OPTION = option(
    "--output", metavar="FOLDER", help="a new folder for the whole result, as Parquet"
)
RESUME_OPTIONS = (
    option("--run-id", help="the run to resume; a new one by default"),
    option(
        "--ledger",
        metavar="FOLDER",
        help="where runs are recorded; <archive>/_ledger by default",
    ),
)
