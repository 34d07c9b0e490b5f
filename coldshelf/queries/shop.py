"""Tables, policies, default time windows and working copies for the shop database."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from coldshelf.plans.archive import ArchiveJob, Archiver
from coldshelf.plans.ledger import Ledger, RunLog
from coldshelf.policy import Policies
from coldshelf.scope import Scope
from coldshelf.scratch import scratch_folder
from coldshelf.session import run_concurrently
from coldshelf.sources.parquet import ParquetDatabase

POLICIES = Policies.preset("shop")

ORDERS = "shop_orders"
ITEMS = "order_items"
LOGS = "order_logs"
CALLS, ACTIVITY = "call_histories", "activity_log"
SHOPS, SHOP_USERS = "shops", "shop_user"

ALL_TABLES = tuple(POLICIES)
TRANSACTIONAL = tuple(POLICIES.transactional())
ORDER_FAMILY = tuple(POLICIES.family(ORDERS))

# Maps each table archived by earlier runs to the name of its archived copy in the input data.
ARCHIVE_TABLE_NAMES = {ORDERS: "archive_orders", ITEMS: "archive_order_items"}

# The same mapping for an archive that also holds full copies of the other transactional tables.
FULL_ARCHIVE_TABLE_NAMES = {
    name: ARCHIVE_TABLE_NAMES.get(name, name) for name in TRANSACTIONAL
}

# Retention cutoff, archive window and shop filter used by the standard jobs.
CUTOFF = datetime(2025, 7, 1)
WINDOW_END = datetime(2026, 7, 1)
LISTED_SHOPS = (2444, 2023, 1789)

WINDOW = Scope.between(CUTOFF, WINDOW_END)
LISTED_WINDOW = Scope.between(CUTOFF, WINDOW_END, LISTED_SHOPS)
OLD = Scope.before(CUTOFF)
NEW = Scope.after(CUTOFF)

# Snapshot timestamp of the input tables.
NOW = datetime(2026, 10, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return ParquetDatabase(spark, data_dir).read(name)


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str] | Mapping[str, str]
) -> dict[str, DataFrame]:
    """Read the named tables. Pass a `{result name: source table name}` mapping to alias them."""
    source_names = (
        names if isinstance(names, Mapping) else {name: name for name in names}
    )
    tables = ParquetDatabase(spark, data_dir).read_all(source_names.values())
    return {name: tables[source] for name, source in source_names.items()}


def read_live_and_archive(
    spark: SparkSession, data_dir: str, names: Iterable[str] = ARCHIVE_TABLE_NAMES
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Read the named live tables and their archived copies, where they exist."""
    archive_names = {
        name: ARCHIVE_TABLE_NAMES[name] for name in names if name in ARCHIVE_TABLE_NAMES
    }
    tables = read_tables(spark, data_dir, [*names, *archive_names.values()])
    live = {name: tables[name] for name in names}
    return live, {
        name: tables[archive_name] for name, archive_name in archive_names.items()
    }


class Workspace:
    """Working copies of a live database and an archive, in a scratch directory.

    The copies are shallow clones that reference the input files, so creating them copies no data.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        live: Iterable[str] = (),
        archive: Mapping[str, str] | None = None,
        policies: Policies | None = None,
    ):
        self.spark = spark
        self.given = ParquetDatabase(spark, data_dir)
        self.folder = scratch_folder(spark)
        self.policies = POLICIES.only(live) if policies is None else policies
        tables_by_db = {"live": live, "archive": archive or {}}
        self.live, self.archive = run_concurrently(
            spark, lambda name: self.database(name, tables_by_db[name]), tables_by_db
        ).values()
        self.ledger = Ledger(spark, self.folder / "ledger")
        self.archiver = Archiver(self.live, self.archive, self.policies, self.ledger)

    def database(
        self, name: str, tables: Iterable[str] | Mapping[str, str] = ()
    ) -> ParquetDatabase:
        """Create a database in the workspace, initialized with working copies of the specified input tables."""
        database = ParquetDatabase(self.spark, self.folder / name)
        database.share(self.given, tables)
        return database

    def run(
        self, scope: Scope, tables: Iterable[str] = (), move: bool = False
    ) -> RunLog:
        return self.archiver.run(ArchiveJob("standard", scope, tuple(tables), move))


def count_copies(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in `copies`."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))
