"""Purge and trim jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from coldshelf.files import Folder, literal_glob
from coldshelf.operators import chains
from coldshelf.operators.compare import DIFFERS, MISSING, VERDICT
from coldshelf.operators.selection import with_child_counts
from coldshelf.operators.unions import union_labelled
from coldshelf.plans import purge, retention, split
from coldshelf.plans.publication import publish_tables
from coldshelf.queries import shop
from coldshelf.queries.shop import CUTOFF, ITEMS, LOGS, ORDERS, POLICIES, Workspace
from coldshelf.sources.base import Database

# Self-referencing foreign key to the order being exchanged or renewed.
PARENT_ORDER_COLUMN = "parent_order_id"


def _get_remaining_rows(database: Database) -> DataFrame:
    tables = database.read_all(shop.TRANSACTIONAL)
    return shop.count_copies(
        union_labelled(
            {name: tables[name].select("id", "created_at") for name in tables}
        )
    )


def purge_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete rows before the cutoff from the live database and return the remaining rows.

    Use for data that is archived or no longer needed. Child rows are deleted before their orders, so
    an interrupted purge leaves no orphans and is safe to rerun.
    """
    workspace = Workspace(spark, data_dir, shop.TRANSACTIONAL)
    purge.purge_before(workspace.live, POLICIES, CUTOFF)
    return _get_remaining_rows(workspace.live)


def publish_plain_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge the live database, publish all its tables as plain Parquet, and summarize the published data.

    A purge never modifies files in place, so consumers that read by path only see it after publishing.
    """
    workspace = Workspace(spark, data_dir, shop.ALL_TABLES)
    purge.purge_before(workspace.live, POLICIES, CUTOFF)

    def summarize_table(table_dir: Folder) -> DataFrame:
        df = spark.read.parquet(literal_glob(table_dir.uri))
        numeric_id = col("id") if ("id", "bigint") in df.dtypes else lit(None)
        return df.agg(
            lit(",".join(df.columns)).alias("column_names"),
            count("*").alias("row_count"),
            F.sum(numeric_id.cast("decimal(38,0)")).alias("id_sum"),
            F.min("created_at").alias("oldest"),
            F.max("created_at").alias("newest"),
        )

    table_dirs = publish_tables(workspace.live, workspace.folder / "published")
    return union_labelled(
        workspace.live.for_tables(
            lambda name: summarize_table(table_dirs[name]), table_dirs
        )
    )


def trim_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete rows after the cutoff from the archive and return the remaining rows.

    This complements the purge by removing from the archive the rows that the live database retains.
    """
    workspace = Workspace(spark, data_dir, archive=shop.FULL_ARCHIVE_TABLE_NAMES)
    purge.trim_after(workspace.archive, POLICIES, CUTOFF)
    return _get_remaining_rows(workspace.archive)


def split_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the live database at the cutoff and report row counts per table.

    Initializes the archive as a clone, then purges the original and trims the clone. `both_rows`
    counts the rows that match neither delete predicate.
    """
    workspace = Workspace(spark, data_dir, shop.ALL_TABLES)
    return split.split_database(workspace.live, workspace.archive, POLICIES, CUTOFF)


def verified_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge orders before the cutoff only if they and all their items have identical archived copies.

    Prevents data loss when earlier archive runs may be unreliable. Returns one row per candidate
    order, with an `outcome` stating that it was purged or why it was retained.
    """
    workspace = Workspace(spark, data_dir, [ORDERS, ITEMS], shop.ARCHIVE_TABLE_NAMES)
    verification_df = retention.purge_verified(
        workspace.live, workspace.archive, workspace.policies, ORDERS, CUTOFF
    )
    outcome = (
        when(col(VERDICT) == MISSING, "order_missing")
        .when(col(VERDICT) == DIFFERS, "order_differs")
        .when(col("verified"), "purged")
        .otherwise("items_unverified")
    )
    return verification_df.select(
        "id", "child_rows", "unverified_children", outcome
    ).toDF("id", "item_rows", "unverified_items", "outcome")


def purge_by_shop_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge each shop using its own retention period, falling back to the default cutoff.

    Supports shops with custom retention agreements. Reports deleted and retained row counts per
    table and shop.
    """
    workspace = Workspace(spark, data_dir, POLICIES.with_tenants())
    cutoffs = retention.get_tenant_cutoffs(
        workspace.given.read(shop.SHOPS), "id", "retention_days", shop.NOW
    )
    report = retention.purge_by_tenant(
        workspace.live, workspace.policies, cutoffs, CUTOFF
    )
    return report.withColumnRenamed("tenant", "shop_id")


def cascade_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge orders before the cutoff, their descendant orders, and the child rows of both.

    No exchange or renewal is left referencing a deleted order, but newer orders may be deleted as
    a result. Returns each deleted order with the root order that triggered its deletion.
    """
    workspace = Workspace(spark, data_dir, shop.ORDER_FAMILY)
    count_columns = {"item_rows": ITEMS, "log_rows": LOGS}
    return retention.purge_with_descendants(
        workspace.live,
        workspace.policies,
        ORDERS,
        PARENT_ORDER_COLUMN,
        CUTOFF,
        count_columns,
    )


def purge_whole_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge orders only if their entire chain of exchanges and renewals predates the cutoff.

    Preserves referential integrity conservatively: a chain with any recent order is retained in full.
    Returns each order before the cutoff with its chain and whether it was `purged`.
    """
    workspace = Workspace(spark, data_dir, [ORDERS, ITEMS])
    report = retention.purge_old_chains(
        workspace.live,
        workspace.policies,
        ORDERS,
        PARENT_ORDER_COLUMN,
        CUTOFF,
        {"deleted_items": ITEMS},
    )
    return report.withColumnRenamed("chain_rows", "chain_orders")


def slice_reference_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders in the archive window and all their ancestors (the transitive closure).

    Shows which additional orders must be copied so that no archived exchange or renewal references a
    missing order. `hops` is the number of parent links from the nearest order in the window.
    """
    tables = shop.read_tables(spark, data_dir, [ORDERS, ITEMS])
    orders = retention.build_chain_input(
        tables[ORDERS], POLICIES[ORDERS], PARENT_ORDER_COLUMN, shop.WINDOW
    )
    return with_child_counts(
        chains.find_ancestors(orders), tables, POLICIES, {"item_rows": ITEMS}
    )
