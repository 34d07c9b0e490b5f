"""Basic queries that apply the individual steps of a job to the shop database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from coldshelf.operators import unions
from coldshelf.operators.joins import without
from coldshelf.operators.selection import select_slice, select_retained_rows
from coldshelf.operators.upserts import upsert
from coldshelf.queries import shop
from coldshelf.queries.shop import ACTIVITY, CALLS, ITEMS, LOGS, ORDERS, POLICIES
from coldshelf.scope import Scope


def _slice(spark: SparkSession, data_dir: str, name: str, scope: Scope) -> DataFrame:
    tables = shop.read_tables(spark, data_dir, POLICIES.lineage(name))
    return select_slice(tables, POLICIES, name, scope)


def _purged(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    tables = shop.read_tables(spark, data_dir, POLICIES.lineage(name))
    return select_retained_rows(tables, POLICIES, name, shop.OLD)


def _trimmed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    archive_names = {
        table: shop.ARCHIVE_TABLE_NAMES[table] for table in POLICIES.lineage(name)
    }
    return select_retained_rows(
        shop.read_tables(spark, data_dir, archive_names), POLICIES, name, shop.NEW
    )


def scan_full_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all role grants, since a full-table policy ignores the window and shop filters."""
    return _slice(spark, data_dir, shop.SHOP_USERS, shop.LISTED_WINDOW)


def scan_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column names and row count of each table read by a full-database job."""
    live = shop.Workspace(spark, data_dir, shop.ALL_TABLES).live
    tables = live.read_all(POLICIES.requested(live.table_names()))

    def summarize_table(df: DataFrame) -> DataFrame:
        column_names = lit(",".join(df.columns)).alias("column_names")
        return df.agg(column_names, count("*").alias("row_count"))

    return unions.union_labelled(
        {name: summarize_table(df) for name, df in tables.items()}
    )


def filter_time_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders created in the archive window, including both midnight boundaries."""
    return _slice(spark, data_dir, ORDERS, shop.WINDOW)


def filter_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calls for the listed shops, with no time filter."""
    return _slice(spark, data_dir, CALLS, Scope.of_tenants(shop.LISTED_SHOPS))


def filter_before_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity log rows created strictly before the cutoff."""
    return _slice(spark, data_dir, ACTIVITY, shop.OLD)


def filter_after_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity log rows created strictly after the cutoff."""
    return _slice(spark, data_dir, ACTIVITY, shop.NEW)


def select_by_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows selected by each table's policy for the window and the listed shops."""
    tables = shop.read_tables(spark, data_dir, POLICIES.requested(shop.ALL_TABLES))

    def select_rows(name: str) -> DataFrame:
        df = select_slice(tables, POLICIES, name, shop.LISTED_WINDOW)
        return df.select(*POLICIES[name].key, "created_at")

    return unions.union_labelled({name: select_rows(name) for name in tables})


def child_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items whose parent order was created in the window, ignoring item timestamps."""
    return _slice(spark, data_dir, ITEMS, shop.WINDOW)


def child_in_window_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log rows whose parent order was created in the window by a listed shop."""
    return _slice(spark, data_dir, LOGS, shop.LISTED_WINDOW)


def child_by_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items whose order is strictly `before` or `after` the cutoff, labelled by `side`."""
    tables = shop.read_tables(spark, data_dir, (ORDERS, ITEMS))
    scopes = {"before": shop.OLD, "after": shop.NEW}
    slices = {
        side: select_slice(tables, POLICIES, ITEMS, scope)
        for side, scope in scopes.items()
    }
    return unions.union_labelled(slices, "side")


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived orders after upserting the window's live orders by id."""
    live, archive = shop.read_live_and_archive(spark, data_dir, [ORDERS])
    incoming_df = select_slice(live, POLICIES, ORDERS, shop.WINDOW)
    return upsert(archive[ORDERS], incoming_df, POLICIES[ORDERS].key)


def project_moved_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the window's calls and return the written keys, which a move uses for its delete."""
    calls_df = _slice(spark, data_dir, CALLS, shop.WINDOW)
    key = POLICIES[CALLS].key
    archive_table = shop.Workspace(spark, data_dir).archive.table(CALLS)
    return archive_table.upsert(calls_df, key).stored.keys.rows


def delete_moved_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live calls that remain after deleting the keys written to the archive."""
    return without(
        shop.read_table(spark, data_dir, CALLS), project_moved_keys(spark, data_dir)
    )


def purge_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live orders retained by a purge at the cutoff, including those with null timestamps."""
    return _purged(spark, data_dir, ORDERS)


def purge_children_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live items retained by a purge at the cutoff, including orphans."""
    return _purged(spark, data_dir, ITEMS)


def trim_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived orders retained by a trim at the cutoff, including those with null timestamps."""
    return _trimmed(spark, data_dir, ORDERS)


def trim_children_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived items retained by a trim at the cutoff, including orphans."""
    return _trimmed(spark, data_dir, ITEMS)


def union_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the row count and time range of each transactional table, labelled by table name."""
    aggregations = (
        count("*").alias("row_count"),
        F.min("created_at").alias("oldest"),
        F.max("created_at").alias("newest"),
    )
    tables = shop.read_tables(spark, data_dir, shop.TRANSACTIONAL)
    return unions.union_labelled(
        {name: df.agg(*aggregations) for name, df in tables.items()}
    )
