"""Row counts and dry runs. These queries never modify a live table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from coldshelf.operators import census, id_ranges
from coldshelf.operators.selection import select_slice
from coldshelf.pace import DEFAULT_BATCH_SIZE
from coldshelf.queries import shop
from coldshelf.queries.shop import POLICIES, TRANSACTIONAL

PARALLEL_RANGES = 16


def census_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact row count of every live table, including the one excluded from archiving.

    Run before and after a job to reconcile row counts. Empty tables are reported with a count of 0.
    """
    return census.census(shop.read_tables(spark, data_dir, shop.ALL_TABLES))


def census_transactional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact row count of each table subject to retention."""
    return census.census(shop.read_tables(spark, data_dir, TRANSACTIONAL))


def preview_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a purge at the cutoff would delete from each live table (dry run).

    Child rows use their parent order's timestamp. Rows exactly at the cutoff, rows with a null
    timestamp and orphans would be retained.
    """
    tables = shop.read_tables(spark, data_dir, TRANSACTIONAL)
    return census.preview_delete(tables, POLICIES, shop.OLD)


def preview_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a trim at the cutoff would delete from each archive table (dry run).

    Child rows use the timestamp of their archived parent order, not the live one.
    """
    tables = shop.read_tables(spark, data_dir, shop.FULL_ARCHIVE_TABLE_NAMES)
    return census.preview_delete(tables, POLICIES, shop.NEW)


def count_target_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each table's rows selected for the window, for all shops and for the listed shops.

    Serves as the dry run of an archive job and includes each table's selection policy.
    """
    scopes = {"target_total_rows": shop.WINDOW, "target_shop_rows": shop.LISTED_WINDOW}
    tables = shop.read_tables(spark, data_dir, shop.ALL_TABLES)
    return census.preview_archive(tables, POLICIES, scopes)


def count_destination_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the window and return the total row counts of the archived orders and items."""
    workspace = shop.Workspace(
        spark, data_dir, list(shop.ARCHIVE_TABLE_NAMES), shop.ARCHIVE_TABLE_NAMES
    )
    return (
        workspace.run(shop.WINDOW)
        .require_completed()
        .report()
        .select("table_name", "dest_total_rows")
    )


def cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a purge and a trim at the start of each month from January 2024 to `shop.NOW`.

    Useful for choosing a cutoff. All candidates are evaluated in a single pass over each table.
    """
    months = (
        date(year, month, 1)
        for year in range(2024, shop.NOW.year + 1)
        for month in range(1, 13)
    )
    cutoffs = [month for month in months if month <= shop.NOW.date()]
    return census.sweep_cutoffs(
        shop.read_tables(spark, data_dir, TRANSACTIONAL), POLICIES, cutoffs
    )


def _select_window_ids(
    spark: SparkSession, data_dir: str, table_names: tuple[str, ...]
) -> dict[str, DataFrame]:
    tables = shop.read_tables(spark, data_dir, table_names)
    return {
        name: select_slice(tables, POLICIES, name, shop.WINDOW).select("id")
        for name in table_names
    }


def batch_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the commit batches for moving the window, with cumulative moved and deleted row counts.

    Shows in advance how many commits a throttled move needs, and maps its last processed id to its
    progress.
    """
    ids_by_table = _select_window_ids(spark, data_dir, (*TRANSACTIONAL, shop.SHOPS))
    moved_count = col("ids_so_far")
    return id_ranges.split_into_batches(ids_by_table, DEFAULT_BATCH_SIZE).select(
        "table_name",
        col("range_no").alias("batch_id"),
        "first_id",
        "last_id",
        col("id_count").alias("batch_rows"),
        moved_count.alias("moved"),
        when(col("table_name").isin(*TRANSACTIONAL), moved_count)
        .otherwise(0)
        .alias("deleted"),
        col("table_ids").alias("target"),
    )


def balanced_id_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each table's ids in the window into equal-count ranges, even when the ids are sparse.

    Equal-width ranges would cause skew, leaving some connections idle and overloading others.
    """
    ranges_df = id_ranges.split_into_balanced_ranges(
        _select_window_ids(spark, data_dir, TRANSACTIONAL), PARALLEL_RANGES
    )
    return ranges_df.select(
        "table_name", col("range_no").cast("int"), "first_id", "last_id", "id_count"
    )
