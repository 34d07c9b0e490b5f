"""Estimates, sketches and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from coldshelf.functions.times import month_start
from coldshelf.operators import estimates
from coldshelf.operators.durations import DurationModel, get_transfer_durations
from coldshelf.operators.joins import find_heavy_hitters
from coldshelf.operators.key_summary import KeyBloomFilter
from coldshelf.operators.selection import select_slice
from coldshelf.operators.unions import union_labelled
from coldshelf.plans.control import PROGRESS_LOG, SCHEDULES
from coldshelf.queries import shop
from coldshelf.queries.shop import CALLS, ITEMS, LOGS, ORDERS, POLICIES, TRANSACTIONAL
from coldshelf.scratch import materialize, scratch_folder, store

SAMPLE_FRACTION = 0.1

# Midway between the heavy-hitter threshold (1%) and the light-key threshold (0.5%), so the sketch's
# small error causes neither false negatives nor false positives.
MIN_REPORTED_FRACTION = 0.0075


def preview_purge_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many rows a purge would delete from each table, using a 10% sample.

    Gives a quick estimate of the purge size, since only the sampled child rows are joined to their
    orders.
    """
    tables = shop.read_tables(spark, data_dir, TRANSACTIONAL)
    return estimates.sampled_preview(tables, POLICIES, shop.OLD, SAMPLE_FRACTION)


def approx_cutoff_for_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cutoffs that would purge 10%, 20%, ..., 90% of the live database's rows.

    Maps a target, such as freeing a third of the database, to a date without sorting any table.
    """
    tables = shop.read_tables(spark, data_dir, TRANSACTIONAL)
    return estimates.estimate_percentile_cutoffs(tables, POLICIES, range(10, 100, 10))


def approx_distinct_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and customers by store and month, with totals, from saved sketches.

    Distinct counts are not additive, since an order can be both live and archived. Sketches are
    mergeable, so totals can be computed without rescanning the rows.
    """
    month = regexp_replace(month_start("created_at").cast("string"), "-01$", "").alias(
        "period"
    )
    distinct_columns = {"approx_orders": "id", "approx_customers": "customer_id"}
    sources = zip(
        ("live", "archive"), shop.read_live_and_archive(spark, data_dir, [ORDERS])
    )
    sketches = {
        scope: estimates.build_distinct_sketches(
            tables[ORDERS].dropna(subset="created_at"), month, distinct_columns
        )
        for scope, tables in sources
    }
    sketches_df = store(
        union_labelled(sketches, "scope"), scratch_folder(spark) / "sketches"
    )
    return estimates.estimate_distinct_cube(
        sketches_df, {"scope": "combined", "period": "all"}, list(distinct_columns)
    )


def approx_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unarchived items of orders before the cutoff, using a saved Bloom filter of archived ids.

    Suits a remote archive, which needs to send less than two bytes per id. Every returned item is
    definitely missing, but Bloom filter false positives hide a few missing items per thousand.
    """
    tables = shop.read_tables(
        spark, data_dir, [ORDERS, ITEMS, shop.ARCHIVE_TABLE_NAMES[ITEMS]]
    )
    filter_path = scratch_folder(spark) / "archived_ids"
    KeyBloomFilter.of(
        tables[shop.ARCHIVE_TABLE_NAMES[ITEMS]], POLICIES[ITEMS].key
    ).save(filter_path)
    candidates_df = select_slice(tables, POLICIES, ITEMS, shop.OLD).select(
        "id", "order_id"
    )
    return KeyBloomFilter.load(spark, filter_path).missing(candidates_df)


def heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order and shop ids that account for about 1% or more of a table and would skew a run.

    Uses a fixed-size sketch, so per-key row counts are approximate and no shuffle is needed.
    """
    key_columns = {
        ITEMS: "order_id",
        LOGS: "order_id",
        ORDERS: "shop_id",
        CALLS: "shop_id",
    }
    tables = shop.read_tables(spark, data_dir, list(key_columns))
    return union_labelled(
        {
            name: find_heavy_hitters(tables[name], column, MIN_REPORTED_FRACTION)
            for name, column in key_columns.items()
        }
    )


def transfer_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on transfer attempts before the cutoff and predict the duration of later attempts.

    Useful for fitting runs into a maintenance window. Each prediction is returned with the actual
    duration, which is held out from training.
    """
    tables = shop.read_tables(spark, data_dir, [PROGRESS_LOG, SCHEDULES])
    transfers_df = materialize(
        get_transfer_durations(tables[PROGRESS_LOG], tables[SCHEDULES])
    )
    is_before_cutoff = shop.OLD.covers(col("started_at"))
    model_path = scratch_folder(spark)
    model = DurationModel.fit(
        transfers_df.filter(is_before_cutoff), POLICIES.requested(shop.ALL_TABLES)
    )
    model.save(spark, model_path)
    predicted_seconds = (
        DurationModel.load(spark, model_path).seconds().alias("predicted_seconds")
    )
    return transfers_df.filter(~is_before_cutoff).select(
        "start_id", "table_name", "actual_seconds", predicted_seconds
    )
