"""Validate the schedules table and compare its windows with the live data.

Each schedule defines one run: `start_date` and `end_date` are its window as strings, `start_time` is
when it is due, `delete_source_rows` makes it a move, and `test_connection` a connection test only.
This module never reads the credential columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from coldshelf.functions.rows import is_true, is_set, zero_if_null
from coldshelf.functions.times import try_parse_bound, timestamp_ntz_literal, tick
from coldshelf.operators import intervals
from coldshelf.operators.running import running
from coldshelf.operators.selection import (
    ROW_COUNT,
    Tables,
    weighted_derived_columns,
    with_child_counts,
)
from coldshelf.operators.unions import union_all
from coldshelf.pace import DEFAULT_BATCH_SIZE
from coldshelf.policy import Policies, TablePolicy
from coldshelf.scope import Bound, parse_bound
from coldshelf.status import Status


def parse_job_specs(schedules: DataFrame) -> DataFrame:
    """Parse each schedule's bounds, fill in defaults, and add the validation result as `verdict`."""
    start = col("window_start")
    end = col("window_end")
    validation_result = (
        when(start.isNull(), "bad_start")
        .when(end.isNull(), "bad_end")
        .when(start > end, "backwards")
        .when(col("batch_size") < 1, "bad_batch_size")
        .when(col("is_test"), "test_only")
        .otherwise("ok")
    )
    return schedules.select(
        col("id").alias("scheduler_id"),
        try_parse_bound(col("start_date").cast("string")).alias("window_start"),
        try_parse_bound(col("end_date").cast("string")).alias("window_end"),
        coalesce("batch_size", lit(DEFAULT_BATCH_SIZE)).alias("batch_size"),
        zero_if_null("sleep_time").alias("sleep_time"),
        is_set("delete_source_rows").alias("is_move"),
        is_set("test_connection").alias("is_test"),
        is_true(col("status") == Status.COMPLETED).alias("is_completed"),
        col("start_time").try_cast("timestamp_ntz").alias("start_time"),
        "process_id",
    ).withColumn("verdict", validation_result)


def get_transfer_specs(schedules: DataFrame) -> DataFrame:
    """Return the specs of schedules that transfer rows, with their window bounds as ticks `lo` and `hi`."""
    transfers_df = (
        parse_job_specs(schedules)
        .filter("NOT is_test")
        .dropna(subset=["window_start", "window_end"])
    )
    return transfers_df.withColumns(
        {"lo": tick(col("window_start")), "hi": tick(col("window_end"))}
    )


def is_due(now: Bound) -> Column:
    """Return a predicate for specs that are not completed and are scheduled at or before `now`."""
    return ~col("is_completed") & (
        col("start_time") <= timestamp_ntz_literal(parse_bound(now))
    )


def get_due_transfers(schedules: DataFrame, now: Bound) -> DataFrame:
    """Return the transfers that are due, with a `turn` column that defines their execution order."""
    due_df = get_transfer_specs(schedules).filter(is_due(now))
    return due_df.withColumn("turn", struct("start_time", "scheduler_id"))


def count_backlog(
    schedules: DataFrame, tables: Tables, policies: Policies
) -> DataFrame:
    """Count the current `target_total_rows` for each unfinished schedule and transactional table."""
    table_names = policies.transactional()

    def get_weighted_ticks(table_name: str) -> DataFrame:
        counts_df = weighted_derived_columns(
            tables, policies, table_name, lambda p: {"tick": tick(col(p.time))}
        )
        return counts_df.withColumnRenamed(ROW_COUNT, table_name)

    unfinished_df = get_transfer_specs(schedules).filter("NOT is_completed")
    points_df = union_all(map(get_weighted_ticks, table_names))
    totals_df = intervals.window_totals(
        unfinished_df, ["scheduler_id"], points_df, table_names
    )
    return totals_df.unpivot(
        "scheduler_id", table_names, "table_name", "target_total_rows"
    )


def _with_archived_flag(
    df: DataFrame, archive: DataFrame, policy: TablePolicy
) -> DataFrame:
    archived_keys_df = archive.select(*policy.key, lit(True).alias("archived"))
    return df.join(archived_keys_df, list(policy.key), "left").fillna(
        {"archived": False}
    )


def find_coverage_gaps(
    schedules: DataFrame, live: DataFrame, archive: DataFrame, policy: TablePolicy
) -> DataFrame:
    """Return the gaps between completed windows, with their `live_rows` and `unarchived_rows` counts."""
    completed_df = get_transfer_specs(schedules).filter("is_completed")
    gaps_df = intervals.find_window_gaps(
        completed_df, "window_start", "window_end"
    ).withColumns({"lo": tick(col("gap_start")) + 1, "hi": tick(col("gap_end")) - 1})
    points_df = _with_archived_flag(live, archive, policy).select(
        tick(col(policy.time)).alias("tick"),
        lit(1).alias("live_rows"),
        (~col("archived")).cast("int").alias("unarchived_rows"),
    )
    weight_columns = ["live_rows", "unarchived_rows"]
    return intervals.window_totals(
        gaps_df, ["gap_start", "gap_end"], points_df, weight_columns
    )


def changed_since_last_run(
    schedules: DataFrame,
    live: DataFrame,
    archive: DataFrame,
    policy: TablePolicy,
    changed_at: str,
) -> DataFrame:
    """Return live rows modified after the start of the latest completed run whose window covers them.

    Columns: the key, that run's `scheduler_id` and `run_started`, `changed_at`, and `archived`.
    """
    runs_df = get_transfer_specs(schedules).filter(
        "is_completed AND start_time IS NOT NULL"
    )
    latest_runs_df = intervals.split_into_segments(
        runs_df, struct("start_time", "scheduler_id"), F.max
    )
    points_df = live.select(
        *policy.key, changed_at, tick(col(policy.time)).alias("tick")
    )
    changed_df = (
        intervals.assign_segments(points_df.dropna(), policy.key, latest_runs_df)
        .select(
            *policy.key,
            "segment.winner.scheduler_id",
            col("segment.winner.start_time").alias("run_started"),
            changed_at,
        )
        .filter(col(changed_at) > col("run_started"))
    )
    return _with_archived_flag(changed_df, archive, policy)


def simulate_queue(queue: DataFrame, df: DataFrame, policy: TablePolicy) -> DataFrame:
    """Return the keys of the rows in a dated table that the queued runs would select.

    `tick` identifies the row's segment, whose rows are all covered by the same windows. `last_turn` is
    the `turn` of the first move among those windows, which deletes the row, or null if they only copy.
    """
    moves_first_rank = struct((~col("is_move")).alias("only_copies"), "turn")
    segments_df = intervals.split_into_segments(queue, moves_first_rank, F.min)
    points_df = df.select(*policy.key, tick(col(policy.time)).alias("tick"))
    top_run = col("segment.winner")
    return (
        intervals.assign_segments(points_df, policy.key, segments_df)
        .filter(top_run.isNotNull())
        .select(
            *policy.key,
            "segment.tick",
            when(~top_run["only_copies"], top_run["turn"]).alias("last_turn"),
        )
    )


def build_queue_report(
    queue: DataFrame,
    simulation: DataFrame,
    tables: Tables,
    policies: Policies,
    parent: str,
) -> DataFrame:
    """Report how many rows each queued run would select, given `simulate_queue` output for a dated table.

    Columns: `scheduler_id`, `run_no`, the selected row count of that table and of each child table
    (named after the table), and the `live_rows` left in the parent table after the run.
    """
    children = policies.children(parent)
    weight_columns = [parent, *children]
    child_counts_df = with_child_counts(
        simulation, tables, policies, {child: child for child in children}
    )
    segment_totals_df = (
        child_counts_df.withColumn(parent, lit(1))
        .groupBy("tick", "last_turn")
        .agg(*(F.sum(name).alias(name) for name in weight_columns))
    )
    run_key = ["start_time", "scheduler_id", "is_move"]
    run_totals_df = intervals.window_totals_at_turn(
        queue, run_key, segment_totals_df, weight_columns
    )
    running_sums = {"run_no": lit(1), "moved": when(col("is_move"), col(parent))}
    live_rows = (lit(tables[parent].count()) - col("moved")).alias("live_rows")
    cumulative_df = running(
        run_totals_df, ["start_time", "scheduler_id"], sums=running_sums
    )
    return cumulative_df.select("scheduler_id", "run_no", *weight_columns, live_rows)
