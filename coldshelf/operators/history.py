"""Derive current reports, outcomes, remaining work and throughput from the run progress log.

The log has one row per write, with `id` (its order within a run), `scheduler_id`, `table_name`,
`status`, three counts, `error_msg` and `written_at`. A null count or message leaves the previous
value unchanged. Rows may arrive out of order and may include exact duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    map_values,
    max_by,
    min_by,
    posexplode,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from coldshelf.functions.rows import is_true, is_set, zero_if_null
from coldshelf.functions.times import seconds_between
from coldshelf.operators.joins import matching
from coldshelf.operators.running import running
from coldshelf.operators.unions import union_all
from coldshelf.status import FAILURE_STATUSES, RUNNING, Outcome, Status

RUN_TABLE_KEY = ("scheduler_id", "table_name")
COUNT_COLUMNS = ("target_total_rows", "converted_rows", "dest_total_rows")


def _has_status(status: Status) -> Column:
    return col("status") == status


def _last_since_restart(column: str) -> Column:
    """Aggregate to the column's last non-null value, or null if a later `active` write reset it."""
    non_null_write_id = when(col(column).isNotNull(), col("id"))
    last_restart_id = F.max(when(_has_status(Status.ACTIVE), col("id")))
    return when(
        ~is_true(F.max(non_null_write_id) < last_restart_id),
        max_by(column, non_null_write_id),
    )


def _with_running_max(writes: DataFrame, output_col: str, value: Column) -> DataFrame:
    """Add the running maximum of `value` within each run and table."""
    # Break ties by source partition id so a heavily duplicated write can be split across partitions.
    tagged = writes.withColumn("_origin", spark_partition_id())
    return running(
        tagged, ["id", "_origin"], RUN_TABLE_KEY, maxima={output_col: value}
    ).drop("_origin")


def current_report(writes: DataFrame) -> DataFrame:
    """Return the state of each run and table after applying all its writes in order.

    A count mismatch that follows a failed write is a side effect of the failure and is ignored. Only
    this rule depends on adjacent writes, so only tables with a mismatch are sorted.
    """
    is_mismatch = _has_status(Status.COUNTS_DISAGREE)
    mismatches = writes.filter(is_mismatch)
    other_writes = writes.filter(~is_mismatch)
    affected_keys = mismatches.select(*RUN_TABLE_KEY).distinct()
    related_writes = matching(
        other_writes.select(*RUN_TABLE_KEY, "id", "status"), affected_keys
    )
    other_status = when(~is_mismatch, struct("id", "status"))
    ordered = _with_running_max(
        union_all([mismatches, related_writes]), "last_other", other_status
    )
    true_mismatches = ordered.filter(
        is_mismatch & ~is_true(col("last_other.status") == Status.WRITE_FAILED)
    )
    return (
        other_writes.unionByName(true_mismatches.drop("last_other"))
        .groupBy(*RUN_TABLE_KEY)
        .agg(
            *(
                zero_if_null(_last_since_restart(name)).alias(name)
                for name in COUNT_COLUMNS
            ),
            max_by("status", "id").alias("status"),
            _last_since_restart("error_msg").alias("error_msg"),
            max_by("written_at", "id").alias("updated_at"),
        )
    )


def _last_statuses(writes: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Return a map of table name to latest status per run `id`, for the `tables` the run wrote to."""
    return (
        writes.filter(col("table_name").isin(*tables))
        .groupBy(*RUN_TABLE_KEY)
        .agg(max_by("status", "id").alias("status"))
        .groupBy(col("scheduler_id").alias("id"))
        .agg(
            map_from_entries(collect_list(struct("table_name", "status"))).alias(
                "statuses"
            )
        )
    )


def run_outcomes(
    schedules: DataFrame, writes: DataFrame, tables: Sequence[str]
) -> DataFrame:
    """Return each schedule's actual `outcome`; `falsely_closed` flags those wrongly marked completed."""

    def count_tables_with_status(*statuses: Status) -> Column:
        matched = F.filter(
            map_values("statuses"), lambda status: status.isin(*statuses)
        )
        return zero_if_null(array_size(matched)).cast("long")

    completed_count = count_tables_with_status(Status.COMPLETED)
    failed_count = count_tables_with_status(*FAILURE_STATUSES)
    outcome = (
        when(col("statuses").isNull(), Outcome.NOT_STARTED)
        .when(failed_count > 0, Outcome.FAILED)
        .when(completed_count == len(tables), Outcome.COMPLETED)
        .otherwise(Outcome.UNFINISHED)
    )
    is_closed = is_true(_has_status(Status.COMPLETED)) & ~is_set("test_connection")
    return schedules.join(_last_statuses(writes, tables), "id", "left").select(
        col("id").alias("scheduler_id"),
        completed_count.alias("completed_tables"),
        failed_count.alias("failed_tables"),
        outcome.alias("outcome"),
        (is_closed & (outcome != Outcome.COMPLETED)).alias("falsely_closed"),
    )


def remaining_steps(
    schedules: DataFrame, writes: DataFrame, tables: Sequence[str], parent_table: str
) -> DataFrame:
    """List each running schedule's unfinished `tables` in order, then the final delete for a move."""

    def build_step(table_name: str, phase: str, last_status: Column) -> Column:
        return struct(
            lit(table_name).alias("table_name"),
            lit(phase).alias("phase"),
            last_status.alias("last_status"),
        )

    pending = lit(Status.PENDING)
    steps = [
        build_step(name, "transfer", coalesce(col("statuses")[name], pending))
        for name in tables
    ]
    steps.append(
        build_step(parent_table, "delete", when(is_set("delete_source_rows"), pending))
    )
    unfinished = F.filter(
        array(*steps), lambda step: step["last_status"] != Status.COMPLETED
    )
    return (
        schedules.filter(col("status") == RUNNING)
        .join(_last_statuses(writes, tables), "id", "left")
        .select("id", posexplode(unfinished))
        .selectExpr("id AS scheduler_id", "pos + 1 AS step_no", "col.*")
    )


def attempts(writes: DataFrame) -> DataFrame:
    """Return one row per attempt: an `active` write and all later writes before the next `active`.

    Columns: `scheduler_id`, `table_name`, `start_id`, `outcome`, `last_status`, the first write's
    `target_total_rows`, the maximum `converted_rows`, the first and last writes' timestamps as
    `started_at` and `ended_at`, and the `seconds` between the earliest and latest timestamps.
    """
    columns = (
        *RUN_TABLE_KEY,
        "id",
        "status",
        "target_total_rows",
        "converted_rows",
        "written_at",
    )
    start_id = when(_has_status(Status.ACTIVE), col("id"))
    sessionized = _with_running_max(writes.select(*columns), "start_id", start_id)
    last_status = max_by("status", "id")
    has_failure = bool_or(_has_status(Status.WRITE_FAILED))
    return (
        sessionized.filter("start_id IS NOT NULL")
        .groupBy(*RUN_TABLE_KEY, "start_id")
        .agg(
            when(has_failure, Status.WRITE_FAILED)
            .otherwise(last_status)
            .alias("outcome"),
            last_status.alias("last_status"),
            min_by("target_total_rows", "id").alias("target_total_rows"),
            zero_if_null(F.max("converted_rows")).alias("converted_rows"),
            min_by("written_at", "id").alias("started_at"),
            max_by("written_at", "id").alias("ended_at"),
            zero_if_null(
                seconds_between(F.min("written_at"), F.max("written_at"))
            ).alias("seconds"),
        )
    )


def throughput(writes: DataFrame) -> DataFrame:
    """Return `attempts`, total rows and seconds, and `rows_per_second` per table and outcome."""
    return (
        attempts(writes)
        .groupBy("table_name", "outcome")
        .agg(
            count("*").alias("attempts"),
            F.sum("converted_rows").alias("converted_rows"),
            F.sum("seconds").cast("double").alias("seconds"),
        )
        .withColumn("rows_per_second", try_divide("converted_rows", "seconds"))
    )
