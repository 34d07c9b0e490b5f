"""Tables that are kept current from a stream: a retention census, run progress and stalls.

No result depends on the order of arrival. Rows are aggregated before the shuffle, so no month, run or
repeated write can overload a task. Ledger writes are counted as bits in words of ids (see
`coldshelf.functions.bits`), so a repeat, or a batch that is delivered again, sets the same bits again.
These words lie in a table and not in the stream's state, which would grow for ever, and a batch reads
only those of its own runs.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    floor,
    lag,
    struct,
    try_divide,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from coldshelf.functions.bits import bitmap_bit_mask, bitmap_word_base
from coldshelf.functions.rows import is_true, zero_if_null, total
from coldshelf.functions.times import month_start, seconds_between, tick
from coldshelf.operators.history import RUN_TABLE_KEY
from coldshelf.operators.unions import union_all, union_labelled
from coldshelf.operators.upserts import Key
from coldshelf.policy import Policies
from coldshelf.scope import Bound, Scope
from coldshelf.sources.parquet import ParquetDatabase
from coldshelf.sources.staging import stage_in_scratch
from coldshelf.status import FAILURE_STATUSES, Status
from coldshelf.streaming.feed import for_each_batch, compact_periodically

CENSUS_VIEW = "retention_census"
PROGRESS_VIEW = "run_progress"
SESSIONS_VIEW = "run_stretches"


def retention_census(
    streams: Mapping[str, DataFrame],
    policies: Policies,
    cutoff: Bound,
    views: ParquetDatabase,
    progress: str | os.PathLike,
) -> DataStreamWriter:
    """Keep the rows of each dated table and month in `views`, with what a purge or trim would take."""
    time = col("time")
    times = {
        name: stream.select(
            col(policies[name].time).cast("timestamp_ntz").alias("time")
        )
        for name, stream in streams.items()
    }
    census = (
        union_labelled(times)
        .groupBy("table_name", month_start(time).alias("month_start"))
        .agg(
            count("*").alias("row_count"),
            count_if(Scope.before(cutoff).covers(time)).alias("purge_rows"),
            count_if(Scope.after(cutoff).covers(time)).alias("trim_rows"),
            F.max(time).alias("newest"),
        )
    )

    def apply(whole_census: DataFrame, batch_id: int) -> None:
        views.table(CENSUS_VIEW).overwrite(whole_census)

    return for_each_batch(census, progress, apply, "complete")


def run_progress(
    writes: DataFrame, views: ParquetDatabase, progress: str | os.PathLike
) -> DataStreamWriter:
    """Keep the current attempt of each run and table in `views`, from a stream of ledger writes."""
    starts = col("status") == Status.ACTIVE
    counts = ("target_total_rows", "converted_rows")
    facts = {
        "starts": (when(starts, bitmap_bit_mask("id")), bit_or),
        "start_id": (when(starts, col("id")), F.max),
        **{
            name: (when(col(name).isNotNull(), struct("id", name)), F.max)
            for name in ("status", *counts)
        },
    }

    def since_restart(name: str) -> Column:
        was_reset = is_true(F.max(name).id < F.max("start_id"))
        return zero_if_null(when(~was_reset, F.max(name)[name])).alias(name)

    def fold(words: DataFrame) -> DataFrame:
        current = words.groupBy(*RUN_TABLE_KEY).agg(
            total(bit_count("starts")).alias("attempts"),
            F.max("status").status.alias("last_status"),
            *map(since_restart, counts),
        )
        return current.withColumn(
            "done_share", try_divide("converted_rows", "target_total_rows")
        )

    apply = _make_view_updater(
        views,
        PROGRESS_VIEW,
        RUN_TABLE_KEY,
        {"word": bitmap_word_base("id")},
        facts,
        fold,
    )
    return for_each_batch(writes, progress, apply)


def run_stretches(
    writes: DataFrame,
    silence: timedelta,
    views: ParquetDatabase,
    progress: str | os.PathLike,
) -> DataStreamWriter:
    """Keep in `views` the stretches into which silences longer than `silence` split each run.

    Session windows could not do this without dropping late writes or emitting every session in
    every batch. Instead, writes are counted per time slot as long as the silence, so that no slot
    spans two stretches, and neighbouring slots are then merged.
    """
    seconds = int(silence.total_seconds())
    part = {
        "slot": floor(tick(col("written_at")) / (2 * seconds)),
        "word": bitmap_word_base("id"),
    }
    facts = {
        "first_write": (col("written_at"), F.min),
        "last_write": (col("written_at"), F.max),
        "writes": (bitmap_bit_mask("id"), bit_or),
        "error_writes": (
            when(col("status").isin(*FAILURE_STATUSES), bitmap_bit_mask("id")),
            bit_or,
        ),
    }

    def fold(words: DataFrame) -> DataFrame:
        counted = words.withColumns(
            {name: bit_count(name) for name in ("writes", "error_writes")}
        )
        return _merge_slots_into_sessions(counted, seconds)

    apply = _make_view_updater(
        views, SESSIONS_VIEW, ["scheduler_id"], part, facts, fold
    )
    return for_each_batch(writes.filter("written_at IS NOT NULL"), progress, apply)


def _make_view_updater(
    views: ParquetDatabase,
    name: str,
    group: Key,
    part: Mapping[str, Column],
    facts: Mapping[str, tuple[Column, Callable[[str], Column]]],
    fold: Callable[[DataFrame], DataFrame],
) -> Callable[[DataFrame, int], None]:
    """Merges a batch into the stored parts of its groups, and folds just those groups into a view.

    Args:
        facts: Each one's value for a row, and an aggregate to which repeated values make no difference.
    """

    def merged(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*group, *part).agg(
            *(merge(fact).alias(fact) for fact, (_, merge) in facts.items())
        )

    def apply(batch: DataFrame, batch_id: int) -> None:
        values = {**part, **{fact: value for fact, (value, _) in facts.items()}}
        new = stage_in_scratch(merged(batch.withColumns(values)), group)
        parts = views.table(f"{name}_parts")
        view = views.table(name)
        earlier = [new.distinct_keys.matching(parts.rows)] if parts.files else []
        current = parts.replace_groups(merged(union_all([new.rows, *earlier])), group)
        view.replace_groups(fold(current.rows), group)
        for table in (parts, view):
            compact_periodically(table, group, batch_id)

    return apply


def _merge_slots_into_sessions(words: DataFrame, silence_seconds: int) -> DataFrame:
    """The window is bounded by how long a run lasts, not by how much it writes."""
    merged = (
        F.min("first_write").alias("first_write"),
        F.max("last_write").alias("last_write"),
        total("writes").alias("writes"),
        total("error_writes").alias("error_writes"),
    )
    in_order = Window.partitionBy("scheduler_id").orderBy("slot")
    quiet_for = seconds_between(lag("last_write").over(in_order), col("first_write"))
    return (
        words.groupBy("scheduler_id", "slot")
        .agg(*merged)
        .withColumn("resumes", is_true(quiet_for > silence_seconds).cast("int"))
        .withColumn("stretch", F.sum("resumes").over(in_order))
        .groupBy("scheduler_id", "stretch")
        .agg(*merged)
        .drop("stretch")
    )
