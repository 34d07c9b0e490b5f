"""Interval operators for many overlapping windows and many points, without a range join.

Windows have inclusive integer bounds in the columns `lo` and `hi`, and points have a position in
`tick`; see `coldshelf.functions.times.tick`. A range join would emit a row for every matching
(window, point) pair. These operators use running totals and aligned power-of-two cells instead: each
window decomposes into a few dozen cells and each point falls in a few dozen, so an equi-join suffices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from coldshelf.functions.rows import total
from coldshelf.operators.running import running
from coldshelf.operators.unions import union_all

# Ticks for the years 1 to 9999 are below 2 ** 40.
_MAX_LEVEL = 40


def _explode_levels(df: DataFrame) -> DataFrame:
    return df.withColumn("level", explode(sequence(lit(0), lit(_MAX_LEVEL))))


def _explode_point_cells(points: DataFrame) -> DataFrame:
    """Explode each point into one row per `level` and `cell` that contains it."""
    return _explode_levels(points).withColumn("cell", expr("shiftright(tick, level)"))


def _explode_window_cells(windows: DataFrame) -> DataFrame:
    """Explode each window into the disjoint cells that cover it exactly, at most two per level."""
    start_cell = expr("-shiftright(-lo, level)")
    stop_cell = expr("shiftright(hi + 1, level)")
    edge_cells = array(
        when(start_cell % 2 == 1, start_cell), when(stop_cell % 2 == 1, stop_cell - 1)
    )
    levels_df = _explode_levels(windows).filter(start_cell < stop_cell)
    return levels_df.withColumn("cell", explode(edge_cells)).filter("cell IS NOT NULL")


def window_totals(
    windows: DataFrame,
    key: Sequence[str],
    points: DataFrame,
    weight_columns: Sequence[str],
) -> DataFrame:
    """Sum `weight_columns` over the points inside each window, where `key` identifies a window.

    Each sum is the running total at the window's end minus the running total just before its start.
    """
    before_start = col("lo") - 1
    boundaries = array(
        struct(before_start.alias("tick"), lit(-1).alias("_sign")),
        struct(greatest("hi", before_start).alias("tick"), lit(1).alias("_sign")),
    )
    per_tick = points.filter("tick IS NOT NULL").groupBy("tick")
    events_df = union_all(
        [
            per_tick.agg(*(F.sum(name).alias(name) for name in weight_columns)),
            windows.select(*key, inline(boundaries)),
        ]
    )
    # Points have a null `_sign`, so they sort before window boundaries at the same tick.
    totals_df = running(
        events_df,
        ["tick", "_sign", *key],
        sums={name: col(name) for name in weight_columns},
    )
    per_window = totals_df.filter("_sign IS NOT NULL").groupBy(*key)
    return per_window.agg(
        *(F.sum(col(name) * col("_sign")).alias(name) for name in weight_columns)
    )


def find_window_gaps(
    windows: DataFrame, start_column: str, end_column: str
) -> DataFrame:
    """Return the `gap_start` and `gap_end` between windows, after merging those that overlap or touch."""
    valid_df = windows.filter(col(start_column) <= col(end_column))
    longest_df = valid_df.groupBy(col(start_column).alias("gap_end")).agg(
        F.max(end_column).alias("gap_start")
    )
    running_max_df = running(
        longest_df, ["gap_end"], maxima={"gap_start": col("gap_start")}, inclusive=False
    )
    return running_max_df.filter("gap_start < gap_end").select("gap_start", "gap_end")


def split_into_segments(
    windows: DataFrame, rank: Column, agg_fn: Callable[[str], Column]
) -> DataFrame:
    """Split the timeline at every window boundary and find the top-ranked window covering each segment.

    Args:
        rank: A window's rank, or null to exclude it from the ranking.
        agg_fn: The aggregate that picks the top rank, `F.min` or `F.max`.

    Returns:
        Each segment's starting `tick` and its top rank as `winner`, null if no ranked window covers it.
    """
    ranked_df = windows.select("lo", "hi", rank.alias("winner")).filter("lo <= hi")
    distinct_df = ranked_df.groupBy("lo", "hi").agg(agg_fn("winner").alias("winner"))
    per_cell = _explode_window_cells(distinct_df).groupBy("level", "cell")
    boundaries_df = distinct_df.select(
        explode(array("lo", col("hi") + 1)).alias("tick")
    ).distinct()
    return (
        _explode_point_cells(boundaries_df)
        .join(per_cell.agg(agg_fn("winner").alias("winner")), ["level", "cell"], "left")
        .groupBy("tick")
        .agg(agg_fn("winner").alias("winner"))
    )


def assign_segments(
    points: DataFrame, key: Sequence[str], segments: DataFrame
) -> DataFrame:
    """Add a `segment` column with the row from `split_into_segments` that contains each point.

    Points before the first segment are dropped. The points' `key` is a sort tiebreaker, so a
    heavily skewed tick is still spread across tasks.
    """
    starts_df = segments.select("tick", struct("tick", "winner").alias("segment"))
    events_df = union_all(
        [points.filter("tick IS NOT NULL").withColumn("_is_point", lit(1)), starts_df]
    )
    assigned_df = running(
        events_df, ["tick", "_is_point", *key], maxima={"segment": col("segment")}
    )
    return assigned_df.filter("_is_point IS NOT NULL AND segment IS NOT NULL").drop(
        "_is_point"
    )


def window_totals_at_turn(
    windows: DataFrame,
    key: Sequence[str],
    points: DataFrame,
    weight_columns: Sequence[str],
) -> DataFrame:
    """Compute `window_totals` for windows executed in `turn` order and points that expire after `last_turn`.

    A window counts a point only if `turn <= last_turn`; a point with a null `last_turn` never expires.
    Within each cell, a running total in descending `turn` order includes only the unexpired points.
    """
    window_cells_df = _explode_window_cells(windows).select(
        "level", "cell", "turn", *key, lit(1).alias("_asks")
    )
    point_cells_df = (
        _explode_point_cells(points)
        .groupBy("level", "cell", col("last_turn").alias("turn"))
        .agg(*(F.sum(name).alias(name) for name in weight_columns))
    )
    totals_df = running(
        union_all([window_cells_df, point_cells_df]),
        [col("turn").desc_nulls_first(), "_asks"],
        by=["level", "cell"],
        sums={name: col(name) for name in weight_columns},
    )
    cell_totals_df = totals_df.filter("_asks IS NOT NULL").select(*key, *weight_columns)
    all_windows_df = union_all([cell_totals_df, windows.select(*key)])
    return all_windows_df.groupBy(*key).agg(
        *(total(name).alias(name) for name in weight_columns)
    )
