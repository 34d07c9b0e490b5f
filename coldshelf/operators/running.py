"""Running sums and maxima over ordered rows, without requiring a whole group to fit in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    spark_partition_id,
    struct,
    when,
)

from coldshelf.functions.rows import zero_if_null
from coldshelf.scratch import materialize_with_totals

_RANGE = "_range"
_GROUP = "_group"
_CARRY_IN = "_carried"


def running(
    df: DataFrame,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Add running aggregates, equivalent to a window partitioned by `by` and ordered by `order`.

    A regular window sorts each group in a single task. Instead, the rows are range-partitioned
    evenly, which splits large groups, and the window runs within each partition. Each partition then
    merges in its first group's carry-in from the preceding partitions. There is at most one
    carry-in per partition, so they can be broadcast regardless of data size.

    Args:
        sums: Output names and input expressions for the running sums, which start at 0.
        maxima: Output names and input expressions for the running maxima, which start at null and skip nulls.
        inclusive: Whether to include the current row, or only the preceding rows.
    """
    sums, maxima = dict(sums or {}), dict(maxima or {})
    aggregates = {name: F.sum(name) for name in sums} | {
        name: F.max(name) for name in maxima
    }
    # Range bounds are sampled, so materialize to give both uses below the same partition assignment.
    partitioned_df, stats = materialize_with_totals(
        df.withColumns(sums | maxima)
        .repartitionByRange(*by, *order)
        .withColumn(_RANGE, spark_partition_id()),
        ranges=zero_if_null(F.max(_RANGE)) + 1,
    )
    group_key = struct(_RANGE, *by)

    carry_window = (
        Window.partitionBy(*by)
        .orderBy(_RANGE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_struct = struct(
        *(agg.over(carry_window).alias(name) for name, agg in aggregates.items())
    )
    carry_df = (
        partitioned_df.groupBy(_RANGE, *by)
        .agg(*(agg.alias(name) for name, agg in aggregates.items()))
        .select(
            group_key.alias(_GROUP),
            when(count("*").over(carry_window) > 0, carry_struct).alias(_CARRY_IN),
        )
        .filter(col(_CARRY_IN).isNotNull())
    )

    local_window = (
        Window.partitionBy(_RANGE, *by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    carry_in = col(_CARRY_IN)
    return (
        partitioned_df.repartitionById(stats["ranges"], col(_RANGE))
        .withColumns({name: agg.over(local_window) for name, agg in aggregates.items()})
        .join(broadcast(carry_df), group_key == col(_GROUP), "left")
        .withColumns(
            {name: zero_if_null(name) + zero_if_null(carry_in[name]) for name in sums}
            | {name: greatest(name, carry_in[name]) for name in maxima}
        )
        .drop(_RANGE, _GROUP, _CARRY_IN)
    )
