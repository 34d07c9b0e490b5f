"""Mergeable quantile sketches with bounded relative error, stored as rows (DDSketch; Masson et al., 2019).

A sketch counts values in buckets whose bounds grow geometrically, so its size depends on the value range
rather than the row count. Sketches are merged by summing counts, so results are independent of
partitioning, and sketches from earlier deliveries can be stored and merged with new ones.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, log, when

RELATIVE_ERROR = 0.005

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)

# Sentinel index far below all other buckets, so that its representative value underflows to 0.
_ZERO_BUCKET = -(1 << 20)


def sketches(df: DataFrame, value_col: str, group_cols: Sequence[str]) -> DataFrame:
    """Build a sketch (`group_cols`, `bucket`, `n`) of a non-negative column per group, ignoring nulls."""
    bucket = when(
        col(value_col) > 0, ceil(log(value_col) / math.log(_BUCKET_GROWTH_FACTOR))
    ).otherwise(_ZERO_BUCKET)
    return (
        df.dropna(subset=value_col)
        .groupBy(*group_cols, bucket.alias("bucket"))
        .agg(count("*").alias("n"))
    )


def merged(partial_sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge each group's partial sketches. Equivalent to sketching all the underlying values at once."""
    return partial_sketches.groupBy(*group_cols, "bucket").agg(F.sum("n").alias("n"))


def quantiles(
    sketch_df: DataFrame, group_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's count `n` and the smallest value that reaches each named cumulative probability."""
    window = Window.partitionBy(*group_cols)
    cumulative_counts = sketch_df.withColumns(
        {
            "so_far": F.sum("n").over(window.orderBy("bucket")),
            "in_all": F.sum("n").over(window),
        }
    )
    bucket_value = (
        2 * F.pow(_BUCKET_GROWTH_FACTOR, "bucket") / (_BUCKET_GROWTH_FACTOR + 1)
    )
    conditions = {
        name: col("so_far") >= probability * col("in_all")
        for name, probability in probabilities.items()
    }
    return cumulative_counts.groupBy(*group_cols).agg(
        F.sum("n").alias("n"),
        *(
            F.min(when(condition, bucket_value)).alias(name)
            for name, condition in conditions.items()
        ),
    )
