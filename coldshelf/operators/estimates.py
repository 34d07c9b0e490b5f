"""Low-cost estimates of row counts, percentiles and distinct counts, using samples and sketches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sort_array,
    struct,
    transform,
    when,
)

from coldshelf.functions.rows import total
from coldshelf.operators.selection import (
    ROW_COUNT,
    Tables,
    select_slice,
    weighted_derived_columns,
)
from coldshelf.operators.unions import union_all, union_labelled
from coldshelf.policy import Policies, TablePolicy
from coldshelf.scope import Scope

# The sketch and the quantile grid sampled from it each add at most 0.1% rank error.
_QUANTILE_ACCURACY, _POINTS = 1000, 500

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
SKETCH_PRECISION = 14


def sampled_preview(
    tables: Tables, policies: Policies, scope: Scope, fraction: float, seed: int = 0
) -> DataFrame:
    """Return `sampled_rows` and the extrapolated `estimated_rows` in `scope` per transactional table.

    Child rows are sampled individually and joined to the parents in scope. Sampling by parent
    would be cheaper, but a single parent with very many children would skew the estimate.
    """

    def estimate_row_count(table_name: str) -> DataFrame:
        root = policies.root(table_name)
        sampled = {**tables, root: select_slice(tables, policies, root, scope)}
        sampled[table_name] = tables[table_name].sample(fraction=fraction, seed=seed)
        counts = weighted_derived_columns(
            sampled, policies, table_name, lambda p: {"inside": scope.condition(p)}
        )
        estimated_rows = F.round(total(ROW_COUNT, col("inside")) / fraction).cast(
            "long"
        )
        return counts.agg(
            total(ROW_COUNT).alias("sampled_rows"),
            estimated_rows.alias("estimated_rows"),
        )

    return union_labelled(
        {name: estimate_row_count(name) for name in policies.transactional()}
    )


def approx_weighted_percentiles(
    df: DataFrame, value_col: str, weight_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return, for each `percent`, an input `value` within 0.2% rank error, and the `total_weight`.

    Spark's quantile sketch does not support weights, and repeating each row would undo the upstream
    aggregation. Instead, each weight is decomposed into its set bits, and the equally weighted rows
    at each bit position get their own sketch. The sketches (at most 63) are then merged as weighted
    points.
    """
    bit_positions = expr(f"sequence(0, length(bin({weight_col})) - 1)")
    exploded = df.withColumn("_digit", explode(bit_positions)).filter(
        f"getbit({weight_col}, _digit) = 1"
    )
    quantile_grid = expr(
        f"array({', '.join(f'{(step + 0.5) / _POINTS}D' for step in range(_POINTS))})"
    )
    sketches = exploded.groupBy("_digit").agg(
        percentile_approx(value_col, quantile_grid, _QUANTILE_ACCURACY).alias("values"),
        expr("shiftleft(count(*), _digit)").alias("weight"),
    )
    points = transform("values", lambda x: struct(x.alias("value"), "weight"))
    merged = sketches.agg(
        sort_array(flatten(collect_list(points))).alias("points"),
        F.sum("weight").alias("total_weight"),
    )

    def advance_to_rank(acc: Column, point: Column) -> Column:
        remaining_weight = acc["left"] - point["weight"] / _POINTS
        next_acc = struct(remaining_weight.alias("left"), point["value"].alias("value"))
        return when(acc["left"] > 0, next_acc).otherwise(acc)

    target_rank = col("total_weight") * (col("percent") / 100)
    initial = struct(
        target_rank.alias("left"), get("points", 0)["value"].alias("value")
    )
    per_percent = merged.dropna().withColumn("percent", explode(lit(list(percents))))
    return per_percent.select(
        "percent",
        aggregate("points", initial, advance_to_rank)["value"].alias("value"),
        "total_weight",
    )


def estimate_percentile_cutoffs(
    tables: Tables, policies: Policies, percents: Sequence[int]
) -> DataFrame:
    """Estimate the `cutoff` that would remove each `target_percent` of the database's `dated_rows`."""

    def get_time_column(policy: TablePolicy):
        return {"time": col(policy.time).cast("timestamp_ntz")}

    table_names = policies.transactional()
    weighted_times = union_all(
        weighted_derived_columns(tables, policies, name, get_time_column)
        for name in table_names
    )
    cutoffs = approx_weighted_percentiles(
        weighted_times.dropna(), "time", ROW_COUNT, percents
    )
    return cutoffs.toDF("target_percent", "cutoff", "dated_rows")


def build_distinct_sketches(
    df: DataFrame, group_col: Column, columns: Mapping[str, str]
) -> DataFrame:
    """Return each group's `row_count` and mergeable HyperLogLog sketches of distinct values.

    `columns` maps each sketch name to its source column.
    """
    sketches = (
        hll_sketch_agg(column, SKETCH_PRECISION).alias(name)
        for name, column in columns.items()
    )
    return df.groupBy(group_col).agg(count("*").alias(ROW_COUNT), *sketches)


def estimate_distinct_cube(
    sketches: DataFrame, dimensions: Mapping[str, str], sketch_cols: Sequence[str]
) -> DataFrame:
    """Estimate distinct counts over a cube of `dimensions`, given as `{column: label for its total}`."""
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in sketch_cols
    )
    return (
        sketches.cube(*dimensions)
        .agg(F.sum(ROW_COUNT).alias(ROW_COUNT), *estimates)
        .fillna(dict(dimensions))
    )
