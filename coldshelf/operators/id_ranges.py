"""Ranges of integer ids: commit batches, balanced ranges for parallel work, and gaps.

All of these need ordered ids. Instead of sorting the ids themselves, the operators pack them into
far fewer bitmap words and sort those; see `coldshelf.functions.bits`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    when,
)

from coldshelf.functions.bits import bitmap_bit_mask, bitmap_word_base
from coldshelf.operators.running import running
from coldshelf.operators.unions import union_labelled
from coldshelf.scratch import materialize


def _packed(ids_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Pack each table's ids into bitmap words: `bits` covers `base` (a multiple of 64) to `base + 63`."""
    normalized = {
        table: df.toDF("id").select(col("id").cast("long"))
        for table, df in ids_by_table.items()
    }
    return (
        union_labelled(normalized)
        .filter("id IS NOT NULL")
        .groupBy("table_name", bitmap_word_base("id").alias("base"))
        .agg(bit_or(bitmap_bit_mask("id")).alias("bits"))
    )


def _explode_set_bits(words: DataFrame, bits_expr: str) -> DataFrame:
    """Return one row per set bit of the SQL expression `bits_expr`, with its position as `bit`."""
    positions = words.withColumn("bit", explode(sequence(lit(0), lit(63))))
    return positions.filter(f"getbit({bits_expr}, bit) = 1")


def _max_id_in_word(bits_expr: str) -> Column:
    return expr(f"base + (length(bin({bits_expr})) - 1)")


def _split_id_ranges(
    ids_by_table: Mapping[str, DataFrame], size_fn: Callable[[Column], Column]
) -> DataFrame:
    """Split each table's ids into ranges; `size_fn` maps the table's id count to the range size."""
    words = materialize(_packed(ids_by_table))
    id_counts = words.groupBy("table_name").agg(
        F.sum(bit_count("bits")).alias("table_ids")
    )
    with_offsets = running(
        words,
        ["base"],
        ["table_name"],
        sums={"before": bit_count("bits")},
        inclusive=False,
    )
    with_sizes = with_offsets.join(broadcast(id_counts), "table_name").withColumn(
        "size", size_fn(col("table_ids"))
    )
    ranked = _explode_set_bits(with_sizes, "bits").withColumns(
        {
            "id": expr("base + bit"),
            "rank": expr("before + bit_count(shiftleft(bits, 63 - bit))"),
        }
    )
    return ranked.groupBy(
        "table_name", expr("(rank - 1) div size + 1").alias("range_no")
    ).agg(
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        count("*").alias("id_count"),
        F.max("rank").alias("ids_so_far"),
        F.max("table_ids").alias("table_ids"),
    )


def split_into_batches(
    ids_by_table: Mapping[str, DataFrame], batch_size: int
) -> DataFrame:
    """Split each table's distinct ids into batches in ascending order; only the last may be partial.

    Args:
        ids_by_table: Mapping of table name to a DataFrame with a single integer column.

    Returns:
        `table_name`, the 1-based `range_no`, `first_id`, `last_id`, `id_count`, the running total
        `ids_so_far`, and the table's total `table_ids`.
    """
    return _split_id_ranges(ids_by_table, lambda id_count: lit(batch_size))


def split_into_balanced_ranges(
    ids_by_table: Mapping[str, DataFrame], max_ranges: int
) -> DataFrame:
    """Split like `split_into_batches`, using the smallest size that gives at most `max_ranges` batches."""
    return _split_id_ranges(ids_by_table, lambda id_count: ceil(id_count / max_ranges))


def find_id_gaps(ids_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per id gap: `table_name`, `first_missing`, `last_missing` and `missing_ids`."""
    words = running(
        _packed(ids_by_table),
        ["base"],
        ["table_name"],
        maxima={"last_before_word": _max_id_in_word("bits")},
        inclusive=False,
    )
    lower_bits = "(bits & ~shiftleft(-1L, bit))"
    prev_id = when(expr(f"{lower_bits} != 0"), _max_id_in_word(lower_bits))
    run_starts = _explode_set_bits(words, "bits & ~shiftleft(bits, 1)").select(
        "table_name",
        (prev_id.otherwise(col("last_before_word")) + 1).alias("first_missing"),
        expr("base + bit").alias("next_id"),
    )
    return run_starts.filter("first_missing < next_id").selectExpr(
        "table_name",
        "first_missing",
        "next_id - 1 AS last_missing",
        "try_subtract(next_id, first_missing) AS missing_ids",
    )
