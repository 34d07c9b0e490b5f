"""Skew-tolerant joins between a large table and a lookup table."""

from __future__ import annotations

import copy
import heapq
from collections.abc import Sequence
from functools import cached_property, reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    explode,
    inline,
    lit,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from coldshelf.functions.bits import bitmap_bit_mask, bitmap_word_base
from coldshelf.functions.rows import is_true, quoted, total
from coldshelf.scratch import materialize_with_totals

# Keys with at least this share of a table's rows are salted. Adaptive query execution handles the rest.
HOT_SHARE = 0.01

# Below this size, scanning a table is cheaper than the extra job that finds a key range.
RANGE_PRUNING_BYTES = 1 << 30

# Above this size, packing a set of integer keys into a bitmap is worth the extra job.
PACKING_BYTES = 2 << 20

# The (min, max) of a set of integers, or (None, None) if it is empty.
Bounds = tuple[int | None, int | None]

# Keys are grouped into about 2 ** _CELL_BITS buckets, then merged into at most _RANGES ranges to prune large tables.
_CELL_BITS, _RANGES = 12, 16

_ONE_TASK_BYTES = 32 << 20
_SKETCH_COUNTERS = 10_000
_SALT, _WORD, _BITS = "_salt", "_word", "_bits"


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which errs high and is huge for sources without statistics."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(rows: DataFrame) -> bool:
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def coalesce_if_small(rows: DataFrame) -> DataFrame:
    """Coalesce `rows` to one partition if it and its sources are small, so aggregations avoid a shuffle."""
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )
    return (
        rows.coalesce(1)
        if input_bytes <= _ONE_TASK_BYTES and estimated_bytes(rows) <= PACKING_BYTES
        else rows
    )


def find_heavy_hitters(rows: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return the values that account for at least `min_share` of a column's non-null rows.

    Uses one pass with a fixed-size frequent-items sketch, whose count error is at most about 0.02% of
    the rows. Columns: `key_value`, `approx_rows`, and `keyed_rows` (the exact non-null row count).
    """
    sketch = call_function(
        "approx_top_k", col(column), lit(int(1 / min_share) + 1), lit(_SKETCH_COUNTERS)
    )
    return (
        rows.filter(col(column).isNotNull())
        .agg(sketch.alias("top"), F.count("*").alias("keyed_rows"))
        .select(inline("top").alias("key_value", "approx_rows"), "keyed_rows")
        .filter(col("approx_rows") >= col("keyed_rows") * min_share)
    )


def is_integer(column: str, *dfs: DataFrame) -> bool:
    return all(isinstance(df.schema[column].dataType, IntegralType) for df in dfs)


def filter_to_key_range(
    rows: DataFrame, keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Prune a large table to the min/max range of `keys`, without dropping any matching row.

    IDs increase over time, so the keys of one time window span a small part of a table. The range
    filter is pushed down, which lets Parquet skip row groups and a database use its index.
    """
    column = on[0]
    if (
        not is_integer(column, rows, keys)
        or estimated_bytes(rows) < RANGE_PRUNING_BYTES
    ):
        return rows
    return rows.filter(
        _between(column, *keys.agg(F.min(column), F.max(column)).first())
    )


def _between(column: str, least: int | None, greatest: int | None) -> Column:
    return col(column).between(lit(least), lit(greatest))


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join `rows`, whose join keys may be heavily skewed, with a `lookup` of about one row per key.

    A lookup within the session's broadcast threshold is left for Spark to broadcast, with no shuffle.
    Otherwise, one pass over the join key finds the hot keys, of which there are at most
    `1 / HOT_SHARE`, including null. Their rows are salted with the source partition ID, which is
    stable across task retries, and their lookup rows are replicated for each salt.

    Args:
        how: `inner`, `left`, `left_semi` or `left_anti`.
    """
    on = list(on)
    output_columns = rows.columns
    if how in ("inner", "left"):
        output_columns = output_columns + [
            name for name in lookup.columns if name not in on
        ]
    if how in ("inner", "left_semi"):
        rows = filter_to_key_range(rows, lookup, on)
    rows, lookup, on = _salt_hot_keys(rows, lookup, on)
    return rows.join(lookup, on, how).select(*map(quoted, output_columns))


def _salt_hot_keys(
    rows: DataFrame, lookup: DataFrame, on: list[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    if is_broadcastable(lookup):
        return rows, lookup, on
    hashes_df = rows.select(xxhash64(*on).alias("hash"))
    hot_hashes = [
        row.key_value
        for row in find_heavy_hitters(hashes_df, "hash", HOT_SHARE).collect()
    ]
    if not hot_hashes:
        return rows, lookup, on
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_salt = when(
        xxhash64(*on).isin(hot_hashes), spark_partition_id() % num_salts
    ).otherwise(0)
    cast_keys = (col(name).try_cast(rows.schema[name].dataType) for name in on)
    max_salt = when(xxhash64(*cast_keys).isin(hot_hashes), num_salts - 1).otherwise(0)
    exploded_salts = explode(sequence(lit(0), max_salt))
    return (
        rows.withColumn(_SALT, row_salt),
        lookup.withColumn(_SALT, exploded_salts),
        [*on, _SALT],
    )


class KeySet:
    """A set of keys for filtering tables. A row matches if all its key columns are non-null and equal a key's.

    A large set of single-column integer keys is packed into a bitmap and materialized. This makes it
    much smaller and gives Spark its actual size, which it cannot estimate after a filter. If the bitmap
    is within the broadcast threshold, the filtered table needs no shuffle.

    Args:
        bounds: The min and max of the first key column, if known.
    """

    def __init__(self, keys: DataFrame, bounds: Bounds | None = None):
        self.rows = keys
        self._bounds = bounds
        self._implied_by = None

    @classmethod
    def of(cls, keys: DataFrame | KeySet) -> KeySet:
        return keys if isinstance(keys, KeySet) else cls(keys)

    def renamed(self, columns: Sequence[str]) -> KeySet:
        """Return a copy with the key columns renamed, reusing any bitmap already built."""
        key_set = copy.copy(self)
        key_set.rows = self.rows.toDF(*columns)
        return key_set

    def implied_by(self, condition: Column | None) -> KeySet:
        """Return a copy where `condition` implies a match, so `without` drops those rows before any shuffle."""
        key_set = copy.copy(self)
        key_set._implied_by = condition
        return key_set

    def count(self) -> int:
        """Count the distinct keys that contain no nulls."""
        return (
            self._packed[1]["keys"]
            if self._packed
            else coalesce_if_small(self.rows).dropna().distinct().count()
        )

    def near(self, rows: DataFrame) -> DataFrame:
        """Prune `rows` to the key range, regardless of table size, without dropping any matching row.

        Large tables also skip the widest gaps between keys, so an outlying old ID costs only its row group.
        """
        if not is_integer(self._column, rows, self.rows):
            return rows
        if not self._bounds and self._packed:
            self._bounds = self._packed[1]["least"], self._packed[1]["greatest"]
        elif not self._bounds:
            self._bounds = tuple(
                coalesce_if_small(self.rows)
                .agg(F.min(self._column), F.max(self._column))
                .first()
            )
        if (
            self._bounds[0] == self._bounds[1]
            or estimated_bytes(rows) < RANGE_PRUNING_BYTES
        ):
            return rows.filter(_between(self._column, *self._bounds))
        return rows.filter(
            reduce(
                or_,
                (_between(self._column, *bounds) for bounds in self._ranges),
                lit(False),
            )
        )

    def matching(self, rows: DataFrame) -> DataFrame:
        return self._join(
            self.near(rows) if self._bounds or self._packed else rows, "left_semi"
        )

    def without(self, rows: DataFrame) -> DataFrame:
        candidates_df = (
            rows
            if self._implied_by is None
            else rows.filter(~is_true(self._implied_by))
        )
        return self._join(candidates_df, "left_anti")

    @property
    def shuffles(self) -> bool:
        """Whether filtering by this set requires a shuffle, which loses row order."""
        return not is_broadcastable(self._packed[0] if self._packed else self.rows)

    def hits_per(self, group: str, rows: DataFrame) -> DataFrame:
        """Return each `group` that has a match, with `hits`: its row count if all rows match, otherwise less.

        If the set is packed, `rows` is packed too, so only bitmap words are joined, which avoids skew.
        """
        pruned_df = self.near(rows)
        if not self._is_packed_for(rows):
            return (
                coalesce_if_small(self._join(pruned_df, "left_semi"))
                .groupBy(group)
                .agg(F.count("*").alias("hits"))
            )
        per_word = pruned_df.groupBy(group, bitmap_word_base(self._column).alias(_WORD))
        bitmap_df = per_word.agg(
            bit_or(bitmap_bit_mask(self._column)).alias("own"),
            F.count("*").alias("rows"),
        )
        matched_bits = col("own").bitwiseAND(col(_BITS))
        matched_df = bitmap_df.join(self._packed[0], _WORD).filter(matched_bits != 0)
        return matched_df.groupBy(group).agg(
            total("rows", matched_bits == col("own")).alias("hits")
        )

    @property
    def _column(self) -> str:
        return self.rows.columns[0]

    @cached_property
    def _packed(self) -> tuple[DataFrame, dict] | None:
        """The materialized bitmap and its statistics, or None if packing is unsupported or not worthwhile."""
        is_packable = len(self.rows.columns) == 1 and is_integer(
            self._column, self.rows
        )
        if not is_packable or estimated_bytes(self.rows) <= PACKING_BYTES:
            return None
        per_word = self.rows.dropna().groupBy(
            bitmap_word_base(self._column).alias(_WORD)
        )
        return materialize_with_totals(
            per_word.agg(bit_or(bitmap_bit_mask(self._column)).alias(_BITS)),
            least=F.min(_WORD),
            greatest=F.max(_WORD) + 63,
            keys=total(bit_count(_BITS)),
        )

    @cached_property
    def _ranges(self) -> list[Bounds]:
        """Up to `_RANGES` ranges that cover all the keys. Requires `_bounds` to be set."""
        least, greatest = self._bounds
        keys, column, max_offset = (
            (self._packed[0], _WORD, 63)
            if self._packed
            else (self.rows, self._column, 0)
        )
        bucket = shiftright(
            col(column).cast("long"),
            max((greatest - least).bit_length() - _CELL_BITS, 0),
        )
        buckets_df = (
            coalesce_if_small(keys)
            .filter(bucket.isNotNull())
            .groupBy(bucket)
            .agg(F.min(column), F.max(column))
        )
        spans = sorted(
            (low, high + max_offset) for _, low, high in buckets_df.collect()
        )
        splits = heapq.nlargest(
            _RANGES - 1,
            range(1, len(spans)),
            key=lambda i: spans[i][0] - spans[i - 1][1],
        )
        return [
            (spans[start][0], spans[end - 1][1])
            for start, end in pairwise(sorted({0, *splits, len(spans)}))
        ]

    def _is_packed_for(self, rows: DataFrame) -> bool:
        return is_integer(self._column, rows) and self._packed is not None

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        if not self._is_packed_for(rows):
            return join_lookup(rows, self.rows, self.rows.columns, how)
        probe_df = rows.withColumn(_WORD, bitmap_word_base(self._column))
        probe_df, bitmap_df, on = _salt_hot_keys(probe_df, self._packed[0], [_WORD])
        bitmap_df = bitmap_df.withColumnsRenamed(
            {name: f"{name}_of_keys" for name in on}
        )
        join_conditions = [col(name) == col(f"{name}_of_keys") for name in on]
        is_bit_set = col(_BITS).bitwiseAND(bitmap_bit_mask(self._column)) != 0
        return probe_df.join(bitmap_df, [*join_conditions, is_bit_set], how).drop(*on)


def matching(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match one of `keys` (a left semi join); see `KeySet`."""
    return KeySet(keys).matching(rows)


def without(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match none of `keys` (a left anti join)."""
    return KeySet(keys).without(rows)
