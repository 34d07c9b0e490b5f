"""Upsert semantics: an incoming row fully replaces every row with a conflicting key.

As with unique keys in SQL, a key that contains a null never conflicts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, max_by, struct

from coldshelf.functions.rows import comparable_columns, is_true, quoted
from coldshelf.operators.joins import join_lookup, without

Key = Sequence[str]

# Helper column with the number of identical rows a row represents. Tables use it for counts but never store it.
COPY_COUNT = "_copies"


def has_null(key: Key) -> Column:
    return reduce(or_, (col(name).isNull() for name in key))


def upsert(existing: DataFrame, incoming: DataFrame, key: Key) -> DataFrame:
    """Return `existing` upserted with `incoming`, whose keys must be unique. Idempotent."""
    return without(existing, incoming.select(*key)).unionByName(incoming)


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return each distinct row with its `COPY_COUNT`. Rows sharing only a key are kept, so conflicts stay detectable."""
    copy_count = count("*").alias(COPY_COUNT)
    if "map<" not in df.schema.simpleString():
        return df.groupBy(*map(quoted, df.columns)).agg(copy_count)
    first_row = first(struct("*")).alias("row")
    return (
        df.groupBy(*comparable_columns(df.schema))
        .agg(first_row, copy_count)
        .select("row.*", COPY_COUNT)
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Return the distinct rows, like `df.distinct()` but with support for map columns."""
    return (
        deduplicate_with_counts(df).drop(COPY_COUNT)
        if "map<" in df.schema.simpleString()
        else df.distinct()
    )


def get_latest_per_key(df: DataFrame, key: Key, order: Sequence[str]) -> DataFrame:
    """Return the latest row for each key according to `order`, with nulls sorting lowest.

    Uses an aggregate instead of a window, so partial aggregation reduces a hot key to one row per task.
    """
    latest_row = max_by(struct("*"), struct(*order)).alias("last")
    latest_df = df.filter(~has_null(key)).groupBy(*key).agg(latest_row).select("last.*")
    return latest_df.unionByName(df.filter(has_null(key)))


def get_latest_across_keys(
    df: DataFrame, keys: Sequence[Key], order: Sequence[str]
) -> DataFrame:
    """Return the rows that remain after upserting them one by one in `order`, which must have no ties.

    A row remains if and only if no later row shares any of its keys. This holds even if the later row
    is itself replaced, so every key is checked against all input rows.
    """
    sort_key = struct(*order)
    remaining_df = df
    for key in keys:
        duplicate_keys_df = (
            df.filter(~has_null(key))
            .groupBy(*key)
            .agg(F.max(sort_key).alias("_last"), count("*").alias("_holders"))
            .filter(col("_holders") > 1)
            .drop("_holders")
        )
        joined_df = join_lookup(remaining_df, duplicate_keys_df, key, "left")
        remaining_df = joined_df.filter(~is_true(sort_key < col("_last"))).drop("_last")
    return remaining_df
