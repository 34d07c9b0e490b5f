"""Compare a live table with its archived copy by keys, totals, content or digest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    equal_null,
    expr,
    lit,
    sha2,
    when,
)

from coldshelf.errors import VerificationFailed
from coldshelf.functions.bits import bitmap_bit_mask, bitmap_word_base
from coldshelf.functions.rows import (
    differing_columns,
    fingerprint,
    is_true,
    quoted,
    total,
    whole_row,
)
from coldshelf.operators.census import collect_counts
from coldshelf.operators.joins import (
    KeySet,
    coalesce_if_small,
    is_integer,
    filter_to_key_range,
)
from coldshelf.operators.unions import union_labelled
from coldshelf.operators.upserts import Key, has_null
from coldshelf.status import Status

VERDICT = "verdict"
MISSING = "missing"
DIFFERS = "differs"
SAME = "same"

_IS_LIVE = "_is_live"


def _union_live_and_archive(live: DataFrame, archive: DataFrame) -> DataFrame:
    return union_labelled({True: live, False: archive}, _IS_LIVE)


def status_from_counts(
    target_count: Column | str, converted_count: Column | str
) -> Column:
    counts_match = equal_null(target_count, converted_count)
    return when(counts_match, Status.COMPLETED).otherwise(Status.COUNTS_DISAGREE)


def transfer_counts(
    selected: DataFrame | KeySet, archive: DataFrame, key: Key, *extra_counts: DataFrame
) -> dict[str, int]:
    """Count the selected rows (`target_total_rows`) and those transferred (`converted_rows`).

    A row counts as converted if its key appears exactly once in the archive. A null key, or one
    shared by differing rows, cannot identify a row and so is reported as a shortfall. Integer keys
    are compared by bitmap word first, falling back to a per-key comparison if any word mismatches.

    Args:
        selected: The selected rows or their key set, whose key range limits the archive scan.
        extra_counts: Single-row DataFrames of additional counts to collect in the same query.
    """
    if isinstance(selected, KeySet):
        keys = selected.rows
        archived = selected.near(archive)
    else:
        keys = selected.select(*key)
        archived = filter_to_key_range(archive.select(*key), selected, key)
    combined = coalesce_if_small(_union_live_and_archive(keys, archived.select(*key)))
    if len(key) == 1 and is_integer(key[0], combined):
        counts = collect_counts(
            _transfer_counts_by_word(combined, key[0]), *extra_counts
        )
        if counts["converted_rows"] == counts["target_total_rows"]:
            return counts
    return collect_counts(_transfer_counts_by_key(combined, key), *extra_counts)


def require_transferred(
    selected: DataFrame | KeySet, archive: DataFrame, key: Key, table_name: str
) -> int:
    """Return the selected row count, raising unless every key is archived exactly once."""
    counts = transfer_counts(selected, archive, key)
    if shortfall := counts["target_total_rows"] - counts["converted_rows"]:
        raise VerificationFailed(
            f"{shortfall} rows of {table_name} are not stored exactly once"
        )
    return counts["converted_rows"]


def _transfer_counts_by_key(combined: DataFrame, key: Key) -> DataFrame:
    return _aggregate_transfer_counts(
        combined.groupBy(*key), (count_if(~col(_IS_LIVE)) == 1) & ~has_null(key)
    )


def _transfer_counts_by_word(combined: DataFrame, key_col: str) -> DataFrame:
    is_live = col(_IS_LIVE)
    live_bits, archive_bits = (
        bit_or(when(side, bitmap_bit_mask(key_col))) for side in (is_live, ~is_live)
    )
    is_match = (live_bits.bitwiseAND(archive_bits) == live_bits) & (
        bit_count(archive_bits) == count_if(~is_live)
    )
    return _aggregate_transfer_counts(
        combined.groupBy(bitmap_word_base(key_col)), is_match
    )


def _aggregate_transfer_counts(groups: GroupedData, is_converted: Column) -> DataFrame:
    return groups.agg(
        count_if(_IS_LIVE).alias("_selected"), is_converted.alias("_converted")
    ).agg(
        total("_selected").alias("target_total_rows"),
        total("_selected", col("_converted")).alias("converted_rows"),
    )


def find_unchanged_keys(live: DataFrame, archive: DataFrame, key: Key) -> DataFrame:
    """Return the archived keys that are safe to delete from `live`: no live row with that key differs.

    Rows are reduced to their fingerprints, so only keys and three numbers per key are shuffled.
    """
    inputs = filter_to_key_range(live, archive, key), archive.drop(
        *set(archive.columns) - set(live.columns)
    )
    combined = _union_live_and_archive(
        *(df.select(*key, fingerprint(df.schema).alias("_hash")) for df in inputs)
    )
    is_unchanged = bool_or(~col(_IS_LIVE)) & (F.min("_hash") == F.max("_hash"))
    return (
        combined.groupBy(*key)
        .agg(is_unchanged.alias("_same"))
        .filter("_same")
        .select(*key)
    )


def reconcile_keys(
    selected: DataFrame, archive: DataFrame, key: Key, group_cols: Sequence[str]
) -> DataFrame:
    """Return each group's selected row count, how many of those rows are archived, and a `status`."""
    archived_keys = filter_to_key_range(archive.select(*key), selected, key).distinct()
    return (
        selected.join(
            archived_keys.withColumn("_archived", lit(True)), list(key), "left"
        )
        .groupBy(*group_cols)
        .agg(
            count("*").alias("target_total_rows"),
            count("_archived").alias("converted_rows"),
        )
        .withColumn("status", status_from_counts("target_total_rows", "converted_rows"))
    )


def reconcile_totals(
    live: DataFrame,
    archive: DataFrame,
    group_cols: Sequence[Column | str],
    amount_col: str,
) -> DataFrame:
    """Return both sides' row counts and `amount_col` sums, and `balanced`, per group on either side."""
    is_live = col(_IS_LIVE)
    scale = getattr(live.schema[amount_col].dataType, "scale", 0)
    amount = col(amount_col).cast(f"decimal(38,{scale})")
    grouped = _union_live_and_archive(live, archive).groupBy(*group_cols)
    return grouped.agg(
        count_if(is_live).alias("live_rows"),
        count_if(~is_live).alias("archive_rows"),
        total(amount, is_live).alias("live_total"),
        total(amount, ~is_live).alias("archive_total"),
    ).withColumn(
        "balanced", expr("live_rows = archive_rows AND live_total = archive_total")
    )


def with_copy_verdict(df: DataFrame, archive: DataFrame, key: Key) -> DataFrame:
    """Add a `verdict` comparing each row with its archived copy: `missing`, `differs` or `same`.

    `archive` must have one row per key. All of its columns are compared.
    """
    row_struct = whole_row(archive.schema)
    source_row = col("_own")
    archive_row = col("_copy")
    archived = filter_to_key_range(archive, df, key).select(
        *key, row_struct.alias("_copy")
    )
    verdict = (
        when(archive_row.isNull(), MISSING)
        .when(source_row.eqNullSafe(archive_row), SAME)
        .otherwise(DIFFERS)
    )
    joined = df.withColumn("_own", row_struct).join(archived, list(key), "left")
    return joined.withColumn(VERDICT, verdict).drop("_own", "_copy")


def content_diff(live: DataFrame, archive: DataFrame, key: Key) -> DataFrame:
    """Return each changed or unmatched key with its `difference` type and `changed_columns`."""
    live_row = col("_live")
    archive_row = col("_archive")
    joined = live.select(*key, whole_row(live.schema).alias("_live")).join(
        archive.select(*key, whole_row(archive.schema).alias("_archive")),
        list(key),
        "full",
    )
    in_both = live_row.isNotNull() & archive_row.isNotNull()
    difference = when(in_both, "changed").when(live_row.isNull(), "archive_only")
    return joined.filter(~live_row.eqNullSafe(archive_row)).select(
        *key,
        difference.otherwise("live_only").alias("difference"),
        when(in_both, differing_columns(live_row, archive_row, live.columns)).alias(
            "changed_columns"
        ),
    )


def group_digests(df: DataFrame, group_col: Column) -> DataFrame:
    """Compute the `row_count` and an order-independent `digest` for each group.

    Two independent row hashes are combined with commutative aggregates, so each task reduces a group
    to a small partial aggregate and no input rows are shuffled.
    """
    hash_sum = F.sum(fingerprint(df.schema, seed=1).cast("decimal(38,0)"))
    hash_xor = bit_xor(fingerprint(df.schema, seed=2))
    digest = sha2(concat_ws(":", count("*"), hash_sum, hash_xor), 256)
    return df.groupBy(group_col).agg(
        count("*").alias("row_count"), digest.alias("digest")
    )


def compare_digests(live: DataFrame, archive: DataFrame, group_col: str) -> DataFrame:
    """Compare two `group_digests` results and flag whether each group is `identical`."""
    is_live = col(_IS_LIVE)
    grouped = _union_live_and_archive(live, archive).groupBy(group_col)
    return grouped.agg(
        total("row_count", is_live).alias("live_rows"),
        total("row_count", ~is_live).alias("archive_rows"),
        F.max(when(is_live, col("digest"))).alias("live_digest"),
        F.max(when(~is_live, col("digest"))).alias("archive_digest"),
    ).withColumn("identical", is_true(col("live_digest") == col("archive_digest")))


def merge_live_and_archive(live: DataFrame, archive: DataFrame, key: Key) -> DataFrame:
    """Merge both tables by key, preferring the entire live row; `store` records where a key exists."""
    value_cols = [name for name in live.columns if name not in key]
    flagged_live = live.withColumn("_live", lit(True)).alias("ours")
    flagged_archive = archive.withColumn("_archived", lit(True)).alias("theirs")
    is_live = col("_live")
    is_archived = col("_archived")
    store = (
        when(is_live & is_archived, "both").when(is_live, "live").otherwise("archive")
    )

    def prefer_live(name: str) -> Column:
        live_value, archive_value = (
            col(f"{side}.{quoted(name)}") for side in ("ours", "theirs")
        )
        return when(is_live, live_value).otherwise(archive_value).alias(name)

    return flagged_live.join(flagged_archive, list(key), "full").select(
        *key, store.alias("store"), *map(prefer_live, value_cols)
    )
