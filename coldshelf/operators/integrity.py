"""Integrity checks for whether it is safe to upsert by a key, or to move or purge a slice."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from coldshelf.functions.rows import fingerprint, is_true, total, whole_row
from coldshelf.functions.times import month_start
from coldshelf.operators.compare import (
    DIFFERS,
    MISSING,
    SAME,
    VERDICT,
    reconcile_keys,
    with_copy_verdict,
)
from coldshelf.operators.joins import join_lookup, matching, without
from coldshelf.operators.selection import (
    Tables,
    as_foreign_keys,
    select_slice,
    with_derived_columns,
    deduplicate_by_key,
)
from coldshelf.operators.unions import union_all
from coldshelf.operators.upserts import Key, has_null
from coldshelf.policy import Policies, TablePolicy
from coldshelf.scope import Bound, Scope
from coldshelf.scratch import materialize


def audit_key(df: DataFrame, key: Key) -> DataFrame:
    """Return a single-row summary of a candidate key's nulls, duplicates and conflicts.

    The key is `usable` if it is never null and is shared only by exact duplicates.
    Rows are reduced to their fingerprints, so only keys and three numbers per key are shuffled.
    """
    hashed = df.select(*key, fingerprint(df.schema).alias("_hash"))
    per_key = hashed.groupBy(*key).agg(
        count("*").alias("_rows"), (F.min("_hash") != F.max("_hash")).alias("_conflict")
    )
    key_not_null = ~has_null(key)
    return per_key.agg(
        lit(",".join(key)).alias("key_columns"),
        total("_rows").alias("row_count"),
        total("_rows", ~key_not_null).alias("null_rows"),
        count_if(key_not_null & (col("_rows") > 1)).alias("repeated_keys"),
        count_if(key_not_null & col("_conflict")).alias("conflicting_keys"),
    ).withColumn("usable", expr("null_rows = 0 AND conflicting_keys = 0"))


def find_orphans(
    tables: Tables, other_tables: Tables, policies: Policies, child: str
) -> DataFrame:
    """Return the keys of child rows that have no parent in `tables`, with a `reason`.

    The reason is `null_key`, `other_store` if the parent is in `other_tables`, or `nowhere`.
    """
    policy = policies[child]
    foreign_key = policy.foreign_key
    parent_keys, other_keys = (
        as_foreign_keys(db[policy.parent], policies, child)
        for db in (tables, other_tables)
    )
    orphans = materialize(
        without(
            tables[child].select(*dict.fromkeys(policy.key + foreign_key)), parent_keys
        ).distinct()
    )
    joined = join_lookup(
        orphans, other_keys.withColumn("_elsewhere", lit(True)), foreign_key, "left"
    )
    reason = when(has_null(foreign_key), "null_key").when(
        col("_elsewhere"), "other_store"
    )
    return joined.withColumn("reason", reason.otherwise("nowhere")).drop("_elsewhere")


def count_late_children(
    tables: Tables,
    policies: Policies,
    child: str,
    created_col: str,
    wait_days: Sequence[int],
) -> DataFrame:
    """Count late-arriving child rows that would be orphaned if parents were moved after `wait_days`.

    Args:
        created_col: The child table's creation timestamp column.

    Returns:
        Per wait period: the `late_rows` created more than that long after their parent, the
        `late_parents` they belong to, and the total `timed_rows` for which both timestamps are known.
    """
    df = with_derived_columns(
        tables,
        policies,
        child,
        lambda policy: {"_since": col(policy.time)},
        orphans=False,
    )
    delay = col(created_col).cast("timestamp_ntz") - col("_since").cast("timestamp_ntz")
    late_count_cols = {days: f"_after_{days}" for days in wait_days}
    per_parent = df.groupBy(*policies[child].foreign_key).agg(
        count(delay).alias("_timed"),
        *(
            count_if(delay > timedelta(days)).alias(column)
            for days, column in late_count_cols.items()
        ),
    )
    per_wait = (
        struct(
            lit(days).alias("wait_days"),
            total(column).alias("late_rows"),
            count_if(col(column) > 0).alias("late_parents"),
            total("_timed").alias("timed_rows"),
        )
        for days, column in late_count_cols.items()
    )
    return per_parent.agg(array(*per_wait).alias("waits")).select(inline("waits"))


def reconcile_months(
    live: Tables, archive: Tables, policies: Policies, table_name: str, scope: Scope
) -> DataFrame:
    """Run `reconcile_keys` on a table's rows in `scope`, grouped by `month_start`."""
    root = policies.root(table_name)
    scoped_tables = {**live, root: select_slice(live, policies, root, scope)}
    selected = with_derived_columns(
        scoped_tables,
        policies,
        table_name,
        lambda policy: {"month_start": month_start(policy.time)},
        orphans=False,
    )
    return reconcile_keys(
        selected, archive[table_name], policies[table_name].key, ["month_start"]
    )


def find_at_risk_rows(
    live: Tables,
    archive: Tables,
    policies: Policies,
    table_name: str,
    cutoff: Bound,
    trim: bool = True,
) -> DataFrame:
    """Return the keys at risk of data loss from purging `live` and trimming `archive` at the cutoff.

    The `risk` is `lost` if no copy would remain, and `stale` if only a differing archived copy
    would. The `cause` identifies which deletes affect the key: `purge`, `trim` or `both`.

    Args:
        trim: False if only the purge is planned.
    """
    key = list(policies[table_name].key)

    def flag_deletes(
        tables: Tables,
        scope: Scope | None,
        row_col: str,
        flag_col: str,
        should_compare: Column,
    ) -> DataFrame:
        if scope is None:
            flagged = tables[table_name].withColumn(flag_col, lit(False))
        else:
            flagged = with_derived_columns(
                tables, policies, table_name, lambda p: {flag_col: scope.condition(p)}
            )
        row_struct = when(should_compare, whole_row(tables[table_name].schema)).alias(
            row_col
        )
        projected = flagged.fillna({flag_col: False}).select(*key, row_struct, flag_col)
        return deduplicate_by_key(projected, policies[table_name])

    # Only purged rows and retained archive copies are compared, so no other row contents are shuffled.
    is_purged = is_true(col("_purged"))
    is_trimmed = is_true(col("_trimmed"))
    joined = flag_deletes(
        live, Scope.before(cutoff), "_live", "_purged", is_purged
    ).join(
        flag_deletes(
            archive,
            Scope.after(cutoff) if trim else None,
            "_archive",
            "_trimmed",
            ~is_trimmed,
        ),
        key,
        "full",
    )
    live_row = col("_live")
    archive_row = col("_archive")
    retained_in_live = is_true(~col("_purged"))
    retained_in_archive = is_true(~col("_trimmed"))
    risk = when(~retained_in_live & ~retained_in_archive, "lost")
    risk = risk.when(is_purged & ~live_row.eqNullSafe(archive_row), "stale")
    cause = (
        when(is_purged & is_trimmed, "both").when(is_purged, "purge").otherwise("trim")
    )
    return joined.filter(risk.isNotNull()).select(
        *key, risk.alias("risk"), cause.alias("cause")
    )


def verify_archived_hierarchies(
    live: Tables, archive: Tables, policies: Policies, parent: str, scope: Scope
) -> DataFrame:
    """Check whether each parent in `scope` and all its descendants are archived unchanged.

    Columns: the parent's key, its own `verdict`, its `child_rows` at any depth, the
    `unverified_children` among them, and `verified` for the entire hierarchy.
    """
    key = list(policies[parent].key)
    parent_key_cols = {f"_owner_{column}": col(column) for column in key}
    scoped_tables = {**live, parent: select_slice(live, policies, parent, scope)}

    def verify_table(table_name: str) -> DataFrame:
        df = with_derived_columns(
            scoped_tables,
            policies,
            table_name,
            lambda policy: parent_key_cols,
            orphans=False,
        )
        archived = deduplicate_by_key(archive[table_name], policies[table_name])
        compared = with_copy_verdict(
            df.dropna(subset=[*parent_key_cols]), archived, policies[table_name].key
        )
        return compared.select(
            *parent_key_cols, VERDICT, lit(table_name == parent).alias("_is_parent")
        )

    is_parent = col("_is_parent")
    verdict = col(VERDICT)
    parent_verdict = (
        when(bool_or(is_parent & (verdict == MISSING)), MISSING)
        .when(bool_or(is_parent & (verdict == DIFFERS)), DIFFERS)
        .otherwise(SAME)
    )
    return (
        union_all(map(verify_table, policies.family(parent)))
        .groupBy(
            *(col(name).alias(column) for name, column in zip(parent_key_cols, key))
        )
        .agg(
            parent_verdict.alias(VERDICT),
            count_if(~is_parent).alias("child_rows"),
            count_if(~is_parent & (verdict != SAME)).alias("unverified_children"),
            bool_and(verdict == SAME).alias("verified"),
        )
    )


def spot_check(
    df: DataFrame,
    archive: DataFrame,
    policy: TablePolicy,
    per_month: int,
    seed: int = 0,
) -> DataFrame:
    """Compare a reproducible random sample of up to `per_month` rows per month with the archive.

    The sample consists of the rows with the lowest key hashes. Spark applies the `per_month` limit
    within each task before the shuffle, which avoids sorting an entire month.
    Columns: the key, `month_start`, `month_rows` (the month's total row count), and `verdict`.
    """
    key = policy.key
    monthly_keys = df.select(*key, month_start(policy.time).alias("month_start"))
    sample_window = Window.partitionBy("month_start").orderBy(
        xxhash64(lit(seed), *key), *key
    )
    sampled_keys = monthly_keys.withColumn(
        "_draw", row_number().over(sample_window)
    ).filter(f"_draw <= {per_month}")
    month_counts = monthly_keys.groupBy("month_start").agg(
        count("*").alias("month_rows")
    )
    sample = materialize(sampled_keys.drop("_draw").join(month_counts, "month_start"))
    archive_sample = matching(archive, sample.select(*key))
    compared = with_copy_verdict(
        join_lookup(df, sample, key, "inner"), archive_sample, key
    )
    return compared.select(*key, "month_start", "month_rows", VERDICT)
