"""Traverse parent-child hierarchies in a self-referencing table, to any depth.

The input has a unique `id` and a `parent`, which may be null, dangling, a self-reference or part of
a cycle. Every operator uses pointer jumping: each iteration replaces a row's pointer with its
target's pointer, doubling the jump distance, so a chain of length n takes about log2(n) iterations.
Only linked rows are processed, and each iteration is written to the shared checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)

from coldshelf.functions.rows import is_true
from coldshelf.operators.joins import join_lookup, matching
from coldshelf.operators.unions import union_all
from coldshelf.scratch import materialize, materialize_with_totals


def _join_pointer_target(
    df: DataFrame, state: DataFrame, how: str, pointer_col: str = "up"
) -> DataFrame:
    """Join each row to the `state` row it points to, added as a `target` struct."""
    targets = state.select(col("id").alias(pointer_col), struct("*").alias("target"))
    return join_lookup(df, targets, [pointer_col], how)


def _parent_edges(nodes: DataFrame) -> DataFrame:
    return nodes.filter("parent != id").selectExpr("id", "parent AS up")


def find_descendants(nodes: DataFrame) -> DataFrame:
    """Return `id`, `depth` and `root_id` for the `marked` rows and all their descendants.

    The root is the nearest marked ancestor, and the depth is the number of edges to it.
    """
    marked = nodes.filter("marked")
    roots = marked.selectExpr("id AS up", "true AS found")
    state = join_lookup(
        _parent_edges(nodes.filter(~is_true(col("marked")))), roots, ["up"], "left"
    )
    state = state.selectExpr("id", "up", "1 AS depth", "found IS NOT NULL AS found")
    prev_found = 0
    while True:
        state, totals = materialize_with_totals(
            state, rows=count("*"), found=count_if("found")
        )
        # Depths are contiguous, so the search is complete once an iteration finds no new rows.
        if totals["found"] in (prev_found, totals["rows"]):
            break
        prev_found = totals["found"]
        advanced = _join_pointer_target(
            state.filter("NOT found"), state, "inner"
        ).selectExpr("id", "target.up", "depth + target.depth AS depth", "target.found")
        state = state.filter("found").unionByName(advanced)
    descendants = state.filter("found").selectExpr("id", "depth", "up AS root_id")
    return marked.selectExpr("id", "0 AS depth", "id AS root_id").unionByName(
        descendants
    )


def find_ancestors(nodes: DataFrame) -> DataFrame:
    """Return the `id` of each `marked` row and ancestor, with the minimum `hops` from a marked row."""
    marked = nodes.filter("marked")
    unmarked = nodes.filter(~is_true(col("marked")))
    state_parts = [
        _parent_edges(unmarked),
        _parent_edges(marked).selectExpr("up AS id", "1 AS hops"),
    ]
    prev_reached, jump_distance = 0, 1
    while True:
        merged = (
            union_all(state_parts)
            .groupBy("id")
            .agg(F.max("up").alias("up"), F.min("hops").alias("hops"))
        )
        state, totals = materialize_with_totals(
            merged, reached=count("hops"), open=count(when(col("hops") > 0, col("up")))
        )
        if totals["reached"] == prev_reached or not totals["open"]:
            break
        state_parts = [
            _join_pointer_target(state, state, "left").selectExpr(
                "id", "target.up", "hops"
            ),
            state.dropna().selectExpr("up AS id", f"hops + {jump_distance} AS hops"),
        ]
        prev_reached = totals["reached"]
        jump_distance = jump_distance * 2
    ancestors = join_lookup(
        unmarked.select("id"), state.select("id", "hops").dropna(), ["id"], "inner"
    )
    return marked.selectExpr("id", "0 AS hops").unionByName(ancestors)


def label_chains(nodes: DataFrame) -> DataFrame:
    """Return each linked row's `id` and a `label` that identifies its chain (connected component).

    With one parent per row, a chain ends either in a root, which is its label, or in a single cycle.
    A cyclic chain is labelled with the minimum id in the cycle, propagated during pointer jumping.
    """
    edges = matching(_parent_edges(nodes), nodes.selectExpr("id AS up"))
    state = edges.selectExpr(
        "*", "up AS parent", "up AS least", "up AS label", "false AS rooted"
    )
    prev_rooted = None
    while True:
        state, totals = materialize_with_totals(
            state, rows=count("*"), rooted=count_if("rooted")
        )
        if totals["rooted"] == totals["rows"] or (
            totals["rooted"] == prev_rooted and _labels_converged(state)
        ):
            break
        prev_rooted = totals["rooted"]
        advanced = _join_pointer_target(
            state.filter("NOT rooted"), state, "left"
        ).selectExpr(
            "id",
            "coalesce(target.up, up) AS up",
            "parent",
            "least(least, target.least) AS least",
            "CASE WHEN NOT target.rooted THEN target.least ELSE coalesce(target.up, up) END AS label",
            "coalesce(target.rooted, true) AS rooted",
        )
        state = state.filter("rooted").unionByName(advanced)
    roots = state.filter("rooted").selectExpr("label AS id", "label").distinct()
    return state.select("id", "label").unionByName(roots)


def _labels_converged(state: DataFrame) -> bool:
    """Return whether every row in a cyclic chain has the same label as its parent."""
    cyclic = state.filter("NOT rooted")
    return (
        _join_pointer_target(cyclic, cyclic, "inner", "parent")
        .filter("label != target.label")
        .isEmpty()
    )


def with_chain_stats(nodes: DataFrame) -> DataFrame:
    """Add each row's chain statistics: `chain_id` (the minimum id), `chain_rows` and `all_marked`."""
    labels = label_chains(nodes)
    members = materialize(
        join_lookup(nodes.select("id", "marked"), labels, ["id"], "inner")
    )
    chain_stats = members.groupBy("label").agg(
        F.min("id").alias("chain_id"),
        count("*").alias("chain_rows"),
        bool_and(is_true(col("marked"))).alias("all_marked"),
    )
    stats_by_id = join_lookup(
        members.select("id", "label"), chain_stats, ["label"], "inner"
    ).drop("label")
    singleton_defaults = {
        "chain_id": col("id"),
        "chain_rows": lit(1),
        "all_marked": is_true(col("marked")),
    }
    return nodes.join(stats_by_id, "id", "left").withColumns(
        {name: coalesce(name, default) for name, default in singleton_defaults.items()}
    )
