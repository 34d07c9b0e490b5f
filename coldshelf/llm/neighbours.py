"""Approximate nearest neighbour search by cosine similarity, using a forest of random-projection trees.

The hyperplanes, fitted on a bounded sample, are the only part of the index that is broadcast. Each vector
is routed to its leaf in every tree, each query to its highest-priority leaves, and the vectors in each
leaf are ranked exactly. The number of leaves to probe depends on the data, so it is tuned: a brute-force
search over a sample of queries provides ground truth, and the smallest budget that reaches the target
recall is used. Duplicate vectors are capped first to avoid a quadratic number of comparisons.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from coldshelf.llm.batches import (
    Batches,
    map_batches,
    map_groups,
    offsets_in_runs,
    run_starts,
)
from coldshelf.llm.forest import Forest
from coldshelf.llm.tables import stored, materialize_with_metrics
from coldshelf.operators.joins import join_lookup
from coldshelf.session import create_literal_df

_MATCH = np.dtype([("query_id", np.int64), ("vec_id", np.int64), ("score", np.float64)])
_MATCHES = "query_id long, vec_id long, score double"

# Rounding in matrix products varies by position, so they only select candidates, within this tolerance.
_ROUNDING = 1e-12
_HELD_VALUES = 1 << 20


@dataclass(frozen=True)
class SearchSettings:
    """Settings for building and searching the forest.

    Attributes:
        leaf_size: Target average number of vectors per leaf. Determines the tree depth.
        sample_values: Maximum size (vectors times dimensions) of the sample used to fit the trees.
        recall: Target recall, measured on a sample of `trial_queries` queries.
        task_rows: Leaves with more vectors or queries than this are split across tasks. Does not affect
            the result.
    """

    trees: int = 8
    leaf_size: int = 256
    sample_values: int = 1 << 22
    recall: float = 0.97
    trial_queries: int = 256
    task_rows: int = 4096
    seed: int = 0


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return vectors.filter(is_valid).select(col("vec_id").cast("long"), "embedding")


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the k + 1 smallest ids for each distinct embedding.

    Search results are unaffected: duplicates tie, ties go to the smaller id, and a query excludes only
    its own id. Spark also applies the limit before the shuffle, so no task receives all the duplicates.
    """
    rank = row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (
        vectors.distinct()
        .withColumn("place", rank)
        .filter(col("place") <= k + 1)
        .drop("place")
    )


def _to_scaled_matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Convert embeddings to a float64 matrix, scaling each row by a power of two.

    The scaling is exact and keeps squared values within floating-point range.
    """
    values = np.asarray(pc.list_flatten(rows["embedding"]), np.float64).reshape(
        len(rows), -1
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _sample_vectors(vectors: DataFrame, count: int, size: int) -> pa.Table:
    """Sample up to `size` vectors with the lowest id hashes. `count` is the input row count."""
    unit_hash = xxhash64("vec_id") / 2.0**64 + 0.5
    sample = (
        vectors.filter(unit_hash <= 2 * size / max(count, 1))
        .orderBy(unit_hash)
        .limit(size)
        .toArrow()
    )
    return sample if len(sample) else vectors.limit(size).toArrow()


def _top_k_matches(matches: np.ndarray, k: int) -> np.ndarray:
    """Return the top k distinct matches for each query."""
    matches = matches[
        np.lexsort((-matches["score"], matches["vec_id"], matches["query_id"]))
    ]
    matches = matches[run_starts(matches["query_id"], matches["vec_id"])]
    matches = matches[np.lexsort((-matches["score"], matches["query_id"]))]
    return matches[
        offsets_in_runs(np.diff(run_starts(matches["query_id"]), append=len(matches)))
        < k
    ]


def _exact_knn(
    queries: pa.RecordBatch | pa.Table, vectors: pa.RecordBatch, k: int
) -> np.ndarray:
    """Find each query's exact k nearest neighbours, excluding vectors with the query's own id."""
    query_ids = queries["vec_id"].to_numpy()
    query_matrix = _to_scaled_matrix(queries)
    vec_ids = vectors["vec_id"].to_numpy()
    vec_matrix = _to_scaled_matrix(vectors)
    query_norms = np.linalg.norm(query_matrix, axis=1)
    vec_norms = np.linalg.norm(vec_matrix, axis=1)
    num_candidates = min(k + len(vec_ids) - len(np.unique(vec_ids)), len(vec_ids))
    matches = []
    for block in np.array_split(
        np.arange(len(query_matrix)),
        len(query_matrix) * len(vec_matrix) // _HELD_VALUES + 1,
    ):
        approx_scores = (
            query_matrix[block] @ vec_matrix.T / np.outer(query_norms[block], vec_norms)
        )
        approx_scores[query_ids[block, None] == vec_ids] = -np.inf
        threshold = (
            np.partition(approx_scores, -num_candidates, axis=1)[:, [-num_candidates]]
            - _ROUNDING
        )
        candidates = np.argwhere(
            (approx_scores >= threshold) & np.isfinite(approx_scores)
        )
        for pairs in np.array_split(
            candidates, len(candidates) * vec_matrix.shape[1] // _HELD_VALUES + 1
        ):
            query_idx = block[pairs[:, 0]]
            vec_idx = pairs[:, 1]
            scores = (query_matrix[query_idx] * vec_matrix[vec_idx]).sum(axis=1) / (
                query_norms[query_idx] * vec_norms[vec_idx]
            )
            matches.append(
                _top_k_matches(
                    np.rec.fromarrays(
                        [query_ids[query_idx], vec_ids[vec_idx], scores], _MATCH
                    ),
                    k,
                )
            )
    return np.concatenate(matches)


def _to_record_batch(matches: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {name: np.ascontiguousarray(matches[name]) for name in _MATCH.names}
    )


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    deduplicated = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    ranked = deduplicated.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _place(batches: Batches, forest: Broadcast) -> Batches:
    for batch in filter(len, batches):
        leaves = forest.value.leaves_of(_l2_normalise(_to_scaled_matrix(batch)))
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * leaves.shape[1]
        yield batch.append_column(
            "leaves", pa.ListArray.from_arrays(offsets, leaves.ravel())
        )


def _probe_leaves(batches: Batches, forest: Broadcast, budget: int) -> Batches:
    chunk_size = max(_HELD_VALUES // budget, 1)
    for batch in batches:
        for queries in (
            batch[start : start + chunk_size]
            for start in range(0, len(batch), chunk_size)
        ):
            leaves = [
                list(islice(forest.value.search(query), budget))
                for query in _l2_normalise(_to_scaled_matrix(queries))
            ]
            yield queries.append_column(
                "leaves", pa.array(leaves, pa.list_(pa.int64()))
            )


def _scan(batches: Batches, queries: Broadcast, k: int) -> Batches:
    matches = np.empty(0, _MATCH)
    for batch in filter(len, batches):
        matches = _top_k_matches(
            np.concatenate([matches, _exact_knn(queries.value, batch, k)]), k
        )
    yield _to_record_batch(matches)


def _rerank(cells: pa.RecordBatch, bounds: np.ndarray, k: int) -> Batches:
    matches = [np.empty(0, _MATCH)]
    for cell in (cells[start:end] for start, end in pairwise(bounds)):
        queries = cell.filter(cell["asks"])
        vectors = cell.filter(pc.invert(cell["asks"]))
        if len(queries) and len(vectors):
            matches.append(_exact_knn(queries, vectors, k))
    yield _to_record_batch(_top_k_matches(np.concatenate(matches), k))


def _tune_leaf_budget(
    forest: Forest, indexed: DataFrame, trial_queries: pa.Table, k: int, recall: float
) -> int:
    """Return the fewest leaves to probe per query for the trial queries to reach the target recall."""
    scan = partial(
        _scan, queries=indexed.sparkSession.sparkContext.broadcast(trial_queries), k=k
    )
    ground_truth = _rank_matches(map_batches(indexed.drop("leaves"), scan, _MATCHES), k)
    neighbour_leaves = (
        indexed.join(broadcast(ground_truth), "vec_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("leaves"))
    )
    neighbours = neighbour_leaves.collect()
    neighbours_by_probe = defaultdict(list)
    for neighbour_idx, (query_id, _, leaves) in enumerate(neighbours):
        for leaf in leaves:
            neighbours_by_probe[query_id, leaf].append(neighbour_idx)
    query_ids = trial_queries["vec_id"].to_pylist()
    retrieved = set()
    budget = 0
    for budget, leaves in enumerate(
        zip(*map(forest.search, _l2_normalise(_to_scaled_matrix(trial_queries)))), 1
    ):
        retrieved.update(
            *(neighbours_by_probe.get(probe, ()) for probe in zip(query_ids, leaves))
        )
        if budget >= forest.trees and len(retrieved) >= recall * len(neighbours):
            break
    return budget


def _assign_grid_cells(
    indexed: DataFrame, probes: DataFrame, task_rows: int
) -> DataFrame:
    """Assign vectors and queries to grid cells within each `leaf`.

    An oversized leaf is split into several cells, with each vector-query pair in exactly one of them.
    """
    combined = indexed.withColumn("asks", lit(False)).unionByName(
        probes.withColumn("asks", lit(True))
    )
    entries = combined.select(
        "vec_id", "embedding", "asks", explode("leaves").alias("leaf")
    )
    is_query = col("asks")
    grids = entries.groupBy("leaf").agg(
        ceil(count_if(~is_query) / task_rows).alias("rows"),
        ceil(count_if(is_query) / task_rows).alias("columns"),
    )
    entries = join_lookup(
        entries, stored(grids.filter("rows > 0 AND columns > 0")), ["leaf"], "inner"
    )
    bucket = pmod(
        xxhash64("vec_id"), when(is_query, col("columns")).otherwise(col("rows"))
    )
    replicas = sequence(
        lit(0), when(is_query, col("rows")).otherwise(col("columns")) - 1
    )
    cells = transform(
        replicas,
        lambda replica: when(is_query, replica * col("columns") + bucket).otherwise(
            bucket * col("columns") + replica
        ),
    )
    return entries.select(
        "vec_id", "embedding", "asks", "leaf", explode(cells).alias("cell")
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find each query's approximate k nearest `vectors`. Both inputs have `vec_id` and `embedding`.

    A query never matches its own id, and matches all other vectors if there are fewer than k. Ties go to
    the smaller id. Rows are dropped if their id or vector is null, or if the vector is all zeros, contains
    a null or non-finite value, or does not have the most common dimension. Rows that share an id are
    deduplicated, keeping the best score. Other columns are ignored; if either input is empty, so is the result.

    Returns:
        `query_id`, `rank` (1-based), `vec_id`, and `score`: the exact cosine similarity, in double precision.
    """
    spark, vectors = vectors.sparkSession, _filter_valid_vectors(vectors)
    dim_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
    dim, _ = dim_counts.orderBy(desc("count"), "length").first() or (0, 0)
    vectors, queries = (
        df.filter(F.size("embedding") == dim)
        for df in (vectors, _filter_valid_vectors(queries))
    )
    trial_queries = _sample_vectors(queries, queries.count(), settings.trial_queries)
    if not len(trial_queries):
        return _rank_matches(create_literal_df(spark, [], _MATCHES), k)

    vectors, metrics = materialize_with_metrics(
        _limit_duplicate_vectors(vectors, k), rows=F.count("*")
    )
    num_vectors = metrics["rows"]
    sample = _sample_vectors(
        vectors, num_vectors, max(settings.sample_values // dim, 1)
    )
    depth = max(num_vectors // max(settings.leaf_size, 2 * k) - 1, 0).bit_length()
    forest = Forest.fit(
        _l2_normalise(_to_scaled_matrix(sample)), settings.trees, depth, settings.seed
    )
    forest_bc = spark.sparkContext.broadcast(forest)

    def with_leaves(rows: DataFrame, batch_fn: partial) -> DataFrame:
        schema = rows.withColumn("leaves", lit(None).cast("array<long>")).schema
        return stored(map_batches(rows, batch_fn, schema))

    indexed = with_leaves(vectors, partial(_place, forest=forest_bc))
    budget = _tune_leaf_budget(forest, indexed, trial_queries, k, settings.recall)
    probes = with_leaves(
        queries, partial(_probe_leaves, forest=forest_bc, budget=budget)
    )
    cells = _assign_grid_cells(indexed, probes, settings.task_rows)
    return _rank_matches(
        map_groups(cells, ["leaf", "cell"], partial(_rerank, k=k), _MATCHES), k
    )
