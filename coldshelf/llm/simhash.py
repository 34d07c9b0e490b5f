"""Near-duplicate detection using SimHash (Charikar, 2002) and pigeonhole blocking (Manku et al., 2007).

If two fingerprints differ in at most k bits and are split into b blocks, at least b - k blocks match.
Fingerprints are therefore bucketed on every combination of b - k blocks, and Hamming distances are only
computed within a bucket. Exact duplicates share a fingerprint, which is processed once.

Near-duplicates cause bucket skew. An oversized bucket is first split into a chain of small overlapping
tiles, which connects most of it into one large component. Only fingerprints outside that component are
then compared with the whole bucket. Skipped pairs are already connected, so the components are exact.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from coldshelf.llm.batches import Batches, map_binary, map_groups
from coldshelf.llm.components import connected_components, union_components
from coldshelf.llm.tables import (
    document_key,
    hint_shuffle_hash,
    stored,
    materialize_and_clean_up,
    materialize_with_metrics,
)
from coldshelf.operators.joins import join_lookup

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
MAX_BUCKET = 1024

# Computing a distance costs about 1% as much as shuffling a row, so this mean bucket size is acceptable.
_MEAN_BUCKET = 64
_COUNTED_HASHES = 1 << 15
_HELD_LINKS = 1 << 16

_BUCKET = ["mask", "blocks"]


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, len(hashes), _COUNTED_HASHES):
        bits = np.unpackbits(hashes[offset : offset + _COUNTED_HASHES].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(0, np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash as a long: the bits set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
    `shingle_words` words forms a single shingle. Null or blank text has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(value, shingle_words) for value in texts.to_pylist()],
            pa.int64(),
        )

    return map_binary(text, lambda: fingerprint_batch, "long")


def block_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return the key bitmask of each hash table. Larger inputs use more blocks and thus longer keys."""
    num_blocks = max_distance + 1
    while (
        num_blocks < 64
        and 2 ** (64 * (num_blocks - max_distance) / num_blocks) * _MEAN_BUCKET
        < num_fingerprints
    ):
        num_blocks += 1
    boundaries = [1 << 64 * block // num_blocks for block in range(num_blocks + 1)]
    masks = [boundaries[block + 1] - boundaries[block] for block in range(num_blocks)]
    unsigned_masks = [
        sum(combination)
        for combination in combinations(masks, num_blocks - max_distance)
    ]
    return np.array(unsigned_masks, np.uint64).view(np.int64).tolist()


def _explode_buckets(distinct_fingerprints: DataFrame, masks: list[int]) -> DataFrame:
    """Explode each `fingerprint` into one row per bucket it belongs to."""
    entries = distinct_fingerprints.select(
        "fingerprint", explode(lit(masks).cast("array<long>")).alias("mask")
    )
    return entries.withColumn("blocks", col("fingerprint").bitwiseAND(col("mask")))


def _bucket_salt(parts: Column) -> Column:
    """Return a salt in `[0, parts)`. The hash includes the mask, so each hash table is salted differently."""
    return pmod(xxhash64("fingerprint", "mask"), parts)


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
    return joined.withColumn("root", coalesce("root", "fingerprint"))


def _build_adjacent_tiles(entries: DataFrame) -> DataFrame:
    """Assign one `tile` per small bucket, and one per pair of adjacent `parts` of an oversized bucket."""
    parts = col("parts")
    tiles = when(parts.isNull(), array(lit(0))).otherwise(
        array(_bucket_salt(parts), (_bucket_salt(parts) + 1) % parts)
    )
    return entries.select("fingerprint", *_BUCKET, explode(tiles).alias("tile"))


def _build_cross_component_tiles(members: DataFrame, max_bucket: int) -> DataFrame:
    """Build tiles covering every pair in a bucket, except pairs where both have its most common `root`.

    The largest component and the remaining members (outliers) are salted into separate parts. Each
    outlier part shares a tile with every other part.
    """
    bucket_stats = (
        members.groupBy(*_BUCKET, "root")
        .count()
        .groupBy(*_BUCKET)
        .agg(
            F.max(struct("count", "root")).root.alias("main"),
            ceil(F.max("count") / max_bucket).alias("main_parts"),
            ceil((F.sum("count") - F.max("count")) / max_bucket).alias("stray_parts"),
        )
    )
    members = join_lookup(
        members, stored(bucket_stats.filter("stray_parts > 0")), _BUCKET, "inner"
    )
    is_outlier = col("root") != col("main")
    outlier_parts = col("stray_parts")
    parts = outlier_parts + col("main_parts")
    salt = when(is_outlier, _bucket_salt(outlier_parts)).otherwise(
        outlier_parts + _bucket_salt(col("main_parts"))
    )
    other_salts = array_remove(
        sequence(lit(0), when(is_outlier, parts).otherwise(outlier_parts) - 1), salt
    )
    tiles = transform(
        other_salts, lambda other: least(salt, other) * parts + greatest(salt, other)
    )
    return members.select("fingerprint", *_BUCKET, explode(tiles).alias("tile"))


def _verify_candidate_pairs(
    tiles: pa.RecordBatch, bounds: np.ndarray, max_distance: int
) -> Batches:
    """Compute Hamming distances within each tile and yield a spanning forest of the resulting components."""
    fingerprints = tiles["fingerprint"].to_numpy()
    values, nodes = np.unique(fingerprints, return_inverse=True)
    bits = fingerprints.view(np.uint64)
    ends = np.repeat(bounds[1:], np.diff(bounds))
    roots = np.arange(len(values))
    rows = np.arange(len(fingerprints))
    edge_buffer = []
    edge_count = 0
    for offset in range(1, np.diff(bounds).max() + 1):
        rows = rows[rows + offset < ends[rows]]
        matches = rows[
            np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= max_distance
        ]
        edge_buffer.append(nodes[np.stack([matches, matches + offset])])
        edge_count += len(matches)
        if edge_count > _HELD_LINKS or not len(rows):
            roots = union_components(roots, *np.hstack(edge_buffer))
            edge_buffer = []
            edge_count = 0
    has_parent = roots != np.arange(len(values))
    yield pa.record_batch({"node": values[has_parent], "to": values[roots[has_parent]]})


def _cluster_fingerprints(
    entries: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Return the `connected_components` of fingerprints that share a bucket and are within `max_distance`."""

    def find_edges(tiles: DataFrame) -> DataFrame:
        verify = partial(_verify_candidate_pairs, max_distance=max_distance)
        return map_groups(tiles, [*_BUCKET, "tile"], verify, "node long, to long")

    bucket_sizes = entries.groupBy(*_BUCKET).agg(
        ceil(count("*") / max_bucket).alias("parts")
    )
    oversized_buckets, metrics = materialize_with_metrics(
        bucket_sizes.filter("parts > 2"), buckets=count("*")
    )
    entries = join_lookup(entries, oversized_buckets, _BUCKET, "left")
    roots = connected_components(find_edges(_build_adjacent_tiles(entries)))
    if not metrics["buckets"]:
        return roots
    members = stored(_with_roots(entries.dropna(subset="parts"), roots))
    return connected_components(
        find_edges(_build_cross_component_tiles(members, max_bucket)).union(roots)
    )


def _assign_canonical_keys(
    documents: DataFrame, shingle_words: int, max_distance: int, max_bucket: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `leader`, the key of its cluster's canonical document."""
    if not 0 <= max_distance < 64 or shingle_words < 1:
        raise ValueError(
            "max_distance must be from 0 to 63, and shingle_words positive"
        )
    fingerprints = stored(
        documents.select(
            document_key().alias("key"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    min_key = F.min(struct(col("key.doc_id").isNull().alias("unnamed"), "key")).alias(
        "first"
    )
    distinct_fingerprints, metrics = materialize_with_metrics(
        fingerprints.groupBy("fingerprint").agg(min_key), rows=count("*")
    )

    roots = _cluster_fingerprints(
        _explode_buckets(
            distinct_fingerprints, block_masks(metrics["rows"], max_distance)
        ),
        max_distance,
        max_bucket,
    )
    members = stored(_with_roots(distinct_fingerprints, roots))
    canonical_keys = members.groupBy("root").agg(F.min("first").key.alias("leader"))
    canonical_lookup = join_lookup(members, canonical_keys, ["root"], "left").select(
        "fingerprint", "leader"
    )
    return join_lookup(fingerprints, canonical_lookup, ["fingerprint"], "left")


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Cluster the rows of `documents` (`doc_id`, `text`) whose fingerprints match directly or transitively.

    Texts are never truncated. Null and empty texts have fingerprint 0, which is matched like any other.
    Every row is returned, including duplicate rows and rows with a null id. Other columns are ignored.
    Empty input produces empty output.

    Args:
        max_distance: Maximum Hamming distance at which two fingerprints match.
        max_bucket: Buckets over twice this size are split across tasks. Does not affect the result.

    Returns:
        `doc_id`, `fingerprint` and `component_id`, the cluster's minimum id (null only if all ids are null).
    """
    assignments = _assign_canonical_keys(
        documents, shingle_words, max_distance, max_bucket
    )
    return assignments.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the minimum id in each `find_near_duplicates` cluster, preserving all columns.

    Ties are broken by the lowest text hash. If both id and hash match, an arbitrary row is kept.
    """

    def count_canonical_rows() -> DataFrame:
        assignments = _assign_canonical_keys(
            documents, shingle_words, max_distance, MAX_BUCKET
        )
        return assignments.filter("key = leader").groupBy("key").count()

    canonical_keys = materialize_and_clean_up(
        documents.sparkSession, count_canonical_rows
    )
    # Materialized fields are nullable. Cast the key up front, or the join would shuffle the texts twice.
    key = document_key().cast(canonical_keys.schema["key"].dataType)
    keyed_docs = documents.select(key.alias("key"), struct("*").alias("row"))
    if not canonical_keys.filter("count > 1").isEmpty():
        keyed_docs = keyed_docs.dropDuplicates(["key"])
    return keyed_docs.join(hint_shuffle_hash(canonical_keys), "key").select("row.*")
