"""Exact substring deduplication of a corpus using suffix arrays.

A global suffix array would have to fit on one machine, so the corpus is partitioned into many small
collections such that identical windows of `min_bytes` always land in the same collection:

1. A window's *anchor* is its minimizer, the minimum hash of its shorter substrings. Identical windows
   have the same anchor and adjacent windows usually do, so a text splits into overlapping *pieces*, one
   per anchor. A piece with a unique anchor cannot contain a repeat, which prunes most of the corpus.
2. Pieces are deduplicated and counted, so a passage found in a million documents is sorted only once.
3. The distinct pieces of an anchor form one collection for `bwt.suffix_array`. A window is repeated if
   its suffix shares a prefix of `min_bytes` with an adjacent suffix, or if its piece has duplicates.
4. A skewed anchor with too many distinct pieces (e.g. inside a short line common to many documents) is
   split recursively using longer anchors, up to the full window length.

There is no sampling or truncation. Pieces are treated as duplicates if their 128-bit hashes match.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    inline,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from coldshelf.llm.arrays import between, let
from coldshelf.llm.batches import (
    Batches,
    as_bytes,
    flatten_binary,
    map_batches,
    map_groups,
    offsets_in_runs,
    run_starts,
    iter_chunk_ranges,
)
from coldshelf.llm.bwt import suffix_array
from coldshelf.llm.tables import (
    document_key,
    hint_shuffle_hash,
    stored,
    materialize_and_clean_up,
    materialize_with_metrics,
)
from coldshelf.operators.joins import join_lookup

MIN_BYTES = 200
MAX_COLLECTION = 2048

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFF)

# Chunk sizes for hashing, splitting and sorting. The hash and sort chunks are sized to fit the CPU cache.
_HASHED_BYTES = 1 << 15
_CUT_BYTES = 4 << 20
_SORTED_PIECES = 512


def _anchor_changes(data: np.ndarray, min_bytes: int, anchor_bytes: int) -> np.ndarray:
    """Return a three-row array of the window offset, anchor position and hash at each anchor change.

    Each pass doubles the width covered by the hash or the sliding minimum. Ties go to the leftmost hash.
    """
    hashes = data.astype(np.uint64) + _HASH_MULTIPLIER
    width = 1
    while width < anchor_bytes:
        step = min(width, anchor_bytes - width)
        mixed = hashes[:-step] * _HASH_MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
        hashes = np.add(mixed, hashes[step:], out=mixed)
        width = width + step
    hashes *= _HASH_MULTIPLIER
    minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    num_candidates = min_bytes - anchor_bytes + 1
    while width < num_candidates:
        step = min(width, num_candidates - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step
    windows = run_starts(minimizers)
    positions = (minimizers[windows] & _POSITION_MASK).astype(np.int64)
    return np.stack([windows, positions, hashes[positions].view(np.int64)])


def _piece_bounds(
    data: np.ndarray, bounds: np.ndarray, min_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return each piece's source string index, start and end offsets in `data`, and anchor."""
    blocks = [
        _anchor_changes(
            data[offset : offset + _HASHED_BYTES + min_bytes - 1],
            min_bytes,
            anchor_bytes,
        )
        + [[offset], [offset], [0]]
        for offset in range(0, len(data) - min_bytes + 1, _HASHED_BYTES)
    ]
    changes = np.hstack([np.empty((3, 0), np.int64), *blocks])
    windows, _, anchors = changes[:, run_starts(changes[1])]
    starts = np.union1d(windows, bounds[bounds + min_bytes <= len(data)])
    string_idx = np.searchsorted(bounds, starts, "right") - 1
    anchors = anchors[np.searchsorted(windows, starts, "right") - 1]

    # In periodic text, the anchor position changes every period but its hash does not. One split is enough
    # to detect the duplicate anchor; further splits only limit the piece length.
    splits = run_starts(string_idx, anchors)
    splits = np.union1d(splits, np.minimum(splits + 1, len(starts) - 1))
    string_idx = string_idx[splits]
    starts = starts[splits]
    anchors = anchors[splits]
    stops = np.minimum(
        starts + np.diff(starts, append=len(data)),
        bounds[string_idx + 1] - min_bytes + 1,
    )
    max_windows = min_bytes - anchor_bytes + 1
    piece_counts = -(-np.maximum(stops - starts, 0) // max_windows)
    starts = (
        np.repeat(starts, piece_counts) + offsets_in_runs(piece_counts) * max_windows
    )
    ends = (
        np.minimum(starts + max_windows, np.repeat(stops, piece_counts)) + min_bytes - 1
    )
    return (
        np.repeat(string_idx, piece_counts),
        starts,
        ends,
        np.repeat(anchors, piece_counts),
    )


def _split_into_pieces(batches: Batches, min_bytes: int, anchor_bytes: int) -> Batches:
    for batch in batches:
        for start, end in iter_chunk_ranges(
            flatten_binary(batch["bytes"])[1], _CUT_BYTES
        ):
            strings = batch[start:end]
            data, bounds = flatten_binary(strings["bytes"])
            string_idx, starts, ends, anchors = _piece_bounds(
                data, bounds, min_bytes, anchor_bytes
            )
            pieces = map(
                memoryview(data).__getitem__, map(slice, starts.tolist(), ends.tolist())
            )
            yield pa.record_batch(
                {
                    "key": strings["key"].take(string_idx),
                    "copies": strings["copies"].take(string_idx),
                    "start": (starts - bounds[string_idx]).astype(np.int32),
                    "size": (ends - starts).astype(np.int32),
                    "anchor": anchors.view(np.int64),
                    "digest": pa.array(
                        list(map(xxhash.xxh3_128_digest, pieces)), pa.binary()
                    ),
                }
            )


def _find_repeats_in_collections(
    pieces: pa.RecordBatch, groups: np.ndarray, min_bytes: int
) -> Batches:
    """Yield the repeated ranges of each piece. Small collections are batched into one suffix array."""
    for start, end in iter_chunk_ranges(groups, _SORTED_PIECES):
        collection = pieces[groups[start] : groups[end]]
        data, bounds = flatten_binary(collection["bytes"])
        suffixes = suffix_array(data, bounds, min_bytes)
        positions = bounds[suffixes.string] + suffixes.start
        is_repeated = suffixes.common == min_bytes
        is_repeated[:-1] |= is_repeated[1:]
        is_window = positions + min_bytes <= bounds[suffixes.string + 1]
        is_repeated |= (
            is_window & (collection["copies"].to_numpy() > 1)[suffixes.string]
        )

        positions = np.sort(positions[is_repeated])
        piece_idx = np.searchsorted(bounds, positions, "right") - 1
        runs = run_starts(piece_idx, positions - np.arange(len(positions)))
        starts = positions[runs] - bounds[piece_idx[runs]]
        yield pa.record_batch(
            {
                "key": collection["key"].take(piece_idx[runs]),
                "start": starts.astype(np.int32),
                "end": (
                    starts + np.diff(runs, append=len(positions)) + min_bytes - 1
                ).astype(np.int32),
            }
        )


def _find_candidate_pieces(
    strings: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Return the locations of pieces whose anchor occurs more than once."""
    key_type = strings.schema["key"].dataType.simpleString()
    pieces = stored(
        map_batches(
            strings.select("key", "copies", "bytes"),
            partial(_split_into_pieces, min_bytes=min_bytes, anchor_bytes=anchor_bytes),
            f"key {key_type}, copies long, start int, size int, anchor long, digest binary",
        )
    )
    repeated_anchors = (
        pieces.groupBy("anchor")
        .agg(F.sum("copies").alias("n"))
        .filter("n > 1")
        .select("anchor")
    )
    return join_lookup(pieces, repeated_anchors, ["anchor"], "left_semi")


def _deduplicate_pieces(
    pieces: DataFrame, max_collection: int
) -> tuple[DataFrame, bool]:
    """Return one location and a `copies` count per distinct piece, and whether any collection is oversized.

    `unsettled` flags anchors with a piece that occurs only once, which requires a suffix sort to check.
    """
    location = F.min(struct("key", "start", "size")).alias("place")
    distinct_pieces = stored(
        pieces.groupBy("anchor", "digest").agg(
            F.sum("copies").alias("copies"), location
        )
    )
    anchor_flags = distinct_pieces.groupBy("anchor").agg(
        (F.min("copies") == 1).alias("unsettled"),
        (count("*") > max_collection).alias("crowded"),
    )
    distinct_pieces, metrics = materialize_with_metrics(
        join_lookup(distinct_pieces, anchor_flags, ["anchor"], "left"),
        crowded=count_if(col("unsettled") & col("crowded")),
    )
    return distinct_pieces, metrics["crowded"] > 0


def _with_piece_bytes(distinct_pieces: DataFrame, strings: DataFrame) -> DataFrame:
    """Extract each piece's bytes from its source string, using the piece's digest as the new `key`."""
    piece = struct("digest", "copies", "anchor", "crowded", "place.start", "place.size")
    pieces_by_key = distinct_pieces.groupBy(col("place.key").alias("key")).agg(
        collect_list(piece).alias("pieces")
    )

    def extract_piece(piece: Column) -> Column:
        content = between(col("bytes"), piece.start, piece.start + piece.size).alias(
            "bytes"
        )
        fields = (piece[name].alias(name) for name in ("copies", "anchor", "crowded"))
        return struct(piece.digest.alias("key"), content, *fields)

    return (
        strings.join(hint_shuffle_hash(pieces_by_key), "key")
        .select(inline(transform("pieces", extract_piece)))
        .distinct()
    )


def _find_repeated_ranges(
    strings: DataFrame, min_bytes: int, anchor_bytes: int, max_collection: int
) -> DataFrame:
    """Return ranges (`key`, `start`, `end`) of repeated windows in `strings` (`key`, `bytes`, `copies`)."""
    pieces = materialize_and_clean_up(
        strings.sparkSession,
        partial(_find_candidate_pieces, strings, min_bytes, anchor_bytes),
    )
    distinct_pieces, has_oversized = _deduplicate_pieces(pieces, max_collection)
    repeats = distinct_pieces.filter("NOT unsettled").selectExpr(
        "digest AS key", "0 AS start", "place.size AS end"
    )
    collections = _with_piece_bytes(distinct_pieces.filter("unsettled"), strings)
    if has_oversized and anchor_bytes < min_bytes:
        collections = stored(collections)
        next_anchor_bytes = min_bytes - (min_bytes - anchor_bytes) // 4
        repeats = repeats.union(
            _find_repeated_ranges(
                collections.filter("crowded"),
                min_bytes,
                next_anchor_bytes,
                max_collection,
            )
        )
        collections = collections.filter("NOT crowded")
    detect_repeats = partial(_find_repeats_in_collections, min_bytes=min_bytes)
    repeats = repeats.union(
        stored(
            map_groups(
                collections,
                ["anchor"],
                detect_repeats,
                "key binary, start int, end int",
            )
        )
    )
    piece_ranges = repeats.selectExpr("key AS digest", "start AS first", "end AS last")
    return join_lookup(pieces, piece_ranges, ["digest"], "inner").selectExpr(
        "key", "start + first AS start", "start + last AS end"
    )


def _merged(ranges: Column) -> Column:
    """Merge overlapping or adjacent ranges. Both starts and ends must be in ascending order."""
    first_ranges = F.filter(
        ranges, lambda span, i: coalesce(get(ranges, i - 1).end < span.start, lit(True))
    )
    last_ranges = F.filter(
        ranges, lambda span, i: coalesce(get(ranges, i + 1).start > span.end, lit(True))
    )
    return zip_with(
        first_ranges,
        last_ranges,
        lambda a, b: struct(a.start.alias("start"), b.end.alias("end")),
    )


def _with_repeated_spans(
    documents: DataFrame, min_bytes: int, max_collection: int
) -> DataFrame:
    """Return each document as a `row` struct alongside its repeated `spans`."""
    if not 1 <= min_bytes <= _HASHED_BYTES:
        raise ValueError(f"min_bytes must be from 1 to {_HASHED_BYTES}")
    key = document_key().alias("key")
    strings = documents.select(
        key, as_bytes("text").alias("bytes"), lit(1).cast("long").alias("copies")
    )

    def compute_merged_spans() -> DataFrame:
        ranges = _find_repeated_ranges(
            strings, min_bytes, -(-min_bytes // 3), max_collection
        )
        sorted_ranges = sort_array(collect_set(struct("start", "end")))
        return ranges.groupBy("key").agg(let(sorted_ranges, _merged).alias("spans"))

    spans = materialize_and_clean_up(documents.sparkSession, compute_merged_spans)
    keyed_docs = documents.select(key, struct("*").alias("row"))
    return keyed_docs.join(hint_shuffle_hash(spans), "key", "left").select(
        "row", coalesce("spans", array()).alias("spans")
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes of `data` outside `spans`, which must be sorted."""

    def concat_remaining(data: Column) -> Column:
        starts = concat(array(lit(0)), spans.end)
        ends = concat(spans.start, array(length(data)))
        return concat_ws(
            "",
            zip_with(
                starts,
                ends,
                lambda start, end: between(data, start, end).cast("string"),
            ),
        )

    return let(data, concat_remaining).cast("binary")


def _expand_to_char_boundaries(data: Column, spans: Column) -> Column:
    """Expand spans that start or end inside a multi-byte UTF-8 character."""

    def find_boundary(position: Column, step: int) -> Column:
        candidates = (position + step * distance for distance in range(4))
        boundaries = (
            when(~between(data, offset, offset + 1).between(b"\x80", b"\xbf"), offset)
            for offset in candidates
        )
        return coalesce(*boundaries, position)

    return transform(
        spans,
        lambda span: struct(
            find_boundary(span.start, -1).alias("start"),
            find_boundary(span.end, 1).alias("end"),
        ),
    )


def find_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_collection: int = MAX_COLLECTION,
) -> DataFrame:
    """Return the repeated spans and remaining bytes for each row of `documents` (`doc_id`, `text`).

    A byte is repeated if it is in a substring of `min_bytes` UTF-8 bytes that also occurs at another
    position, in the same text or a different one. All occurrences are flagged, including the first, so
    no tie-breaking is needed. Null text is treated as empty, and texts are never truncated. Every row
    counts as an occurrence, including duplicate rows and rows with a null id. Other columns are ignored.
    Empty input produces empty output.

    Args:
        max_collection: Maximum distinct pieces per anchor before it is split. Does not affect the result.

    Returns:
        `doc_id`; `spans`, the maximal repeated ranges as `start` and `end` byte offsets; and `kept`, the
        remaining bytes, which may begin or end inside a character.
    """
    return _with_repeated_spans(
        documents.select("doc_id", "text"), min_bytes, max_collection
    ).select(
        "row.doc_id",
        "spans",
        _remove_spans(as_bytes("row.text"), col("spans")).alias("kept"),
    )


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_collection: int = MAX_COLLECTION,
) -> DataFrame:
    """Remove the spans detected by `find_repeats` from `text`, leaving other columns unchanged.

    A character is removed if any of its bytes is repeated, so the text stays valid. Null text stays null.
    """
    docs_with_spans = _with_repeated_spans(documents, min_bytes, max_collection)
    spans = let(
        as_bytes("row.text"),
        lambda data: _expand_to_char_boundaries(data, col("spans")),
    )
    deduplicated_text = let(
        spans, lambda spans: _remove_spans(as_bytes("row.text"), spans)
    ).cast("string")
    text = when(size("spans") > 0, deduplicated_text).otherwise(col("row.text"))
    return docs_with_spans.select(
        col("row").withField("text", text).alias("row")
    ).select("row.*")
