"""Column-wise suffix array construction for a collection of short strings.

Implements the algorithm of Bauer, Cox and Rosone (2013), with the longest common prefix (LCP)
extension of Cox, Garofalo, Rosone and Sciortino (2016). Each step inserts one more suffix of every
string into the collection's Burrows-Wheeler transform (BWT). Between steps, only one position per
string is in memory: the BWT and LCP array are stored in two spill files, which each step reads and
rewrites sequentially. Running time is quadratic in string length, so long texts must be split first.
"""

from __future__ import annotations

import os
import tempfile
from typing import BinaryIO, NamedTuple

import numpy as np

_TERMINATOR = 256


class SuffixArray(NamedTuple):
    """All suffixes in sorted order, including empty suffixes."""

    string: np.ndarray
    start: np.ndarray
    common: np.ndarray


def _open_spill_file() -> BinaryIO:
    """Open an anonymous file in the executor's spill directory. It is private to this task attempt."""
    spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").partition(",")[0]
    return tempfile.TemporaryFile(dir=spill_dir or None)


def _rewrite(file: BinaryIO, values: np.ndarray) -> None:
    file.seek(0)
    file.write(values)


def _read_spill_file(file: BinaryIO, size: int, dtype: np.dtype) -> np.ndarray:
    values = np.empty(size, dtype)
    file.seek(0)
    file.readinto(values)
    return values


def _range_minima(
    values: np.ndarray, starts: np.ndarray, inclusive_ends: np.ndarray
) -> np.ndarray:
    # `reduceat` also reduces the gaps between ranges. Descending order makes those gaps empty.
    descending = np.argsort(-starts)
    indices = np.column_stack([starts[descending], inclusive_ends[descending]]).ravel()
    minima = values[inclusive_ends]
    minima[descending] = np.minimum(
        minima[descending], np.minimum.reduceat(values, indices)[::2]
    )
    return minima


def _extend_suffixes(
    bwt: np.ndarray, lcp: np.ndarray, rows: np.ndarray, max_lcp: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extend the suffix in each of `rows` by prepending its BWT symbol.

    Returns each new suffix's rank among the non-empty suffixes, the ranks whose predecessor changed,
    and their new LCP values. For two suffixes with the same first symbol, the LCP is one more than
    that of their tails, which is the range minimum of the LCP array between the tails' rows.
    """
    tail_rows = np.argsort(bwt, kind="stable")
    is_extended = np.zeros(len(bwt), bool)
    is_extended[rows] = True
    inserted_ranks = np.flatnonzero(is_extended.take(tail_rows, mode="clip"))
    ranks = np.empty_like(rows)
    ranks[np.argsort(rows)] = inserted_ranks[np.argsort(tail_rows[inserted_ranks])]

    changed_ranks = np.concatenate([inserted_ranks, inserted_ranks + 1])
    changed_ranks = changed_ranks[
        (changed_ranks > 0) & (changed_ranks < len(tail_rows))
    ]
    prev = tail_rows[changed_ranks - 1]
    curr = tail_rows[changed_ranks]
    same_symbol = bwt[prev] == bwt[curr]
    new_lcp = np.zeros(len(changed_ranks), lcp.dtype)
    new_lcp[same_symbol] = (
        np.minimum(
            _range_minima(lcp, prev[same_symbol] + 1, curr[same_symbol]), max_lcp - 1
        )
        + 1
    )
    return ranks, changed_ranks, new_lcp


def _expand_by_mask(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    expanded = np.zeros(len(mask), values.dtype)
    expanded[mask] = values
    return expanded


def _locate_suffixes(
    bwt: np.ndarray, terminator_rows: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each row's string index and start offset by traversing each string backwards via LF mapping."""
    symbols = bwt.astype(np.uint16)
    symbols[terminator_rows] = _TERMINATOR
    lf_mapping = np.empty(len(symbols), np.int32)
    lf_mapping[np.argsort(symbols, kind="stable")] = np.arange(len(symbols)) + len(
        lengths
    )
    string_ids = np.empty_like(lf_mapping)
    suffix_starts = np.empty_like(lf_mapping)
    rows = np.arange(len(lengths))
    for suffix_length in range(lengths[0] + 1):
        rows = rows[: np.count_nonzero(lengths >= suffix_length)]
        string_ids[rows], suffix_starts[rows] = (
            np.arange(len(rows)),
            lengths[: len(rows)] - suffix_length,
        )
        rows = lf_mapping[rows]
    return string_ids, suffix_starts


def suffix_array(data: np.ndarray, offsets: np.ndarray, max_lcp: int) -> SuffixArray:
    """Build the suffix array of one or more byte strings in `data`, delimited by `offsets`.

    The result's `common` field is the LCP length of each suffix and its predecessor, capped at
    `max_lcp`. A common prefix never extends past the end of a string.
    """
    length_order = np.argsort(-np.diff(offsets), kind="stable")
    starts = offsets[length_order]
    lengths = np.diff(offsets)[length_order]
    lcp_dtype = np.min_scalar_type(max_lcp)
    rows, size = np.empty(0, np.intp), 0
    with _open_spill_file() as bwt_file, _open_spill_file() as lcp_file:
        for column in range(lengths[0], -1, -1):
            bwt, lcp = _read_spill_file(bwt_file, size, np.uint8), _read_spill_file(
                lcp_file, size, lcp_dtype
            )
            ranks, changed_ranks, new_lcp = _extend_suffixes(bwt, lcp, rows, max_lcp)
            # Strings that end at this column add their empty suffixes, which sort first.
            num_active = np.count_nonzero(lengths >= column)
            rows = np.concatenate(
                [ranks + num_active, np.arange(len(rows), num_active)]
            )
            size += num_active
            is_existing = np.ones(size, bool)
            is_existing[rows] = False
            bwt, lcp = _expand_by_mask(bwt, is_existing), _expand_by_mask(
                lcp, is_existing
            )
            lcp[changed_ranks + num_active] = new_lcp
            if column:
                bwt[rows] = data[starts[:num_active] + column - 1]
                _rewrite(bwt_file, bwt)
                _rewrite(lcp_file, lcp)
    string_ids, suffix_starts = _locate_suffixes(bwt, rows, lengths)
    return SuffixArray(length_order[string_ids], suffix_starts, lcp)
