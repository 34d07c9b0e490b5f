"""Plan sequence packing from a histogram of chunk lengths (Krell et al., 2021).

The histogram has at most one entry per length, so planning cost is independent of corpus size.
"""

from __future__ import annotations

import bisect
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np


class Pack(NamedTuple):
    """A layout shared by `repeats` sequences: `free` unused tokens and `pieces[length]` chunks per length."""

    free: int
    repeats: int
    pieces: Counter


class Slots(NamedTuple):
    """Positions for the chunks of one length whose rank within that length is in `[first, end)`.

    The slots start at token offset `position` in the concatenation of all sequences. Each sequence holds
    `per_sequence` contiguous slots, and the following slots start at the same offset in the next sequence.
    """

    length: int
    first: int
    end: int
    position: int
    per_sequence: int


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the x >= 0 that minimizes `||matrix @ x - target||`, using the Lawson-Hanson algorithm.

    The solution has at most as many nonzero entries as the matrix has rows, so rounding it adds little error.
    """
    solution = np.zeros(matrix.shape[1])
    passive_set = np.zeros(matrix.shape[1], bool)
    tolerance = 1e-9 * np.abs(target).max(initial=1)
    for _ in range(10 * len(target)):
        gradient = np.where(
            passive_set,
            0,
            (target - matrix[:, passive_set] @ solution[passive_set]) @ matrix,
        )
        if gradient.max(initial=0) <= tolerance:
            break
        passive_set[gradient.argmax()] = True
        while True:
            columns = matrix[:, passive_set]
            current = solution[passive_set]
            optimum = np.linalg.solve(columns.T @ columns, target @ columns)
            if (optimum >= 0).all():
                solution[passive_set] = optimum
                break
            # Step towards the unconstrained optimum until a coefficient reaches 0, then drop its column.
            negative_indices = np.flatnonzero(optimum < 0)
            step_sizes = (
                current[negative_indices] / (current - optimum)[negative_indices]
            )
            current += step_sizes.min() * (optimum - current)
            current[negative_indices[step_sizes.argmin()]] = 0
            solution[passive_set] = np.maximum(current, 0)
            passive_set = solution > 0
    return solution


def _combinations(
    sizes: Sequence[int], total: int, depth: int
) -> Iterator[tuple[int, ...]]:
    """Yield combinations, with replacement, of up to `depth` of the ascending `sizes` that sum to `total`."""
    if total in sizes:
        yield (total,)
    for index, size in enumerate(sizes if depth > 1 else ()):
        if 2 * size <= total:
            yield from (
                (size, *rest)
                for rest in _combinations(sizes[index:], total - size, depth - 1)
            )


def _solve_packs_nnls(
    remaining: Counter, window: int, depth: int, classes: int
) -> list[Pack]:
    """Build the packs in the NNLS solution while chunks are available, updating `remaining` in place.

    Lengths are rounded up into `classes` buckets for the solver. Packs are then filled with exact lengths.
    """
    bucket_width = -(-window // classes)
    buckets: dict[int, list[int]] = {}
    for length in sorted(remaining):
        buckets.setdefault(-(-length // bucket_width), []).append(length)
    combinations = list(_combinations(list(buckets), window // bucket_width, depth))
    row_by_size = {size: index for index, size in enumerate(buckets)}
    matrix = np.zeros((len(buckets), len(combinations)), order="F")
    for column, sizes in enumerate(combinations):
        np.add.at(matrix[:, column], [row_by_size[size] for size in sizes], 1)
    histogram = np.array(
        [sum(remaining[length] for length in lengths) for lengths in buckets.values()],
        float,
    )
    solution = np.rint(non_negative_least_squares(matrix, histogram)).astype(np.int64)

    def select_chunks(sizes: Sequence[int]) -> Counter | None:
        chunks = Counter()
        for size in sizes:
            if not (
                available := [
                    length
                    for length in buckets[size]
                    if remaining[length] > chunks[length]
                ]
            ):
                return None
            chunks[available[-1]] += 1
        return chunks

    packs = []
    for sizes, packs_needed in zip(combinations, solution.tolist()):
        while packs_needed and (chunks := select_chunks(sizes)):
            repeats = min(
                packs_needed,
                *(remaining[length] // count for length, count in chunks.items()),
            )
            remaining.subtract(
                {length: count * repeats for length, count in chunks.items()}
            )
            packs.append(Pack(window - sum(chunks.elements()), repeats, chunks))
            packs_needed -= repeats
    return packs


def _pack_residuals_best_fit(
    packs: Sequence[Pack], remaining: Counter, window: int
) -> list[Pack]:
    """Add each remaining chunk, longest first, to the fullest pack with room for it (best-fit decreasing)."""
    packs = sorted(packs, key=lambda pack: pack.free)
    for length, count in sorted(remaining.items(), reverse=True):
        while count:
            index = bisect.bisect_left(packs, length, key=lambda pack: pack.free)
            if is_new := index == len(packs):
                packs.append(Pack(window, count, Counter()))
            pack = packs.pop(index)
            per_sequence = min(pack.free // length, count)
            repeats = min(pack.repeats, count // per_sequence)
            if repeats < pack.repeats and not is_new:
                packs.insert(index, pack._replace(repeats=pack.repeats - repeats))
            updated = Pack(
                pack.free - per_sequence * length,
                repeats,
                pack.pieces + Counter({length: per_sequence}),
            )
            bisect.insort(packs, updated, key=lambda pack: pack.free)
            count -= per_sequence * repeats
    return packs


def plan_slots(
    histogram: Mapping[int, int],
    window: int,
    depth: int = 3,
    classes: int = 256,
    max_padding: float = 0.02,
) -> list[Slots]:
    """Allocate a slot for every chunk, given the chunk count for each length from 1 to `window`.

    There are at most `classes + 4 * window` pack layouts, each with fewer than `sqrt(2 * window)` lengths.

    Args:
        depth: Maximum number of chunks per combination considered by the solver.
        max_padding: Packs with a higher padding fraction are discarded. Their chunks are concatenated
            after all other packs, to be split at sequence boundaries.
    """
    remaining = Counter(histogram)
    packs = _pack_residuals_best_fit(
        _solve_packs_nnls(remaining, window, depth, classes), remaining, window
    )
    slots, allocated, num_sequences = [], Counter(), 0

    def allocate_slots(chunks: Mapping[int, int], repeats: int) -> None:
        position = num_sequences * window
        for length, count in sorted(chunks.items(), reverse=True):
            slots.append(
                Slots(
                    length,
                    allocated[length],
                    allocated[length] + count * repeats,
                    position,
                    count,
                )
            )
            allocated[length] += count * repeats
            position += count * length

    for pack in packs:
        if pack.free <= max_padding * window:
            allocate_slots(pack.pieces, pack.repeats)
            num_sequences += pack.repeats
    allocate_slots(Counter(histogram) - allocated, 1)
    return slots
