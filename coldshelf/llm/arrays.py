"""Row-level expressions for array columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    element_at,
    flatten,
    greatest,
    lit,
    sequence,
    size,
    substring,
    transform,
    zip_with,
)

_BLOCK_SIZE = 512


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would otherwise recompute it in every lambda."""
    return transform(array(value), lambda x: func(x))[0]


def _scan(values: Column, initial: Column) -> Column:
    """Return `initial` followed by the running total after adding each value to it."""
    return aggregate(
        values,
        array(initial),
        lambda acc, x: array_append(acc, element_at(acc, -1) + x),
    )


def running_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of an array.

    Appending to an array copies it, so long arrays are summed block by block.
    """
    zero = lit(0).cast("long")

    def split_into_blocks(values: Column) -> Column:
        starts = sequence(lit(1), greatest(size(values), lit(1)), lit(_BLOCK_SIZE))
        return transform(starts, lambda start: F.slice(values, start, lit(_BLOCK_SIZE)))

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(
            blocks, lambda block: aggregate(block, zero, lambda acc, x: acc + x)
        )
        offsets = F.slice(_scan(totals, zero), lit(1), size(blocks))
        return flatten(
            zip_with(
                blocks,
                offsets,
                lambda block, offset: F.slice(_scan(block, offset), 2, _BLOCK_SIZE),
            )
        )

    return let(let(values, split_into_blocks), scan_blocks)


def between(data: Column, start: Column, end: Column) -> Column:
    """Return the zero-based slice `[start, end)`. For binary data, cost depends only on the slice length."""
    return substring(data, (start + 1).cast("int"), (end - start).cast("int"))
