"""Column expressions for text spans: structs of `kind`, `start` and exclusive `end`, in code points."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    decode,
    encode,
    flatten,
    get,
    greatest,
    length,
    lit,
    make_valid_utf8,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
)

from coldshelf.llm.arrays import between, let, running_sums

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def filter_by_kind(spans: Column | str, kinds: Iterable[str]) -> Column:
    return F.filter(spans, lambda span: span.kind.isin(*kinds))


def listed(spans: Column | str) -> Column:
    """Format spans as a comma-separated string of `kind:start:end`."""
    return concat_ws(
        ",",
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
    )


def _merged_span_boundaries(spans: Column) -> Column:
    """Merge overlapping spans into alternating start and end boundaries, as structs with `at` and `kind`."""

    def to_boundaries(span: Column, index: Column) -> Column:
        def make_boundary(position: Column, delta: int) -> Column:
            span_fields = (index.alias("index"), span.kind.alias("kind"))
            return struct(
                position.alias("at"), lit(delta).alias("change"), *span_fields
            )

        return array(make_boundary(span.start, 1), make_boundary(span.end, -1))

    def filter_outermost(boundaries: Column) -> Column:
        return let(
            running_sums(boundaries.change),
            lambda depth: F.filter(
                boundaries,
                lambda boundary, i: depth[i] == greatest(boundary.change, lit(0)),
            ),
        )

    return let(sort_array(flatten(transform(spans, to_boundaries))), filter_outermost)


def _encode_utf32(text: Column) -> Column:
    """Encode text as fixed-width UTF-32, so slicing at an offset needs no scan from the start."""
    return encode(make_valid_utf8(text), "UTF-32")


def _substring_utf32(utf32: Column, start: Column, end: Column) -> Column:
    return decode(
        concat(lit(_BYTE_ORDER_MARK), between(utf32, start * 4, end * 4)), "UTF-32"
    )


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Return the substring covered by each span."""
    return let(
        _encode_utf32(text),
        lambda utf32: transform(
            spans, lambda span: _substring_utf32(utf32, span.start, span.end)
        ),
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with `[KIND]`. Overlapping spans are merged and use the first span's kind."""

    def build_redacted_text(utf32: Column, boundaries: Column) -> Column:
        def render_segment(boundary: Column, i: Column) -> Column:
            segment_end = coalesce(
                get(boundaries, i + 1).at, shiftright(length(utf32), 2)
            )
            label = concat(lit("["), upper(boundary.kind), lit("]"))
            return when(boundary.change > 0, label).otherwise(
                _substring_utf32(utf32, boundary.at, segment_end)
            )

        return concat_ws(
            "",
            _substring_utf32(utf32, lit(0), boundaries[0].at),
            transform(boundaries, render_segment),
        )

    def redact(spans: Column) -> Column:
        redacted = let(
            _encode_utf32(text),
            lambda utf32: let(
                _merged_span_boundaries(spans),
                lambda boundaries: build_redacted_text(utf32, boundaries),
            ),
        )
        return when(size(spans) > 0, redacted).otherwise(text)

    return let(spans, redact)
