"""Pack tokenized documents into fixed-length sequences with few splits and little padding.

Each document is split into full-window chunks and a remainder. Spark counts chunks by length, `pack_plan`
converts that histogram into numbered slots, and each chunk is assigned a slot by its rank within its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sequence,
    sort_array,
    struct,
    transform,
)

from coldshelf.llm.arrays import between
from coldshelf.llm.batches import as_bytes
from coldshelf.llm.pack_plan import plan_slots
from coldshelf.llm.tables import stored
from coldshelf.llm.tokens import ID_BYTES
from coldshelf.operators.running import running
from coldshelf.session import create_literal_df

CONTEXT_WINDOW = 2048

_SLOTS_SCHEMA = (
    "slot_length long, first long, end long, position long, per_sequence long"
)


def _slice_token_ids(start: Column, end: Column) -> Column:
    """Return a row's token ids in `[start, end)` as a struct of `skipped`, `length` and `part`."""
    ids = between(col("ids"), start * ID_BYTES, end * ID_BYTES)
    return struct(
        start.cast("long").alias("skipped"),
        (end - start).alias("length"),
        ids.alias("part"),
    )


def _split_documents(documents: DataFrame, window: int, eos_id: int) -> DataFrame:
    ids = concat(as_bytes("ids"), lit(eos_id.to_bytes(ID_BYTES, "little")))
    with_eos = documents.select("doc_id", ids.alias("ids"))
    with_eos = with_eos.withColumn("doc_tokens", expr(f"length(ids) DIV {ID_BYTES}"))
    starts = sequence(lit(0), col("doc_tokens") - 1, lit(window))
    chunks = transform(
        starts,
        lambda start: _slice_token_ids(start, least(start + window, "doc_tokens")),
    )
    return with_eos.select(
        "doc_id", "doc_tokens", inline(chunks).alias("start", "length", "ids")
    ).withColumn("piece", monotonically_increasing_id())


def _assign_positions(chunks: DataFrame, window: int, **plan_options) -> DataFrame:
    """Map each chunk id (`piece`) to its `position` in the concatenation of all sequences."""
    slots = plan_slots(
        dict(chunks.groupBy("length").count().collect()), window, **plan_options
    )
    ranked = running(
        chunks.select("length", "doc_id", "start", "piece"),
        order=["doc_id", "start", "piece"],
        by=["length"],
        sums={"rank": lit(1)},
        inclusive=False,
    )
    join_condition = expr("length = slot_length AND rank >= first AND rank < end")
    return ranked.join(
        broadcast(create_literal_df(chunks.sparkSession, slots, _SLOTS_SCHEMA)),
        join_condition,
    ).selectExpr(
        "piece",
        f"position + (rank - first) DIV per_sequence * {window} + (rank - first) % per_sequence * length"
        " AS position",
    )


def pack_documents(
    documents: DataFrame, eos_id: int, window: int = CONTEXT_WINDOW, **plan_options
) -> DataFrame:
    """Assign each token in `documents` (`doc_id`, and `ids` from `token_ids`) one position in a sequence.

    `eos_id` is appended to each document, so null or empty ids produce only that token. Documents are never
    truncated. They are split only at multiples of the window, and once more if the remainder cannot be packed
    efficiently. Chunks of equal length are ordered by document id and start. Every row is treated as a
    document, including duplicates and null ids. Other columns are ignored. Empty input returns no rows.

    Args:
        plan_options: Additional keyword arguments passed to `pack_plan.plan_slots`.

    Returns:
        One row per chunk: `doc_id`, `doc_tokens`, `start` within the document, `length`, `ids`,
        `sequence_id` and `offset` within the sequence. The last two are zero-based and leave no gaps.
    """
    chunks = stored(_split_documents(documents, window, eos_id))
    positioned = chunks.join(_assign_positions(chunks, window, **plan_options), "piece")
    split_index = least("length", window - col("position") % window)
    splits = array(
        _slice_token_ids(lit(0), split_index),
        _slice_token_ids(split_index, col("length")),
    )
    parts = inline(F.filter(splits, lambda part: part.length > 0))
    return positioned.select(
        "doc_id", "doc_tokens", "start", "position", parts
    ).selectExpr(
        "doc_id",
        "doc_tokens",
        "start + skipped AS start",
        "length",
        "part AS ids",
        f"(position + skipped) DIV {window} AS sequence_id",
        f"(position + skipped) % {window} AS offset",
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, window: int = CONTEXT_WINDOW
) -> DataFrame:
    """Build training rows from `pack_documents` output: `sequence_id`, padded `ids` and chunk `lengths`."""
    sorted_chunks = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(
        concatenated_ids, window * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    sequences = chunks.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), col("pieces.length").alias("lengths")
    )
