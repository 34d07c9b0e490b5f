"""Predefined reports. Each applies one operator to a full table in a data directory and summarizes the result."""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from coldshelf.files import literal_glob
from coldshelf.functions.rows import is_true
from coldshelf.llm import bpe, chat
from coldshelf.llm.batches import Batches, map_batches
from coldshelf.llm.credentials import find_secrets
from coldshelf.llm.language import identify_languages, train_language_model
from coldshelf.llm.neighbours import nearest_neighbours
from coldshelf.llm.packing import pack_documents
from coldshelf.llm.pii import find_personal_data
from coldshelf.llm.quality import evaluate_quality
from coldshelf.llm.repeats import find_repeats
from coldshelf.llm.simhash import find_near_duplicates
from coldshelf.llm.spans import listed, filter_by_kind
from coldshelf.llm.tables import spread
from coldshelf.llm.tokens import ID_BYTES, token_ids, resolve_tokenizer_path

BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

_CONVERSATION_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(literal_glob(f"{data_dir}/{name}.parquet"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the 25% `held_out` split."""
    documents = read_documents(spark, data_dir)
    is_held_out = is_true(crc32(col("doc_id").cast("string")) % 4 == 2)
    predictions = identify_languages(
        documents, train_language_model(documents.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 200-byte substrings, and hash the remaining bytes."""
    removed_bytes = aggregate(
        "spans", lit(0).cast("long"), lambda total, span: total + span.end - span.start
    )
    return find_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        (length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _build_span_report(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    return detections.select(
        "doc_id",
        *(
            size(filter_by_kind("spans", [kind])).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(listed(filter_by_kind("spans", base_kinds)), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's personal data, with counts and a digest of the four most common kinds."""
    detections = find_personal_data(read_documents(spark, data_dir))
    return _build_span_report(detections, ["email", "ip", "card", "phone"])


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected secrets, with counts and a digest for the three most common kinds."""
    return _build_span_report(
        find_secrets(read_documents(spark, data_dir)), ["assign", "access", "hex"]
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group (Hamming distance <= 4)."""
    groups = find_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    vocabulary = bpe.Vocabulary.from_file(resolve_tokenizer_path(BPE_RANKS_FILE))
    encoded = read_documents(spark, data_dir).select(
        "doc_id", bpe.encode("text", vocabulary).alias("ids")
    )
    return encoded.select(
        "doc_id",
        expr(f"length(ids) DIV {ID_BYTES}").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the quality rules for its language and source."""
    return evaluate_quality(read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", concat_ws(",", "broken_rules").alias("broken_rules")),
    )


def pack_texts(documents: DataFrame) -> DataFrame:
    """Tokenize documents with the word-level vocabulary, pack them, and add a checksum for each chunk."""
    ids = token_ids(
        "text", resolve_tokenizer_path(PACKING_TOKENIZER_FILE), by_words=True
    )
    return pack_documents(
        documents.select("doc_id", ids.alias("ids")), END_OF_DOCUMENT_ID
    ).select(
        *("doc_id", "start", "length", crc32("ids").alias("ids_crc32")),
        *("doc_tokens", "sequence_id", "offset", "ids"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the position of each chunk."""
    return pack_texts(read_documents(spark, data_dir)).drop("ids")


def _digest_segments(batches: Batches) -> Batches:
    """Hash each conversation incrementally. Input must be sorted by conversation and segment."""

    def compute_digest(conv_id: int, segments: Iterable[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        totals = Counter()
        for segment in segments:
            turns_hash.update(segment["turns"])
            loss_hash.update(segment["loss"])
            totals.update(segment["counts"])
        return {
            "conv_id": conv_id,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
            **totals,
        }

    segments = (segment for batch in batches for segment in batch.to_pylist())
    digests = (
        compute_digest(*conversation)
        for conversation in groupby(segments, itemgetter("conv_id"))
    )
    while batch_rows := list(islice(digests, 4096)):
        yield pa.RecordBatch.from_pylist(batch_rows, _CONVERSATION_DIGEST_SCHEMA)


def conversation_digests(
    turns: DataFrame, segment_chars: int = chat.SEGMENT_CHARS
) -> DataFrame:
    """Format `turns` (`conv_id`, `turn`, `role`, `text`), parse the output back, and hash the result.

    Returns one row per conversation: the count and digest of its turns, the length and digest of the text
    selected by its loss mask, and its formatted length.
    """
    with_parts = turns.withColumn("parts", chat.text_parts("text"))
    parsed = chat.format_conversations(
        with_parts, segment_chars=segment_chars
    ).withColumns(
        {
            "turns": chat.parse_turns("text"),
            "loss": chat.extract_loss_text(col("text"), col("loss_spans")),
        }
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    counts = {
        "n_turns": size("turns"),
        "loss_chars": length("loss"),
        "formatted_chars": length("text"),
    }
    segments = parsed.select(
        "conv_id",
        "segment",
        concat_ws("", lines).cast("binary").alias("turns"),
        col("loss").cast("binary"),
        struct(*(count.alias(name) for name, count in counts.items())).alias("counts"),
    )
    sorted_segments = segments.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return map_batches(
        sorted_segments,
        _digest_segments,
        from_arrow_schema(_CONVERSATION_DIGEST_SCHEMA),
    )
