"""Pipeline that turns raw documents into packed training tokens using the `coldshelf.llm` operators.

Each stage consumes the previous stage's full output. All but the last preserve their input columns and update
`n_chars` if they modify the text. The first stage drops null and empty texts. When run standalone, a later
stage handles edge cases as documented by its operator, and passes other columns through.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from coldshelf.llm.pii import redact_pii
from coldshelf.llm.quality import filter_by_quality
from coldshelf.llm.queries import pack_texts, read_documents
from coldshelf.llm.repeats import remove_repeats
from coldshelf.llm.simhash import drop_near_duplicates
from coldshelf.llm.tables import materialize_and_clean_up


def _update_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that are too short, too repetitive, or outliers in their language and source."""
    return filter_by_quality(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicated substrings of at least 200 bytes. Documents left empty are retained."""
    return _update_char_counts(remove_repeats(docs, min_bytes=200))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a label such as `[EMAIL]` in place of each piece of personal data."""
    return _update_char_counts(redact_pii(docs))


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids` and position in a 2,048-token sequence."""
    return pack_texts(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("pii", mask_personal_data),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs
