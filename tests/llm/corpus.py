"""Synthetic documents for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from coldshelf.session import create_literal_df


class Document(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"
    n_chars: int | None = None


def random_text(
    seed: object, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate random words. Texts from different seeds share no long substrings."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def make_documents(
    texts: Iterable[str | None], first: int = 0, **columns
) -> list[Document]:
    return [
        Document(doc_id, text, **columns) for doc_id, text in enumerate(texts, first)
    ]


def create_documents_df(
    spark: SparkSession, documents: Iterable[Document]
) -> DataFrame:
    return create_literal_df(
        spark,
        documents,
        "doc_id long, text string, lang string, source string, n_chars long",
    )


# Covers nulls in every column, empty and very long texts, ties, and duplicate IDs and rows.
EDGE_CASE_DOCUMENTS = [
    Document(1, None),
    Document(2, ""),
    Document(3, " \t\r\n\x0b\x0c"),
    Document(4, "12345 67890 !!!"),
    Document(5, random_text("no language", 60), lang=None),
    Document(6, random_text("no source", 60), source=None),
    Document(None, random_text("no id", 60)),
    Document(None, random_text("no id either", 60)),
    Document(None, None, None, None),
    *[Document(7, random_text("repeated row", 60))] * 3,
    Document(8, random_text("one id", 60)),
    Document(8, random_text("two texts", 60)),
    *make_documents([random_text("tie", 60)] * 2, first=9),
    Document(
        11,
        f"{random_text('very long', 60_000)}\nann@example.org password=made-up {random_text('tie', 60)}",
    ),
    Document(12, "x" * 5_000),
    Document(
        -13, "﻿📦 Ünḯcode İß ΟΔΟΣ 漢字 \x00\x1c  " + random_text("wide", 60, "aé漢📦")
    ),
    Document(2**62, "<|endoftext|> ~ it's ~~ </s>"),
]
