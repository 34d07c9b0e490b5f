import random
import sys
import unicodedata

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from coldshelf.llm import bpe
from coldshelf.llm.queries import BPE_RANKS_FILE
from coldshelf.llm.tokens import resolve_tokenizer_path
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, make_documents

BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_file(resolve_tokenizer_path(BPE_RANKS_FILE))


def _assert_matches_tiktoken(spark, documents, vocabulary, encoding):
    encoded_df = create_documents_df(spark, documents).withColumn(
        "ids", bpe.encode("text", vocabulary)
    )
    rows = encoded_df.select("text", "ids", bpe.decode("ids", vocabulary)).collect()
    assert len(rows) == len(documents)
    for text, ids, decoded in rows:
        assert np.frombuffer(ids, "<u4").tolist() == encoding.encode_ordinary(
            text or ""
        )
        assert decoded == (text or "").encode()


def test_matches_tiktoken_on_edge_cases(spark, vocabulary):
    _assert_matches_tiktoken(
        spark, EDGE_CASE_DOCUMENTS, vocabulary, brute_force.multilingual_encoding()
    )


def test_matches_tiktoken_on_random_unicode_and_whitespace(spark, vocabulary):
    rng = random.Random(6)
    unicode_chars = [
        char
        for char in map(chr, range(sys.maxunicode))
        if unicodedata.category(char)[0] != "C"
    ]
    boundary_fragments = [
        *filter(str.isspace, map(chr, range(0x3001))),
        *"  ''sa1᠎​﻿",
        "'ll",
        "'S",
    ]
    texts = (
        "".join(
            rng.choice(rng.choice((unicode_chars, boundary_fragments)))
            for _ in range(80)
        )
        for _ in range(500)
    )
    _assert_matches_tiktoken(
        spark, make_documents(texts), vocabulary, brute_force.multilingual_encoding()
    )


@pytest.mark.parametrize("seed", range(6))
def test_matches_tiktoken_with_random_ranks_and_overlapping_pairs(spark, seed):
    rng = random.Random(seed)
    tokens = sorted(
        {bytes(rng.choices(b"aab", k=rng.randint(2, 6))) for _ in range(60)}
    )
    ranks = {
        token: rank
        for rank, token in enumerate(BYTE_TOKENS + rng.sample(tokens, len(tokens)))
    }
    texts = (
        "".join(rng.choices("aaaaaabbb ", k=rng.randrange(120))) for _ in range(200)
    )
    _assert_matches_tiktoken(
        spark,
        make_documents(texts),
        bpe.Vocabulary(ranks),
        brute_force.build_tiktoken_encoding(ranks),
    )


@pytest.mark.parametrize(
    "ids", [b"\xff\xff\xff\x7f", b"\x01\x00"], ids=["unknown", "cut off"]
)
def test_decode_rejects_invalid_token_ids(spark, vocabulary, ids):
    with pytest.raises(PythonException, match="vocabulary|four bytes"):
        spark.range(1).select(bpe.decode(lit(ids), vocabulary)).collect()


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="every byte"):
        bpe.Vocabulary({token: rank for rank, token in enumerate(BYTE_TOKENS[1:])})
