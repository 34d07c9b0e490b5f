import os
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coldshelf.llm.bwt import suffix_array
from coldshelf.llm.repeats import find_repeats, remove_repeats
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    make_documents,
    random_text,
)


def _assert_matches_brute_force(spark, documents, min_bytes=200, **options):
    actual = find_repeats(
        create_documents_df(spark, documents), min_bytes, **options
    ).collect()
    expected = brute_force.repeats([document.text for document in documents], min_bytes)
    assert Counter(
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept)) for row in actual
    ) == Counter(
        (document.doc_id, *result) for document, result in zip(documents, expected)
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(b"\x00ab\xff"), max_size=12).map(bytes), min_size=1
    ),
    st.integers(1, 9),
)
def test_suffix_array_is_sorted_with_exact_lcp_lengths(strings, max_lcp):
    offsets = np.cumsum([0, *map(len, strings)])
    result = suffix_array(np.frombuffer(b"".join(strings), np.uint8), offsets, max_lcp)
    suffixes = [
        strings[string_index][start:]
        for string_index, start in zip(result.string, result.start)
    ]
    assert suffixes == sorted(
        data[start:] for data in strings for start in range(len(data) + 1)
    )
    expected_lcp = [
        min(len(os.path.commonprefix(pair)), max_lcp) for pair in pairwise(suffixes)
    ]
    assert result.common.tolist() == [0, *expected_lcp]


def test_edge_case_documents_match_brute_force(spark):
    _assert_matches_brute_force(spark, EDGE_CASE_DOCUMENTS)


def test_handles_length_threshold_overlaps_and_document_boundaries(spark):
    at_min, below_min, split_text, self_repeat = (
        random_text(seed, 80)[:size] for seed, size in enumerate((200, 199, 300, 250))
    )
    texts = [
        *(f"A{at_min}B", f"C{at_min}D", f"E{below_min}F", f"G{below_min}H"),
        *(split_text[:150], split_text[150:], split_text),
        f"{self_repeat}|{random_text('between', 50)}#{self_repeat}",
        *("y" * 200, "z" * 201, "ab" * 101, "cde" * 67, "fg" * 3_000),
    ]
    _assert_matches_brute_force(spark, make_documents(texts))


@pytest.mark.parametrize("min_bytes", [1, 7, 16])
def test_random_small_alphabet_texts_match_brute_force(spark, large, min_bytes):
    rng = random.Random(min_bytes)
    texts = ("".join(rng.choices("aaabé", k=rng.randrange(90))) for _ in range(120))
    _assert_matches_brute_force(spark, make_documents(texts), min_bytes)


def test_splitting_frequent_line_across_tasks_preserves_results(spark, large):
    line = random_text("line", 40)[:190]
    passage = random_text("passage", 90)
    texts = [
        f"{random_text(n, 20)} {line} {random_text(-n, 20)} {passage * (n % 3 == 0)}"
        for n in range(150)
    ]
    _assert_matches_brute_force(
        spark, make_documents(texts + texts[:1] * 80), max_collection=4
    )


def test_remove_repeats_respects_character_boundaries_and_preserves_null_and_unique_texts(
    spark,
):
    shared = random_text("shared", 60)
    unique = random_text("clean", 60)
    # The characters before the passage share their last UTF-8 byte, and those after it share their first.
    documents = make_documents(
        [f"one é{shared}é two", f"three ũ{shared}è four", unique, None, ""]
    )
    result = (
        remove_repeats(create_documents_df(spark, documents))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == ["one  two", "three  four", unique, None, ""]


def test_rejects_zero_min_bytes(spark):
    with pytest.raises(ValueError, match="min_bytes"):
        find_repeats(create_documents_df(spark, EDGE_CASE_DOCUMENTS), 0)
