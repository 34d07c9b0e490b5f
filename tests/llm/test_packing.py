import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coldshelf.llm.pack_plan import non_negative_least_squares, plan_slots
from coldshelf.llm.packing import assemble_sequences, pack_documents
from coldshelf.llm.queries import PACKING_TOKENIZER_FILE
from coldshelf.llm.tokens import token_ids, resolve_tokenizer_path
from coldshelf.session import create_literal_df
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, make_documents
from tests.support import row_multiset

END, PAD = 1, 0


def _ids(data):
    return np.frombuffer(data, "<u4").tolist()


def _packed(spark, documents, window):
    rows = [
        (doc_id, None if ids is None else np.array(ids, "<u4").tobytes())
        for doc_id, ids in documents
    ]
    return pack_documents(
        create_literal_df(spark, rows, "doc_id long, ids binary"), END, window
    )


@pytest.mark.parametrize("seed", range(20))
def test_non_negative_least_squares_reaches_optimum(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(3, size=(12, 30)).astype(float)
    target = rng.integers(100, size=12).astype(float)
    solution = non_negative_least_squares(matrix, target)
    gradient = (target - matrix @ solution) @ matrix
    assert solution.min() >= 0 and gradient.max() < 1e-6
    assert gradient[solution > 0] == pytest.approx(0, abs=1e-6)


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 24), st.integers(1, 30)),
    st.integers(1, 3),
    st.integers(1, 24),
)
def test_plan_assigns_every_piece_without_gaps_or_overlaps(
    histogram, depth, num_classes
):
    ranks_by_length = defaultdict(list)
    position_counts = Counter()
    for slot in plan_slots(histogram, 24, depth, num_classes):
        for index in range(slot.end - slot.first):
            ranks_by_length[slot.length].append(slot.first + index)
            start = (
                slot.position
                + index // slot.per_sequence * 24
                + index % slot.per_sequence * slot.length
            )
            position_counts.update(range(start, start + slot.length))
    assert ranks_by_length == {
        length: list(range(count)) for length, count in histogram.items()
    }
    assert sorted(position_counts.elements()) == list(range(len(position_counts)))


def test_solver_finds_exact_packing_missed_by_greedy_longest_first():
    num_sequences = 10**9
    slots = plan_slots({4: num_sequences, 3: 2 * num_sequences}, window=10)
    assert [(slot.length, slot.end, slot.per_sequence) for slot in slots] == [
        (4, num_sequences, 1),
        (3, 2 * num_sequences, 2),
    ]


def test_packs_each_token_once_with_low_padding_and_few_splits(spark, large):
    rng, window = random.Random(9), 128
    lengths = [
        *(int(rng.lognormvariate(3.5, 1)) for _ in range(1000)),
        *[40] * 500,
        127,
        128,
        255,
        9_000,
    ]
    documents = {
        doc_id: rng.choices(range(2, 2**32), k=length)
        for doc_id, length in enumerate(lengths)
    }
    pieces = (
        _packed(spark, documents.items(), window).orderBy("doc_id", "start").collect()
    )

    reassembled_ids = defaultdict(list)
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            len(reassembled_ids[piece.doc_id]),
            lengths[piece.doc_id] + 1,
        )
        reassembled_ids[piece.doc_id] += _ids(piece.ids)
    assert reassembled_ids == {doc_id: [*ids, END] for doc_id, ids in documents.items()}
    sequence_lengths = brute_force.validated_sequence_lengths(pieces, window)
    assert sum(sequence_lengths) >= 0.99 * window * len(sequence_lengths)
    assert len(pieces) <= 1.1 * sum(
        math.ceil((length + 1) / window) for length in lengths
    )


def test_packs_null_empty_and_duplicate_rows_as_separate_documents(spark):
    documents = [(1, None), (2, []), (None, [5, 6, 7]), (3, [8]), (3, [8]), (3, [9, 9])]
    pieces = _packed(spark, documents, 4).collect()
    assert sum(brute_force.validated_sequence_lengths(pieces, 4)) == 13
    assert Counter(
        (piece.doc_id, token_id) for piece in pieces for token_id in _ids(piece.ids)
    ) == Counter(
        (doc_id, token_id)
        for doc_id, ids in documents
        for token_id in [*(ids or ()), END]
    )


def test_tie_breaking_is_independent_of_input_order(spark):
    documents = [(doc_id, [doc_id] * (doc_id % 3 + 2)) for doc_id in range(60)]
    assert row_multiset(_packed(spark, documents, 8)) == row_multiset(
        _packed(spark, documents[::-1], 8)
    )


def test_sequences_are_assembled_in_order_and_padded(spark):
    sequences_df = assemble_sequences(
        _packed(spark, [(1, [5, 6, 7, 8]), (2, [9])], 4), PAD, 4
    )
    actual = [
        (_ids(row.ids), row.lengths)
        for row in sequences_df.orderBy("sequence_id").collect()
    ]
    assert actual == [([5, 6, 7, 8], [4]), ([9, END, END, PAD], [2, 1])]


@pytest.mark.parametrize("by_words", [False, True])
def test_token_ids_match_reference_tokenizer(spark, by_words):
    rng = random.Random(10)
    fragments = [
        *"a Σ~'s1.\t\n\x1c\x85 ́　İ📦",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        " the ",
    ]
    documents = EDGE_CASE_DOCUMENTS + make_documents(
        "".join(rng.choices(fragments, k=30)) for _ in range(300)
    )
    ids_col = token_ids(
        "text", resolve_tokenizer_path(PACKING_TOKENIZER_FILE), by_words
    )
    for text, actual_ids in (
        create_documents_df(spark, documents).select("text", ids_col).collect()
    ):
        assert _ids(actual_ids) == brute_force.encode_words(text)
