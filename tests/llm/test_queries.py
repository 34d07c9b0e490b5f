"""Validate each built-in report on the sample tables against a brute-force reference or held-out labels."""

import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

from coldshelf.llm import queries
from coldshelf.llm.packing import CONTEXT_WINDOW
from coldshelf.llm.queries_sql import CONVERSATION_DIGESTS_SQL
from tests.llm import brute_force
from tests.support import assert_same_rows, run_sql, row_multiset


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def column(folder):
    def read_column_by_id(table_name, column_name):
        table = pq.read_table(folder / f"{table_name}.parquet")
        return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))

    return read_column_by_id


@pytest.fixture(scope="module")
def texts(column):
    return column("documents", "text")


@pytest.fixture
def report(spark, folder):
    def run_and_check_schema(query, expected_schema):
        result_df = query(spark, str(folder))
        assert (
            ", ".join(f"{name} {dtype}" for name, dtype in result_df.dtypes)
            == expected_schema
        )
        return result_df

    return run_and_check_schema


def _digest(data):
    return sha256(data).hexdigest()


def _token_ids_to_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def test_predicted_languages(report, column):
    expected_schema = "doc_id bigint, held_out boolean, lang_pred string, score double"
    rows = report(queries.predicted_languages, expected_schema).collect()
    labels = column("documents", "lang")
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.95
    )


def test_repeated_bytes(report, texts):
    expected_schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    sizes = [len(text.encode()) for text in texts.values()]
    assert row_multiset(report(queries.repeated_bytes, expected_schema)) == Counter(
        (doc_id, size, size - len(retained_bytes), len(spans), _digest(retained_bytes))
        for doc_id, size, (spans, retained_bytes) in zip(
            texts, sizes, brute_force.repeats(texts.values(), 200)
        )
    )


@pytest.mark.parametrize(
    ("query", "find", "kinds"),
    [
        (
            queries.personal_data_spans,
            brute_force.personal_data,
            brute_force.PII_PATTERNS,
        ),
        (queries.secrets_found, brute_force.secrets, brute_force.SECRET_PATTERNS),
    ],
    ids=["personal data", "secrets"],
)
def test_span_reports(report, texts, query, find, kinds):
    count_fields = "".join(f"n_{kind} bigint, " for kind in kinds)
    rows = report(
        query, f"doc_id bigint, {count_fields}base_sha256 string, spans string"
    ).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert any(row.spans for row in rows)
    for doc_id, *counts, digest, serialized_spans in rows:
        expected_spans = [":".join(map(str, span)) for span in find(texts[doc_id])]
        assert counts == [
            sum(span.startswith(kind) for span in expected_spans) for kind in kinds
        ]
        assert digest == _digest(",".join(expected_spans).encode())
        assert [
            span
            for span in serialized_spans.split(",")
            if span.partition(":")[0] in kinds
        ] == expected_spans


def test_similar_embeddings(report, column):
    vectors = column("embeddings", "embedding")
    result_df = report(
        queries.similar_embeddings,
        "query_id bigint, rank int, vec_id bigint, score double",
    )
    expected = brute_force.exact_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
    )
    pairs = row_multiset(result_df.select("query_id", "vec_id"))
    assert pairs.total() == len(expected)
    assert sum(
        (query_id, neighbour_id) in pairs for query_id, _, neighbour_id in expected
    ) >= 0.9 * len(expected)


def test_near_duplicate_groups(report, texts):
    result_df = report(
        queries.near_duplicate_groups,
        "doc_id bigint, fingerprint string, component_id bigint",
    )
    expected = brute_force.near_duplicates(list(texts.items()))
    assert row_multiset(result_df) == Counter(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    )


def test_byte_pair_round_trip(report, texts):
    expected_schema = (
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
    encoded = map(brute_force.multilingual_encoding().encode_ordinary, texts.values())
    assert row_multiset(
        report(queries.byte_pair_round_trip, expected_schema)
    ) == Counter(
        (doc_id, len(ids), _digest(_token_ids_to_bytes(ids)), _digest(text.encode()))
        for (doc_id, text), ids in zip(texts.items(), encoded)
    )


def test_quality_verdicts(report, texts, column):
    expected_schema = (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
        " n_repeat_words bigint, base_failed boolean, kept boolean, broken_rules string"
    )
    rows = report(queries.quality_verdicts, expected_schema).collect()
    quality_labels = column("labels", "quality")
    assert Counter(row[:7] for row in rows) == Counter(
        (doc_id, *brute_force.compute_text_stats(text).values())
        for doc_id, text in texts.items()
    )
    assert (
        np.mean(
            [
                row.kept
                for row in rows
                if quality_labels.get(row.doc_id) and not row.base_failed
            ]
        )
        >= 0.98
    )
    assert any(row.broken_rules for row in rows)


def test_packed_pieces(report, texts):
    column_names = (
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )
    pieces = report(
        queries.packed_pieces, ", ".join(f"{name} bigint" for name in column_names)
    ).collect()
    token_ids_by_doc = {
        doc_id: [*brute_force.encode_words(text), 1] for doc_id, text in texts.items()
    }
    packed_token_counts = Counter()
    for piece in sorted(pieces):
        token_ids = token_ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_token_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            _token_ids_to_bytes(token_ids[piece.start : piece.start + piece.length])
        )
        packed_token_counts[piece.doc_id] += piece.length
    assert packed_token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert (
        np.mean(brute_force.validated_sequence_lengths(pieces, CONTEXT_WINDOW))
        >= 0.99 * CONTEXT_WINDOW
    )


def test_conversation_digests(spark, folder):
    turns_df = queries.read_table(spark, str(folder), "conversations")
    assert_same_rows(
        queries.conversation_digests(turns_df).toArrow(),
        run_sql(folder, CONVERSATION_DIGESTS_SQL),
    )
