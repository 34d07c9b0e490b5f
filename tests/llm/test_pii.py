"""Tests for PII detection and redaction. All addresses and numbers are synthetic or published examples."""

import random
from collections import Counter

import pytest

from coldshelf.llm.pii import find_personal_data, redact_pii
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, make_documents
from tests.support import get_executed_plan

CARD = "4111 1111 1111 1111"
IBAN = "GB82 WEST 1234 5698 7654 32"


def _find_pii_spans(spark, texts):
    return [
        row.spans
        for row in find_personal_data(create_documents_df(spark, make_documents(texts)))
        .orderBy("doc_id")
        .collect()
    ]


def _assert_matches_brute_force(spark, documents):
    def filter_to_reference_kinds(spans):
        return tuple(
            span[:3] for span in spans if span.kind in brute_force.PII_PATTERNS
        )

    rows = find_personal_data(create_documents_df(spark, documents)).collect()
    assert Counter(
        (row.doc_id, filter_to_reference_kinds(row.spans)) for row in rows
    ) == Counter(
        (document.doc_id, tuple(brute_force.personal_data(document.text)))
        for document in documents
    )


def test_matches_brute_force_on_edge_cases(spark):
    _assert_matches_brute_force(spark, EDGE_CASE_DOCUMENTS)


def test_matches_brute_force_on_random_near_matches(spark):
    rng = random.Random(3)
    fragments = [
        *"0129 .-+@()a_\n",
        "📦",
        "255",
        "256",
        "007",
        "1.2.3.4",
        "a@b.c",
        CARD,
        "+44 20 7946",
        "version ",
    ]
    _assert_matches_brute_force(
        spark,
        make_documents("".join(rng.choices(fragments, k=25)) for _ in range(1500)),
    )


def test_card_and_iban_matches_require_valid_checksums(spark):
    texts = [CARD, CARD[:-1] + "2", IBAN, IBAN.replace(" ", ""), IBAN[:-1] + "3"]
    kinds = [[span.kind for span in spans] for spans in _find_pii_spans(spark, texts)]
    assert kinds == [["card"], [], ["iban"], ["iban"], []]


def test_context_words_adjust_score(spark):
    texts = [
        "10.0.0.1",
        "Client 10.0.0.1",
        "version 10.0.0.1",
        f"client{' ' * 50}10.0.0.1",
        "ship 10.0.0.1",
    ]
    assert [spans[0].score for spans in _find_pii_spans(spark, texts)] == pytest.approx(
        [0.7, 1, 0.5, 0.7, 0.7]
    )


def test_low_confidence_patterns_require_context_word(spark):
    texts = [
        "123-45-6789",
        "SSN: 123-45-6789",
        "SSN 000-45-6789",
        "(202) 555-0143",
        "(202) 555-0143, mobile",
    ]
    kinds = [[span.kind for span in spans] for spans in _find_pii_spans(spark, texts)]
    assert kinds == [[], ["ssn"], [], [], ["local_phone"]]


def test_handles_long_repetitive_text_and_many_matches(spark):
    texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000,
        "a@" + "b." * 150_000,
        "é a@b.c " * 30_000,
    ]
    spans = _find_pii_spans(spark, texts)
    assert [len(doc_spans) for doc_spans in spans] == [0, 0, 0, 1, 30_000]
    assert spans[-1][-1][:3] == ("email", len(texts[-1]) - 6, len(texts[-1]) - 1)


def test_redaction_replaces_only_matched_spans_and_merges_overlaps(spark):
    redactions = {
        f"﻿📦 ann@example.org paid with {CARD}.": "﻿📦 [EMAIL] paid with [CARD].",
        "root@10.0.0.1 10.0.0.2": "[EMAIL] [IP]",
        "1.2.3.4+44 20 7946 0958": "[IP][PHONE]",
        "nothing to hide in 1999": "nothing to hide in 1999",
        "": "",
        None: None,
    }
    rows = (
        redact_pii(create_documents_df(spark, make_documents(redactions)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == list(redactions.values())


def test_plan_has_no_python_udfs_or_shuffles(spark, data_root):
    documents_df = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    plan = get_executed_plan(redact_pii(documents_df)) + get_executed_plan(
        find_personal_data(documents_df)
    )
    assert not [
        operator
        for operator in ("Python", "Arrow", "Pandas", "Exchange")
        if operator in plan
    ]


def test_redacts_iban_and_card_numbers_with_trailing_text(spark):
    # Synthetic data based on example numbers published by banks and card schemes.
    expected = {
        "BE68 5390 0754 7034 BIC GKCCBEBB": "[IBAN] BIC GKCCBEBB",
        "to AT611904300234573201 EUR 20": "to [IBAN] EUR 20",
        "ES91 2100 0418 4502 0005 1332 IVA": "[IBAN] IVA",
        "BE69 5390 0754 7035 BIC": "BE69 5390 0754 7035 BIC",
        "card 4111 1111 1111 1111 12/29": "card [GROUPED_CARD] 12/29",
        "Visa 4111111111111111 12 29 123": "Visa [GROUPED_CARD] 12 29 123",
        "card 4111 1111 1111 1112 12/29": "card 4111 1111 1111 1112 12/29",
        "rows 4111 1111 1111 1111 1229": "rows 4111 1111 1111 1111 1229",
    }
    redacted_df = redact_pii(
        create_documents_df(spark, make_documents(expected))
    ).orderBy("doc_id")
    assert [row.text for row in redacted_df.collect()] == list(expected.values())
