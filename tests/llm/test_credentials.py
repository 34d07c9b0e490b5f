"""Tests for secret detection. All secrets are synthetic."""

import random
import re
from collections import Counter
from string import ascii_letters

import numpy as np
import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st

from coldshelf.llm.automaton import Automaton
from coldshelf.llm.credentials import SecretRule, find_secrets
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, make_documents

REGEX_STRATEGY = st.recursive(
    st.sampled_from(["a", "b", "[ab]", "[^a]", ".", r"\d", "(?i:A)"]),
    lambda inner: st.one_of(
        st.builds("{}{}".format, inner, inner),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "({}){}".format, inner, st.sampled_from(["*", "+", "?", "{2}", "{1,3}"])
        ),
    ),
    max_leaves=5,
)


def _find_secret_spans(spark, texts, *rules):
    rows = (
        find_secrets(create_documents_df(spark, make_documents(texts)), *rules)
        .orderBy("doc_id")
        .collect()
    )
    return [list(map(tuple, row.spans)) for row in rows]


def _assert_matches_brute_force(spark, documents):
    def filter_to_reference_kinds(spans):
        return tuple(
            tuple(span) for span in spans if span.kind in brute_force.SECRET_PATTERNS
        )

    rows = find_secrets(create_documents_df(spark, documents)).collect()
    assert Counter(
        (row.doc_id, filter_to_reference_kinds(row.spans)) for row in rows
    ) == Counter(
        (document.doc_id, tuple(brute_force.secrets(document.text)))
        for document in documents
    )


@settings(deadline=None, derandomize=True)
@given(
    st.lists(REGEX_STRATEGY, min_size=1, max_size=3),
    st.text("ab1\n", min_size=1, max_size=8),
)
def test_combined_automaton_agrees_with_re_fullmatch(patterns, text):
    assume(not any(re.fullmatch(pattern, "") for pattern in patterns))
    automaton = Automaton.compile(patterns)
    accepted = automaton.accepts[
        automaton.states(np.frombuffer(text.encode(), np.uint8))
    ].tolist()
    prefixes = (text[: end + 1] for end in range(len(text)))
    assert accepted == [
        [bool(re.fullmatch(pattern, prefix)) for pattern in patterns]
        for prefix in prefixes
    ]


def test_equivalent_patterns_compile_to_same_minimal_state_count():
    assert [
        len(Automaton.compile([pattern]).table)
        for pattern in ("(a|b)*abb", "(a*b*)*a(bb|b{2})")
    ] == [5, 5]


@pytest.mark.parametrize("pattern", ["a*", "^a", "a(?=b)", r"(a)\1", "a+?"])
def test_automaton_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        Automaton.compile([pattern])


def test_matches_brute_force_on_edge_cases(spark):
    _assert_matches_brute_force(spark, EDGE_CASE_DOCUMENTS)


def test_matches_brute_force_on_random_near_matches(spark):
    rng = random.Random(7)
    fragments = [
        *"\"' :==\n_",
        "é📦",
        "token",
        "PassWD",
        "api_key",
        "ſecret",
        "AKIA",
        "ABCD1234",
        "0123abcd",
        "x",
    ]
    fragments += ["secret=", "0123456789abcdef"]
    _assert_matches_brute_force(
        spark,
        make_documents("".join(rng.choices(fragments, k=40)) for _ in range(1500)),
    )


def test_matches_do_not_cross_document_boundaries(spark):
    split_secrets_df = create_documents_df(
        spark, make_documents(["password=", "made-up", "a" * 12, "b" * 12])
    ).coalesce(1)
    assert [row.spans for row in find_secrets(split_secrets_df).collect()] == [[]] * 4


def test_handles_long_matches_and_many_matches(spark):
    spans = _find_secret_spans(
        spark,
        ["f" * 300_000, f"token{' ' * 100_000}=made-up", "é token=made-up " * 20_000],
    )
    assert spans[:2] == [[("hex", 0, 300_000)], [("assign", 0, 100_013)]]
    assert len(spans[2]) == 20_000


def test_detects_keys_and_tokens_by_pattern_and_entropy(spark):
    expected_kinds_by_text = {
        "-----BEGIN MADE UP PRIVATE KEY-----": ["private_key"],
        "ghp_" + ascii_letters[:36]: ["github_token"],
        "ghp_" + "x" * 36: [],
        "xoxb-" + ascii_letters[:24]: ["slack_token"],
        ".".join(["eyJ" + ascii_letters[:15]] * 3): ["web_token"],
        "https://ann:made-up@example.org": ["url_login"],
        "https://example.org:8080/a@b": [],
    }
    assert [
        [kind for kind, _, _ in spans]
        for spans in _find_secret_spans(spark, expected_kinds_by_text)
    ] == list(expected_kinds_by_text.values())


def test_custom_rule_order_breaks_ties(spark):
    rules = [SecretRule("second", "k[0-9]+"), SecretRule("first", "k[0-9]")]
    assert _find_secret_spans(spark, ["📦 k12"], rules) == [
        [("second", 2, 5), ("first", 2, 4)]
    ]


def test_private_key_span_includes_key_body(spark):
    header, footer = (
        f"-----{marker} MADE UP PRIVATE KEY-----" for marker in ("BEGIN", "END")
    )
    keys = [
        f"{header}\nbWFkZSB1cA+/\nbm90IHJlYWw=\n{footer}",
        rf"{header}\nbWFkZSB1cA==\n{footer}",
        f"{header}\r\nProc-Type: 4,ENCRYPTED\r\nDEK-Info: AES-128-CBC,00\r\n\r\nbWFkZSB1cA==\r\n{footer}",
        f"{header}\nbWFkZSB1cA+/\nY3V0IG9mZg",
    ]
    texts = [f'"{key}" and again "{key}".' for key in keys]
    rows = (
        find_secrets(create_documents_df(spark, make_documents(texts)))
        .orderBy("doc_id")
        .collect()
    )
    matched_texts = [
        [texts[row.doc_id][span.start : span.end] for span in row.spans] for row in rows
    ]
    assert matched_texts == [[key, key] for key in keys]
