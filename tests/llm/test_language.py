from collections import Counter

import numpy as np
import pytest

from coldshelf.llm.language import (
    UNDETERMINED,
    identify_languages,
    train_language_model,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    Document,
    create_documents_df,
    make_documents,
    random_text,
)

ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "aeé漢ü"}
TEXTS_BY_LANGUAGE = {
    lang: [random_text((lang, n), 40, letters) for n in range(8)]
    for lang, letters in ALPHABETS.items()
}
LABELLED_DOCUMENTS = [
    Document(None, text, lang)
    for lang, texts in TEXTS_BY_LANGUAGE.items()
    for text in texts
]


def _get_ngram_counts(model):
    return {
        lang: dict(zip(tree.grams.tolist(), tree.counts.tolist()))
        for lang, tree in model.trees.items()
    }


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(create_documents_df(spark, LABELLED_DOCUMENTS), order=3)


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_brute_force(spark, order):
    documents = [
        *EDGE_CASE_DOCUMENTS,
        *make_documents(
            random_text("new", 30, letters) for letters in ALPHABETS.values()
        ),
    ]
    documents = make_documents(document.text for document in documents)
    predictions_df = identify_languages(
        create_documents_df(spark, documents),
        train_language_model(create_documents_df(spark, LABELLED_DOCUMENTS), order),
    )
    counts = {
        lang: brute_force.count_next_bytes(texts, order)
        for lang, texts in TEXTS_BY_LANGUAGE.items()
    }
    for row in predictions_df.collect():
        text = documents[row.doc_id].text
        expected = {
            lang: brute_force.code_length(counts[lang], text, order)
            for lang in TEXTS_BY_LANGUAGE
        }
        assert row.bits == pytest.approx(expected, rel=1e-7)


@pytest.mark.parametrize("context", [b"", b"a", b"abc", b"zzz", b"ze"])
def test_next_byte_probabilities_sum_to_one(model, context):
    ngrams = np.array(
        [int.from_bytes(b"\1" + context + bytes([byte])) for byte in range(256)]
    )
    assert np.exp2(-model.trees["aa"].code_lengths(ngrams)).sum() == pytest.approx(1)


def test_prediction_uses_full_text_and_ignores_label(spark, model):
    text = (
        random_text(1, 1_000, ALPHABETS["aa"])
        + " "
        + random_text(2, 250_000, ALPHABETS["bb"])
    )
    row = identify_languages(
        create_documents_df(spark, [Document(1, text, "cc")]), model
    ).first()
    assert (row.lang_pred, row.score) == ("bb", 1)
    expected = brute_force.code_length(
        brute_force.count_next_bytes(TEXTS_BY_LANGUAGE["bb"], 3), text, 3
    )
    assert row.bits["bb"] == pytest.approx(expected, rel=1e-7)


def test_preserves_edge_case_rows_and_marks_text_without_letters_undetermined(
    spark, model
):
    rows = identify_languages(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS), model
    ).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        document.doc_id for document in EDGE_CASE_DOCUMENTS
    )
    undetermined = [
        (row.doc_id, row.score) for row in rows if row.lang_pred == UNDETERMINED
    ]
    assert Counter(undetermined) == Counter(
        (doc_id, 0) for doc_id in (1, 2, 3, 4, None)
    )


def test_breaks_language_ties_alphabetically(spark):
    same_text_df = create_documents_df(
        spark, [Document(1, "same text", "zz"), Document(2, "same text", "aa")]
    )
    predictions_df = identify_languages(
        same_text_df, train_language_model(same_text_df)
    )
    assert {(row.lang_pred, row.score) for row in predictions_df.collect()} == {
        ("aa", 0.5)
    }


def test_predicts_undetermined_without_labelled_text(spark):
    unlabelled_df = create_documents_df(
        spark, [Document(1, "some text", None), Document(2, None, "en")]
    )
    predictions_df = identify_languages(
        unlabelled_df, train_language_model(unlabelled_df)
    )
    assert {(row.lang_pred, row.score) for row in predictions_df.collect()} == {
        (UNDETERMINED, 0)
    }


def test_training_deduplicates_documents(spark, model):
    duplicated_df = create_documents_df(
        spark, LABELLED_DOCUMENTS + LABELLED_DOCUMENTS[:1] * 50
    )
    assert _get_ngram_counts(
        train_language_model(duplicated_df, order=3)
    ) == _get_ngram_counts(model)


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, large):
    labelled_df = create_documents_df(
        spark, make_documents(f"{number:04}" for number in range(300))
    )
    first_model, second_model = (
        train_language_model(labelled_df.repartition(n), 0, texts_per_language=7)
        for n in (1, 5)
    )
    assert _get_ngram_counts(first_model) == _get_ngram_counts(second_model)
    assert first_model.trees["en"].counts.sum() == 7 * 4


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="grams"):
        train_language_model(
            create_documents_df(spark, LABELLED_DOCUMENTS), max_grams=100
        )
