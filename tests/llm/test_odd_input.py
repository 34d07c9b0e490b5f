"""Contract tests for all document operators and pipeline stages on edge-case input."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from coldshelf.llm import bpe
from coldshelf.llm.credentials import find_secrets
from coldshelf.llm.language import identify_languages, train_language_model
from coldshelf.llm.pii import find_personal_data
from coldshelf.llm.quality import evaluate_quality
from coldshelf.llm.queries import BPE_RANKS_FILE
from coldshelf.llm.repeats import find_repeats
from coldshelf.llm.simhash import find_near_duplicates
from coldshelf.llm.tokens import resolve_tokenizer_path
from corpus_pipeline import STAGES
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df

# Column names the operators use internally, plus names that require quoting.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "row",
        "group",
        "bytes",
        "copies",
        "spans",
        "start",
        "end",
        "kept",
        "score",
        "ids",
        "length",
    ),
    *(
        "fingerprint",
        "leader",
        "place",
        "hash",
        "n_words",
        "limits",
        "lang_pred",
        "bits",
        "_salt",
        "a.b",
        "`",
    ),
)


def _encode_bpe(documents):
    vocabulary = bpe.Vocabulary.from_file(resolve_tokenizer_path(BPE_RANKS_FILE))
    return documents.select("doc_id", bpe.encode("text", vocabulary).alias("ids"))


def _stage_as_transform(stage):
    return lambda documents: stage(documents.sparkSession, documents, "")


REPORTS = {
    "languages": lambda documents: identify_languages(
        documents, train_language_model(documents, order=2)
    ),
    "repeats": find_repeats,
    "personal data": find_personal_data,
    "near duplicates": find_near_duplicates,
    "byte pairs": _encode_bpe,
    "secrets": find_secrets,
    "quality": lambda documents: evaluate_quality(documents).drop("limits"),
    "packing": _stage_as_transform(STAGES[-1][1]),
}
FILTERS = {name: _stage_as_transform(stage) for name, stage in STAGES[:-1]}


def _rows(df):
    return Counter(map(repr, df.collect()))


def _with_conflicting_columns(documents):
    return documents.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


@pytest.mark.parametrize("name", REPORTS)
def test_reports_ignore_conflicting_columns(spark, name):
    documents = create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    assert _rows(REPORTS[name](_with_conflicting_columns(documents))) == _rows(
        REPORTS[name](documents)
    )


@pytest.mark.parametrize("name", FILTERS)
def test_filters_preserve_conflicting_columns(spark, name):
    documents = create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    result_df = FILTERS[name](_with_conflicting_columns(documents))
    assert result_df.dtypes == _with_conflicting_columns(documents).dtypes
    assert _rows(result_df) == _rows(
        _with_conflicting_columns(FILTERS[name](documents))
    )


@pytest.mark.parametrize("name", REPORTS | FILTERS)
def test_empty_input_returns_no_rows(spark, name):
    assert (REPORTS | FILTERS)[name](create_documents_df(spark, [])).collect() == []
