import zlib

import numpy as np
import pytest

import corpus_pipeline
from coldshelf.llm.packing import CONTEXT_WINDOW
from coldshelf.llm.queries import END_OF_DOCUMENT_ID
from coldshelf.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    Document,
    create_documents_df,
    make_documents,
    random_text,
)

CLEAN_DOCUMENTS = make_documents(random_text(n, 80) for n in range(40))
PASSAGE = random_text("passage", 60)
ORIGINAL = random_text("original", 3000)

# The data quality issues and the email address are synthetic.
DIRTY_DOCUMENTS = [
    Document(100, "too short"),
    Document(101, "buy now and save more " * 30),
    Document(102, random_text("symbols", 80).replace(" ", " ## ")),
    Document(103, None),
    *make_documents([ORIGINAL, ORIGINAL, f"{ORIGINAL} appended"], first=110),
    Document(120, f"{random_text('first', 40)},{PASSAGE}"),
    Document(121, f"{PASSAGE}.{random_text('second', 40)}"),
    Document(130, f"{random_text('letter', 40)} ann@example.org"),
]
EXPECTED_TEXTS_BY_ID = {
    document.doc_id: document.text for document in CLEAN_DOCUMENTS
} | {
    110: ORIGINAL,
    120: f"{random_text('first', 40)},",
    121: f".{random_text('second', 40)}",
    130: f"{random_text('letter', 40)} [EMAIL]",
}


def _run(spark, documents, data_dir):
    create_documents_df(spark, documents).write.parquet(
        str(data_dir / "documents.parquet")
    )
    return corpus_pipeline.run(spark, str(data_dir)).collect()


def test_each_stage_changes_only_targeted_documents(spark):
    documents_df, changed_ids_by_stage = (
        create_documents_df(spark, CLEAN_DOCUMENTS + DIRTY_DOCUMENTS),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, documents_df, ""))
        changed_df = documents_df.select("doc_id", "text").exceptAll(
            result_df.select("doc_id", "text")
        )
        documents_df, changed_ids_by_stage[name] = result_df, {
            row.doc_id for row in changed_df.collect()
        }
    assert changed_ids_by_stage == {
        "quality_rules": {100, 101, 102, 103},
        "simhash_near_dedup": {111, 112},
        "suffix_array_dedup": {120, 121},
        "pii": {130},
    }
    assert {row.doc_id: (row.text, row.n_chars) for row in documents_df.collect()} == {
        doc_id: (text, len(text)) for doc_id, text in EXPECTED_TEXTS_BY_ID.items()
    }


def test_pipeline_packs_only_retained_text(spark, tmp_path):
    pieces = _run(spark, CLEAN_DOCUMENTS + DIRTY_DOCUMENTS, tmp_path)
    token_ids_by_doc = {
        doc_id: [*brute_force.encode_words(text), END_OF_DOCUMENT_ID]
        for doc_id, text in EXPECTED_TEXTS_BY_ID.items()
    }
    assert sum(brute_force.validated_sequence_lengths(pieces, CONTEXT_WINDOW)) == sum(
        map(len, token_ids_by_doc.values())
    )
    for piece in pieces:
        expected_bytes = np.array(
            token_ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length],
            "<u4",
        ).tobytes()
        assert (piece.ids, piece.ids_crc32) == (
            expected_bytes,
            zlib.crc32(expected_bytes),
        )


@pytest.mark.parametrize(
    ("documents", "kept"),
    [([], set()), (EDGE_CASE_DOCUMENTS, {None, 5, 6, 7, 8, 9, 11, -13})],
)
def test_pipeline_handles_empty_and_edge_case_input(spark, tmp_path, documents, kept):
    assert {piece.doc_id for piece in _run(spark, documents, tmp_path)} == kept
