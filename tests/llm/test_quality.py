import random
from collections import Counter

import numpy as np
import pytest

from coldshelf.llm import sketch
from coldshelf.llm.quality import (
    QualityPolicy,
    Rule,
    evaluate_quality,
    filter_by_quality,
)
from coldshelf.session import create_literal_df
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    Document,
    create_documents_df,
    make_documents,
    random_text,
)
from tests.support import get_executed_plan, row_multiset


def _assert_matches_brute_force(spark, documents):
    quality_df = evaluate_quality(create_documents_df(spark, documents))
    assert row_multiset(
        quality_df.select("doc_id", *brute_force.compute_text_stats(""))
    ) == Counter(
        (document.doc_id, *brute_force.compute_text_stats(document.text).values())
        for document in documents
    )
    assert quality_df.where("kept IS NULL OR kept AND base_failed").isEmpty()


def _get_rejection_reasons(spark, documents, *policy):
    quality_df = evaluate_quality(create_documents_df(spark, documents), *policy)
    return {
        row.doc_id: row.broken_rules for row in quality_df.where("NOT kept").collect()
    }


def _make_hashtag_text(seed):
    return " ".join(
        f"#{word}" if index % 3 == 0 else word
        for index, word in enumerate(random_text(seed, 60).split())
    )


def test_matches_brute_force_on_edge_cases(spark):
    _assert_matches_brute_force(spark, EDGE_CASE_DOCUMENTS)


def test_matches_brute_force_on_random_small_vocabulary_text(spark):
    rng = random.Random(8)
    fragments = ["a ", "a ", "b ", "\n", " \n", "#é📦 ", " ", "\r\n"]
    _assert_matches_brute_force(
        spark,
        make_documents("".join(rng.choices(fragments, k=n % 70)) for n in range(500)),
    )


def test_base_rules_at_threshold_boundaries(spark):
    phrase = random_text("phrase", 5)
    texts = [
        random_text(1, 9),
        random_text(1, 10),
        f"{phrase} {random_text(2, 39)} {phrase}",
        f"{phrase} {random_text(2, 40)} {phrase}",
    ]
    assert _get_rejection_reasons(spark, make_documents(texts)) == {0: [], 2: []}


def test_detects_outliers_per_source(spark, large):
    news_docs = make_documents((random_text(n, 60) for n in range(200)), source="news")
    forum_docs = make_documents(
        map(_make_hashtag_text, range(40)), first=200, source=None
    )
    hashtag_outliers = [
        Document(-1, _make_hashtag_text("stray"), source="news"),
        Document(-2, _make_hashtag_text("stray"), source="small"),
    ]
    uppercase_outlier = Document(-3, random_text("loud", 60).upper(), source=None)
    assert _get_rejection_reasons(
        spark, [*news_docs, *forum_docs, *hashtag_outliers, uppercase_outlier]
    ) == {
        -1: ["symbols"],
        -2: ["symbols"],
        -3: ["capitals"],
    }


def test_keeps_clean_documents_in_group_dominated_by_duplicates(spark):
    texts = [random_text("copy", 60)] * 100 + [
        f"{random_text(n, 60).capitalize()} & so on." for n in range(20)
    ]
    assert _get_rejection_reasons(spark, make_documents(texts)) == {}


def test_metric_equal_to_outlier_threshold_passes(spark):
    policy = QualityPolicy(
        [Rule("symbols", "n_symbols", least_spread=1.0)], by=(), fence=2.0
    )
    texts = [f"{random_text(n, 20)} {'#' * max(n - 20, 0)}" for n in range(24)]
    assert _get_rejection_reasons(spark, make_documents(texts), policy) == {
        23: ["symbols"]
    }


def test_filter_keeps_exactly_the_rows_that_pass_evaluation(spark, large):
    documents_df = create_documents_df(
        spark,
        EDGE_CASE_DOCUMENTS
        + make_documents((random_text(n, 30) for n in range(40)), first=100),
    )
    filtered_df = filter_by_quality(documents_df)
    assert row_multiset(filtered_df.select("doc_id")) == row_multiset(
        evaluate_quality(documents_df).where("kept").select("doc_id")
    )
    assert row_multiset(filtered_df) <= row_multiset(documents_df)
    assert filtered_df.where("doc_id = 7").count() == 3


def test_filter_plan_has_no_python_udfs_or_hash_shuffles(spark):
    plan = get_executed_plan(
        filter_by_quality(
            create_documents_df(spark, EDGE_CASE_DOCUMENTS).selectExpr(
                "*", "NULL AS untyped"
            )
        )
    )
    assert not [
        operator
        for operator in ("Python", "Arrow", "Pandas", "hashpartitioning")
        if operator in plan
    ]


def test_merged_sketches_match_global_sketch_and_meet_error_bound(spark):
    values = np.append(np.random.default_rng(0).lognormal(size=3000), np.zeros(500))
    values_df = create_literal_df(
        spark, [*enumerate(values), (0, None)], "n long, value double"
    ).selectExpr("n % 7 AS part", "0 AS whole", "value")
    merged_df = sketch.merged(
        sketch.sketches(values_df, "value", ["whole", "part"]), ["whole"]
    )
    assert row_multiset(merged_df) == row_multiset(
        sketch.sketches(values_df, "value", ["whole"])
    )

    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    approx_quantiles = (
        sketch.quantiles(merged_df, ["whole"], probabilities)
        .select(*probabilities)
        .first()
    )
    exact_quantiles = np.quantile(
        values, list(probabilities.values()), method="inverted_cdf"
    )
    assert list(approx_quantiles) == pytest.approx(
        exact_quantiles, rel=sketch.RELATIVE_ERROR
    )
