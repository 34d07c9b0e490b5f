import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from coldshelf.llm import simhash
from coldshelf.llm.batches import map_groups
from coldshelf.llm.components import connected_components
from coldshelf.llm.simhash import (
    block_masks,
    drop_near_duplicates,
    find_near_duplicates,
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


def _assert_matches_brute_force(spark, documents, max_distance=4, **options):
    rows = find_near_duplicates(
        create_documents_df(spark, documents), max_distance=max_distance, **options
    ).collect()
    unsigned_rows = Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    )
    assert unsigned_rows == brute_force.near_duplicates(documents, max_distance)
    return rows


def _make_text_revisions(seed, num_versions):
    """Yield successive revisions of a text, replacing one word each time."""
    rng = random.Random(seed)
    words = random_text(seed, 600).split()
    for version in range(num_versions):
        words[rng.randrange(len(words))] = f"edit{version}"
        yield " ".join(words)


@given(
    st.sampled_from([0, 10**6, 10**9, 10**11]), st.sets(st.integers(0, 63), max_size=4)
)
def test_similar_fingerprints_share_a_block_at_any_corpus_size(
    num_fingerprints, differing_bits
):
    diff_mask = sum(1 << bit for bit in differing_bits)
    assert any(not mask & diff_mask for mask in block_masks(num_fingerprints, 4))


def test_edge_case_documents_match_brute_force(spark):
    _assert_matches_brute_force(
        spark,
        EDGE_CASE_DOCUMENTS
        + make_documents(["One", "one", "ONE  two\tthree", "É", "é"], first=20),
    )


def test_near_duplicates_are_clustered_transitively(spark):
    rows = _assert_matches_brute_force(
        spark,
        make_documents(
            text for seed in range(3) for text in _make_text_revisions(seed, 50)
        ),
    )
    fingerprints = {row.doc_id: row.fingerprint for row in rows}
    assert (
        max(
            ((row.fingerprint ^ fingerprints[row.component_id]) % 2**64).bit_count()
            for row in rows
        )
        > 4
    )


@pytest.mark.parametrize("max_distance", [0, 9])
def test_splitting_skewed_buckets_across_tasks_preserves_matches(
    spark, large, max_distance
):
    texts = [
        *_make_text_revisions("crowd", 120),
        *[random_text("copy", 50)] * 80,
        *(random_text(n, 20) for n in range(40)),
    ]
    _assert_matches_brute_force(
        spark, make_documents(texts), max_distance, max_bucket=3
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    # Each text is its fingerprint in decimal. Each outlier matches one cluster member; the singleton matches none.
    cluster = range(1024)
    outliers = [0b1111 << 10 | 5, 0b1111 << 14 | 900]
    singleton = 0b11111 << 18
    fingerprints = [*cluster, *outliers, singleton]
    tile_row_counts = []

    def map_groups_spy(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return map_groups(tiles_df, *args)

    monkeypatch.setattr(
        simhash, "fingerprint", lambda text, words: col(text).cast("long")
    )
    monkeypatch.setattr(simhash, "block_masks", lambda count, distance: [-1 << 32])
    monkeypatch.setattr(simhash, "map_groups", map_groups_spy)
    rows = find_near_duplicates(
        create_documents_df(spark, make_documents(map(str, fingerprints))),
        max_bucket=16,
    ).collect()
    assert Counter(row.component_id for row in rows) == {
        0: len(fingerprints) - 1,
        len(fingerprints) - 1: 1,
    }
    assert sum(tile_row_counts) <= 4 * len(fingerprints)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = random_text("group", 50)
    other_text = random_text("other", 50)
    canonical_doc = Document(3, text, "de")
    unique_doc = Document(4, other_text)
    null_id_doc = Document(None, random_text("unnamed", 50))
    documents = [
        Document(5, text.upper()),
        canonical_doc,
        canonical_doc,
        Document(None, text),
        unique_doc,
        null_id_doc,
    ]
    deduplicated_df = drop_near_duplicates(create_documents_df(spark, documents))
    assert row_multiset(deduplicated_df) == Counter(
        [canonical_doc, unique_doc, null_id_doc]
    )
    assert get_executed_plan(deduplicated_df).count("Exchange hashpartitioning") == 2


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    path = rng.sample(range(300), 300)
    pairs = [*zip(path, path[1:]), *((999, leaf) for leaf in range(600, 800))]
    pairs += [rng.sample(range(-400, 0), 2) for _ in range(250)]
    edges = {(max(pair), min(pair)) for pair in pairs}
    nodes = {node for edge in edges for node in edge}
    components = brute_force.components(
        nodes, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    roots_df = connected_components(
        create_literal_df(spark, edges, "node long, to long")
    )
    assert row_multiset(roots_df) == Counter(
        (node, min(component))
        for component in components
        for node in component - {min(component)}
    )
