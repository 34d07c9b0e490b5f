import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from coldshelf.operators.joins import KeySet, find_heavy_hitters, join_lookup, matching
from coldshelf.session import create_literal_df
from tests.support import get_executed_plan, settings, row_multiset

NUM_ROWS = 24_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 7 and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    return spark.range(NUM_ROWS, numPartitions=16).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, large, skewed, how):
    lookup_df = spark.range(0, NUM_ROWS, 7).selectExpr("int(id) AS key", "-id AS value")
    joined_df = join_lookup(skewed, lookup_df, ["key"], how)
    assert joined_df.columns[:2] == skewed.columns
    assert row_multiset(joined_df) == row_multiset(
        skewed.join(lookup_df, "key", how).select(joined_df.columns)
    )


@pytest.mark.parametrize("packed", [False, True])
def test_hot_key_is_spread_across_partitions(spark, large, skewed, packed):
    keys_df = spark.range(NUM_ROWS).toDF("key")
    with settings(spark, {"spark.sql.shuffle.partitions": 32}):
        joined_df = (
            matching(skewed, keys_df)
            if packed
            else join_lookup(skewed, keys_df, ["key"], "left")
        )
        partition_counts = row_multiset(joined_df.select(spark_partition_id()))
    assert max(partition_counts.values()) < NUM_ROWS / 8


def test_small_lookup_is_broadcast_without_shuffle(spark, skewed):
    plan = get_executed_plan(matching(skewed, spark.range(10).toDF("key")))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_packed_keys_match_exactly_at_word_boundaries_and_bigint_limits(spark, large):
    boundaries = [-(2**63), -65, -64, -1, 0, 63, 64, 2**32, 2**63 - 1]
    values = [*boundaries, *range(-200, 200), None]
    keys = boundaries + random.Random(1).sample(range(-200, 200), 150) + [None, 0]
    df, keys_df = (
        create_literal_df(spark, zip(ids), "id bigint") for ids in (values, keys)
    )
    key_set = KeySet(keys_df)
    expected_matches = Counter(
        (value,) for value in values if value is not None and value in keys
    )
    assert row_multiset(key_set.matching(df)) == expected_matches
    assert row_multiset(key_set.without(df)) == Counter(zip(values)) - expected_matches


@pytest.mark.parametrize("packed", [False, True])
def test_hits_per_distinguishes_fully_and_partially_matched_groups(
    spark, request, packed
):
    if packed:
        request.getfixturevalue("large")
    groups = {
        "all": [1, 1, 70, -3],
        "same word": [1, 2],
        "other word": [1, 999],
        "null": [70, None],
    }
    rows = [
        (group, key)
        for group, keys in (groups | {"none": [2, None]}).items()
        for key in keys
    ]
    key_set = KeySet(create_literal_df(spark, zip([-3, 1, 70, 71]), "id bigint"))
    hits = key_set.hits_per(
        "part", create_literal_df(spark, rows, "part string, id bigint")
    ).collect()
    assert {group: count == len(groups[group]) for group, count in hits} == {
        group: group == "all" for group in groups
    }


def test_empty_key_set_matches_no_rows(spark, large):
    key_set = KeySet(spark.range(5).filter("id > 9"))
    assert (
        key_set.matching(spark.range(5)).count(),
        key_set.without(spark.range(5)).count(),
    ) == (0, 5)


def test_key_range_filter_is_pushed_down_to_large_table_scan(spark, large, tmp_path):
    spark.range(1000).write.parquet(str(tmp_path / "table"))
    plan = get_executed_plan(
        matching(spark.read.parquet(str(tmp_path / "table")), spark.range(130, 150))
    )
    assert "GreaterThanOrEqual(id,128), LessThanOrEqual(id,191)" in plan


def test_finds_heavy_hitters_in_high_cardinality_column(spark):
    key_expr = (
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS key"
    )
    ((value, count, total),) = find_heavy_hitters(
        spark.range(500_000).selectExpr(key_expr), "key", 0.0075
    ).collect()
    assert (value, total) == (-1, 500_000)
    assert count == pytest.approx(5000, abs=500)
