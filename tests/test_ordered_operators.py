"""Test running aggregates, id ranges and intervals against brute-force reference implementations."""

import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, spark_partition_id

from coldshelf.operators import id_ranges, intervals
from coldshelf.operators.running import running
from coldshelf.session import create_literal_df
from tests.support import row_multiset

pytestmark = pytest.mark.usefixtures("large")


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_aggregates_match_window_functions(spark, inclusive):
    df = spark.range(900).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 5 WHEN 1 THEN id % 11 END AS g",
        "nullif(hash(id) % 9, 0) AS v",
    )
    window_spec = Window.partitionBy("g").orderBy(desc("id"))
    window_spec = window_spec.rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    expected_df = df.select(
        "*",
        coalesce(F.sum("v").over(window_spec), lit(0)),
        F.max("v").over(window_spec),
    )
    actual_df = running(
        df, [desc("id")], ["g"], {"sum": col("v")}, {"max": col("v")}, inclusive
    )
    assert row_multiset(actual_df) == row_multiset(expected_df)


def test_single_group_is_spread_across_partitions(spark):
    numbered_df = running(spark.range(8000), ["id"], sums={"number": lit(1)})
    partition_counts = row_multiset(
        numbered_df.select(spark_partition_id(), expr("number - id"))
    )
    assert {offset for _, offset in partition_counts} == {1}
    assert max(partition_counts.values()) < 3000


@pytest.fixture(scope="module")
def gappy_ids():
    sampled_ids = random.Random(3).sample(range(-300, 300), 380)
    return sorted(
        {*sampled_ids, *range(640, 840), -(2**62), 2**40, 2**40 + 1, 2**63 - 1}
    )


def _make_tables(spark, values):
    return {
        "gappy": create_literal_df(
            spark, zip(values + values[:50] + [None]), "id bigint"
        ),
        "single": create_literal_df(spark, [(5,)], "id int"),
        "empty": create_literal_df(spark, [], "id bigint"),
    }


def test_split_into_batches(spark, gappy_ids):
    expected = [("single", 1, 5, 5, 1, 1, 1)]
    for batch_number, start in enumerate(range(0, len(gappy_ids), 37), 1):
        batch = gappy_ids[start : start + 37]
        counts = len(batch), start + len(batch), len(gappy_ids)
        expected.append(("gappy", batch_number, batch[0], batch[-1], *counts))
    assert row_multiset(
        id_ranges.split_into_batches(_make_tables(spark, gappy_ids), 37)
    ) == Counter(expected)


def test_find_id_gaps(spark, gappy_ids):
    expected = [
        ("gappy", a + 1, b - 1, b - a - 1) for a, b in pairwise(gappy_ids) if b > a + 1
    ]
    assert row_multiset(
        id_ranges.find_id_gaps(_make_tables(spark, gappy_ids))
    ) == Counter(expected)


class TestIntervals:
    """Test interval operators on (turn, lo, hi) windows, some with lo > hi, and (id, tick, last_turn, weight) points."""

    chance = random.Random(5)
    windows = [(0, 0, 2**40 - 1)]
    points = [(-1, 2**40 - 1, None, 1)]
    for number in range(1, 60):
        start = chance.randrange(300)
        windows.append((number, start, start + chance.choice((-3, 0, 1, 8, 70))))
    for number in range(200):
        turn = chance.choice((None, chance.randrange(60)))
        points.append(
            (number, chance.choice((64, chance.randrange(400))), turn, number % 5)
        )

    @pytest.fixture
    def frames(self, spark):
        return (
            create_literal_df(spark, self.windows, "turn int, lo bigint, hi bigint"),
            create_literal_df(
                spark, self.points, "id int, tick bigint, last_turn int, weight int"
            ),
        )

    def test_window_totals(self, frames):
        expected = {
            turn: sum(weight for _, tick, _, weight in self.points if lo <= tick <= hi)
            for turn, lo, hi in self.windows
        }
        actual_df = intervals.window_totals(frames[0], ["turn"], frames[1], ["weight"])
        assert dict(actual_df.collect()) == expected

    def test_window_totals_at_turn(self, frames):
        expected = {
            turn: sum(
                weight
                for _, tick, last_turn, weight in self.points
                if lo <= tick <= hi and (last_turn is None or turn <= last_turn)
            )
            for turn, lo, hi in self.windows
        }
        windows_df = frames[0].withColumn("name", col("turn"))
        actual_df = intervals.window_totals_at_turn(
            windows_df, ["name"], frames[1], ["weight"]
        )
        assert dict(actual_df.collect()) == expected

    def test_assigns_highest_priority_covering_window_to_each_point(self, frames):
        expected = {
            point_id: max(turn for turn, lo, hi in self.windows if lo <= tick <= hi)
            for point_id, tick, _, _ in self.points
        }
        actual_df = intervals.assign_segments(
            frames[1],
            ["id"],
            intervals.split_into_segments(frames[0], col("turn"), F.max),
        )
        assert dict(actual_df.select("id", "segment.winner").collect()) == expected

    def test_finds_gaps_only_between_disjoint_windows(self, spark):
        windows = [
            (1, 9),
            (2, 3),
            (9, 12),
            (13, 14),
            (20, 16),
            (30, 31),
            (30, 30),
            (50, 40),
        ]
        gaps_df = intervals.find_window_gaps(
            create_literal_df(spark, windows, "a int, b int"), "a", "b"
        )
        assert row_multiset(gaps_df) == Counter([(12, 13), (14, 30)])
