import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from coldshelf import TablePolicy
from coldshelf.files import Folder
from coldshelf.operators.compare import group_digests, transfer_counts
from coldshelf.operators.durations import DurationModel
from coldshelf.operators.estimates import approx_weighted_percentiles
from coldshelf.operators.integrity import spot_check
from coldshelf.operators.key_summary import KeyBloomFilter
from coldshelf.session import create_literal_df
from tests.support import row_multiset


@pytest.mark.parametrize("kind", ["bigint", "string"])
@pytest.mark.parametrize(
    ("selected", "stored", "converted"),
    [
        ([1, 1, 2], [1, 2, 3], 3),
        ([1, 1, 2], [2, 3, 4], 1),
        ([1, 2], [1, 1, 2], 1),
        ([1, 2], [1, 2, 3, 3], 2),
        ([1, None], [1, None], 1),
    ],
)
def test_row_counts_as_converted_when_key_is_stored_exactly_once(
    spark, kind, selected, stored, converted
):
    dfs = (
        create_literal_df(spark, zip(keys), "id bigint").select(col("id").cast(kind))
        for keys in (selected, stored)
    )
    counts = transfer_counts(*dfs, ["id"])
    assert counts == {"target_total_rows": len(selected), "converted_rows": converted}


def test_digest_depends_on_row_content_but_not_order(spark):
    groups = {
        "original": [(1, None), (2, 3)],
        "reordered": [(2, 3), (1, None)],
        "null moved": [(None, 1), (2, 3)],
        "values swapped": [(1, 3), (2, None)],
        "first twice": [(1, None), (1, None)],
        "second twice": [(2, 3), (2, 3)],
    }
    rows = [(name, *row) for name, group_rows in groups.items() for row in group_rows]
    digests = {}
    for name in groups:
        group_df = create_literal_df(spark, rows, "g string, a int, b int").filter(
            col("g") == name
        )
        digests[name] = (
            group_digests(group_df.drop("g"), lit("all").alias("g")).first().digest
        )
    assert digests.pop("reordered") == digests["original"]
    assert len(set(digests.values())) == len(digests)


def test_spot_check_sample_is_stratified_deterministic_and_representative(spark):
    df = spark.range(3000).selectExpr(
        "id", "make_date(2025, if(id < 2980, 1, 2), 5) AS day"
    )
    policy = TablePolicy(key=("id",), time="day")
    sample = row_multiset(spot_check(df, df.filter("id < 1500"), policy, per_month=50))
    assert sample == row_multiset(
        spot_check(df.repartition(3), df.filter("id < 1500"), policy, 50)
    )
    january_statuses = [
        status for _, _, month_rows, status in sample if month_rows == 2980
    ]
    assert (len(january_statuses), len(sample)) == (50, 70)
    assert 15 <= january_statuses.count("same") <= 35


@pytest.mark.parametrize("size", [0, 1, 500, 200_000])
def test_bloom_filter_is_compact_and_reports_only_missing_keys(spark, tmp_path, size):
    KeyBloomFilter.of(spark.range(0, 2 * size, 2), ["id"]).save(tmp_path / "summary")
    assert (
        sum(file.stat().st_size for file in (tmp_path / "summary").iterdir())
        <= 2 * size + 4096
    )

    probe_df = spark.range(2 * size + 100).selectExpr("int(id)")
    missing_df = KeyBloomFilter.load(spark, tmp_path / "summary").missing(probe_df)
    assert missing_df.filter(f"id % 2 = 0 AND id < {2 * size}").isEmpty()
    assert missing_df.count() >= 0.98 * (size + 100)


def test_weighted_percentiles_match_cumulative_weights(spark):
    rng = random.Random(4)
    weights = {value: rng.choice((1, 1, 2, 3, 7, 100)) for value in range(20_000)}
    weights[12_345] = sum(weights.values()) // 2
    df = create_literal_df(spark, weights.items(), "value int, weight bigint")
    percentiles = approx_weighted_percentiles(
        df, "value", "weight", range(5, 100, 5)
    ).collect()
    assert len(percentiles) == 19
    for percent, value, total in percentiles:
        weight_below = sum(
            weight for other_value, weight in weights.items() if other_value < value
        )
        assert total == sum(weights.values())
        assert (
            100 * weight_below / total - 0.2
            <= percent
            <= 100 * (weight_below + weights[value]) / total + 0.2
        )


def test_duration_model_fit_is_robust_to_outliers(spark, tmp_path):
    rng, transfers = random.Random(2), []
    for i in range(600):
        table = rng.choice("ab")
        row_count = 1000 * rng.randrange(1, 50)
        seconds = (
            2 + row_count * {"a": 0.001, "b": 0.004}[table] + row_count / 1000 * (i % 3)
        )
        stall_seconds = 5000.0 if i % 50 == 0 else 0.0
        transfers.append(
            (i, table, row_count, 1000, i % 3, False, seconds + stall_seconds, seconds)
        )
    transfers_df = create_literal_df(
        spark,
        transfers,
        "n int, table_name string, target_total_rows bigint, batch_size int, sleep_time int,"
        " is_move boolean, actual_seconds double, usual_seconds double",
    )
    DurationModel.fit(transfers_df.filter("n < 400"), ["a", "b"]).save(
        spark, Folder(spark, tmp_path)
    )
    abs_error = F.abs(
        DurationModel.load(spark, tmp_path).seconds() - col("usual_seconds")
    )
    assert transfers_df.filter("n >= 400").agg(F.max(abs_error)).first()[0] < 1
