from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col

from coldshelf.functions.rows import fingerprint, whole_row
from coldshelf.functions.times import try_parse_bound, seconds_between, tick
from coldshelf.session import create_literal_df
from tests.support import settings


def _evaluate_expression(spark, values, data_type, expression):
    df = create_literal_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression(col("value"))).collect()]


def test_try_parse_bound_requires_exact_format_and_valid_datetime(spark):
    valid = ["2024-02-29", "0001-01-01", "9999-12-31 23:59:59"]
    invalid = [
        "2025-02-29",
        "0000-01-01",
        "2025-07-01 24:00:00",
        "2025-07-01 23:59:60",
        None,
    ]
    invalid += ["2025-07-01\n", "2025-07-01 ", "2025-07-01 00:00", "٢٠٢٥-٠٧-٠١"]
    parsed = _evaluate_expression(
        spark, valid + invalid, "string", lambda text: try_parse_bound(text).isNotNull()
    )
    assert parsed == [True] * len(valid) + [False] * len(invalid)


def test_tick_distinguishes_whole_and_fractional_seconds(spark):
    start = datetime(1969, 12, 31, 23, 59, 59)
    timestamps = [
        start + timedelta(microseconds=n) for n in (-1, 0, 1, 999_999, 1_000_000)
    ]
    ticks = _evaluate_expression(spark, timestamps, "timestamp_ntz", tick)
    assert [value - ticks[1] for value in ticks] == [-1, 0, 1, 1, 2]
    assert _evaluate_expression(spark, [datetime.max], "timestamp_ntz", tick)[0] < 2**40


def test_durations_ignore_daylight_saving(spark):
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        df = create_literal_df(
            spark,
            [(datetime(2026, 3, 8), datetime(2026, 3, 9))],
            "a timestamp_ntz, b timestamp_ntz",
        )
        assert df.select(seconds_between(df.a, df.b)).first()[0] == 86400


def test_fingerprint_distinguishes_null_positions_and_column_boundaries(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
    ]
    df = create_literal_df(spark, pairs, "x string, y string")
    assert df.select(fingerprint(df.schema)).distinct().count() == len(pairs)


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("struct<a:string, b:string>", [{"a": "x"}, {"b": "x"}, {}, None]),
        ("array<string>", [["x", None], [None, "x"], ["x"], [None], [], None]),
        ("array<array<int>>", [[[1], [2]], [[1, 2]], [[1, 2], []], [[1, 2], None]]),
        (
            "map<string, timestamp_ntz>",
            [{"k": datetime(2025, 7, 1, 0, 0, 0, n)} for n in (0, 1)] + [{}, None],
        ),
    ],
)
def test_nested_values_are_distinguished_by_nulls_and_element_boundaries(
    spark, kind, values
):
    df = create_literal_df(spark, zip(values), f"value {kind}")
    for row_key_fn in (fingerprint, whole_row):
        assert df.select(row_key_fn(df.schema)).distinct().count() == len(values)


def test_fingerprint_ignores_column_order(spark):
    df = spark.sql("SELECT 1 AS x, 2 AS `y.z`, map('k', 1) AS m")
    reordered_df = df.select("m", "`y.z`", "x")
    original_hash, reordered_hash = df.select(
        fingerprint(df.schema), fingerprint(reordered_df.schema)
    ).first()
    assert original_hash == reordered_hash
