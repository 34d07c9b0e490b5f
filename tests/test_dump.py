from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest

from coldshelf import ParquetDatabase
from coldshelf.plans.repair import load_dump
from coldshelf.session import create_literal_df
from coldshelf.sources.dump import read_dump, write_dump
from tests.support import row_multiset


def _round_trip_dump(df, dump_dir):
    write_dump(df, dump_dir)
    valid_df, invalid_df = read_dump(df.sparkSession, dump_dir, df.schema)
    assert invalid_df.collect() == []
    return valid_df


def test_round_trip_preserves_special_characters(spark, tmp_path):
    tokens = ["", "\\", "N", "n", '"', ",", "\n", "\r", "\0", " ", "\t", "#", "﻿", "📦"]
    texts = [None, "NULL", "x" * 100_000, *map("".join, product(tokens, repeat=3))]
    df = create_literal_df(
        spark, [(text, text) for text in texts], "first string, last string"
    )
    assert row_multiset(_round_trip_dump(df, tmp_path / "dump")) == row_multiset(df)


def test_round_trip_preserves_values_across_data_types(spark, tmp_path):
    df = create_literal_df(
        spark,
        [
            (
                1,
                Decimal("-0.01"),
                0.1,
                b"\0,\n",
                datetime(2025, 7, 1, 0, 0, 0, 1),
                date.min,
                ["a\n,"],
            ),
            (
                2,
                Decimal("9999999999.99"),
                float("inf"),
                b"",
                datetime(1, 1, 2),
                date.max,
                [None],
            ),
            (3, None, None, None, None, None, None),
        ],
        "id int, a decimal(12,2), b double, c binary, d timestamp_ntz, e date, f array<string>",
    )
    assert (
        _round_trip_dump(df, tmp_path / "dump").orderBy("id").collect() == df.collect()
    )


def test_invalid_records_are_quarantined_with_reason(spark, archive, tmp_path):
    # Synthetic data with deliberately malformed records.
    lines = [
        "id,at",
        "1,2025-07-01 00:00:00",
        "2,0000-00-00 00:00:00",
        "3,\\N",
        "4",
        "x,\\N",
        "6,\\N,7",
    ]
    (tmp_path / "dump.csv").write_text("\n".join(lines))
    schema = create_literal_df(spark, [], "id bigint, at timestamp_ntz").schema
    quarantine = ParquetDatabase(spark, tmp_path / "quarantine")
    for _ in range(2):
        load_dump(archive, "t", tmp_path / "dump.csv", schema, quarantine)

    assert row_multiset(archive.read("t")) == {
        (1, datetime(2025, 7, 1)): 1,
        (3, None): 1,
    }
    assert row_multiset(quarantine.read("t").select("reason")) == {
        ("invalid at",): 1,
        ("invalid id",): 1,
        ("wrong number of fields",): 2,
    }


def test_read_fails_when_header_does_not_match_schema(spark, tmp_path):
    (tmp_path / "dump.csv").write_text("b,a\n1,2\n")
    valid_df, _ = read_dump(
        spark,
        tmp_path / "dump.csv",
        create_literal_df(spark, [], "a int, b int").schema,
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        valid_df.collect()
