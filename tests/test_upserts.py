from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from coldshelf import ParquetDatabase
from coldshelf.operators.upserts import distinct_rows, get_latest_per_key, upsert
from coldshelf.session import create_literal_df
from tests.support import row_multiset

SCHEMA = "id bigint, code string"

tables = st.dictionaries(
    st.integers(0, 7), st.sampled_from(["a", "A", "b", "", None])
).map(lambda codes_by_id: list(codes_by_id.items()))


def test_upsert_overwrites_existing_row_including_nulls(spark):
    existing_df = create_literal_df(spark, [(1, "a"), (2, "b")], SCHEMA)
    incoming_df = create_literal_df(spark, [(2, None), (3, "c")], SCHEMA)
    upserted_df = upsert(existing_df, incoming_df, ["id"])
    assert row_multiset(upserted_df) == Counter([(1, "a"), (2, None), (3, "c")])
    assert row_multiset(upsert(upserted_df, incoming_df, ["id"])) == row_multiset(
        upserted_df
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(stored=tables, incoming=tables)
def test_upsert_with_multiple_unique_keys_matches_row_by_row_upsert(
    spark, tmp_path_factory, stored, incoming
):
    expected = stored
    for key, code in sorted(incoming):
        expected = [
            row
            for row in expected
            if row[0] != key and (code is None or row[1] != code)
        ]
        expected.append((key, code))

    table = ParquetDatabase(spark, tmp_path_factory.mktemp("upserts")).table("codes")
    table.overwrite(create_literal_df(spark, stored, SCHEMA))
    table.upsert(create_literal_df(spark, incoming, SCHEMA), ["id"], unique=[["code"]])
    assert row_multiset(table.rows) == Counter(expected)


def test_get_latest_per_key_deduplicates_only_non_null_keys(spark):
    rows = [
        (1, None),
        (1, "Z"),
        (1, "é"),
        (1, "a"),
        (2, None),
        (None, "x"),
        (None, "x"),
    ]
    latest_df = get_latest_per_key(
        create_literal_df(spark, rows, SCHEMA), ["id"], order=["code"]
    )
    assert row_multiset(latest_df) == Counter(
        [(1, "é"), (2, None), (None, "x"), (None, "x")]
    )


def test_distinct_rows_removes_only_exact_duplicates_with_map_columns(spark):
    df = spark.sql(
        "VALUES (1, map('a', 1)), (1, map('a', 1)), (1, map('a', 2)) AS t(id, m)"
    )
    assert sorted(row.m["a"] for row in distinct_rows(df).collect()) == [1, 2]
