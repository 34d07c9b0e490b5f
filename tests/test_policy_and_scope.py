from datetime import UTC, date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from coldshelf import Kind, Pace, Policies, Scope
from coldshelf.errors import InvalidJob
from coldshelf.scope import parse_bound, parse_tenants
from tests import edge

THREE_LEVEL_POLICY_TOML = """
notes = { kind = "child", parent = "items", foreign_key = "item_id" }
items = { kind = "child", key = "id", parent = "orders", foreign_key = "order_id" }
orders = { kind = "dated", key = "id", time = "at" }
calls = { kind = "dated", time = "at" }
"""


def test_parents_are_written_first_and_deleted_last():
    policies = Policies.from_toml(THREE_LEVEL_POLICY_TOML)
    assert policies.write_order(policies) == [["orders", "calls"], ["items"], ["notes"]]
    assert policies.delete_order(policies) == [
        ["notes", "calls"],
        ["items"],
        ["orders"],
    ]


def test_undeclared_table_defaults_to_full_copy():
    assert edge.POLICIES["anything"].kind == Kind.FULL


def test_excluded_table_is_skipped_even_if_requested():
    available_tables = ["orders", "batches", "shops"]
    assert edge.POLICIES.requested(available_tables) == ["orders", "shops"]
    assert edge.POLICIES.requested(available_tables, ["batches", "orders"]) == [
        "orders"
    ]


@pytest.mark.parametrize(
    "text",
    [
        'a = { kind = "dated" }',
        'a = { kind = "weekly" }',
        'a = { kind = "full", colour = "red" }',
        'a = { kind = "child" }',
        'a = { kind = "child", parent = "b", foreign_key = "b_id" }',
        'a = { kind = "child", key = "id", parent = "a", foreign_key = "a_id" }',
        'a = { kind = "dated", time = "t" }\nb = { kind = "child", parent = "a", foreign_key = "a" }',
        "a = 1",
        "not toml",
    ],
)
def test_invalid_policies_are_rejected(text):
    with pytest.raises(InvalidJob):
        Policies.from_toml(text)


@pytest.mark.parametrize(
    ("name", "transactional"),
    [
        ("shop", 5),
        ("wholesale", 2),
        ("storefront_archive", 12),
        ("storefront_retention", 15),
    ],
)
def test_presets(name, transactional):
    assert len(Policies.preset(name).transactional()) == transactional


@given(st.datetimes().map(lambda timestamp: timestamp.replace(microsecond=0)))
def test_bounds_round_trip_through_strings(timestamp):
    assert parse_bound(str(timestamp)) == timestamp


def test_date_bound_is_parsed_as_midnight():
    assert (
        parse_bound("2026-07-01")
        == parse_bound(date(2026, 7, 1))
        == datetime(2026, 7, 1)
    )


@pytest.mark.parametrize(
    "bound",
    [
        "",
        "2025-02-30",
        "2025-7-1",
        "20250701",
        " 2025-07-01",
        "2025-07-01T00:00:00",
        None,
    ]
    + ["0000-00-00 00:00:00", "2025-07-01 25:00:00", datetime(2025, 7, 1, tzinfo=UTC)],
)
def test_malformed_bounds_are_rejected(bound):
    with pytest.raises(InvalidJob):
        Scope.between(bound, "2026-07-01")


def test_parse_tenants_accepts_numeric_strings():
    assert parse_tenants(["2444", 7, "7"]) == (7, 2444)
    assert parse_tenants("2444") == (2444,)


@pytest.mark.parametrize("tenant", ["abc", "1 OR 1=1", "", "1.5", str(2**63)])
def test_invalid_tenant_ids_are_rejected(tenant):
    with pytest.raises(InvalidJob):
        parse_tenants([tenant])


@pytest.mark.parametrize("limits", [(0, 0), (10, -1)])
def test_invalid_rate_limit_is_rejected(limits):
    with pytest.raises(InvalidJob):
        Pace(*limits)
