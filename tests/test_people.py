"""Tests for customer entity resolution. All names and contact details are synthetic."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations, product
from random import Random

import pytest

from tests.comparing import assert_same_rows, run_sql_spec
from tillworks.analytics.people import (
    customer_golden_ids,
    customer_golden_records,
    profit_by_person,
)
from tillworks.functions.dates import utc

EARLIER, LATER = utc(2022, 1, 1), utc(2023, 1, 1)
SHARED_PHONE = "555-010-0000"

# Accounts grouped by their expected golden ID.
PEOPLE = {
    "A-1": [
        {
            "customer_id": "A-1",
            "customer_name": "Annabel Lee",
            "email": "ann@x.example",
            "address": "1 Elm Row",
        },
        {
            "customer_id": "A-2",
            "customer_name": "Anabel Lea",
            "email": "ANN@x.example\n",
            "phone": "555 010 0001",
        },
        {
            "customer_id": "A-3",
            "customer_name": "Anabel Leah",
            "phone": "(555) 010-0001",
        },
        {"customer_id": "a-1 ", "customer_name": "42"},
    ],
    "B-1": [
        {
            "customer_id": "B-1",
            "customer_name": "Bruno Oak",
            "email": "b@x.example",
            "phone": "5550100002",
        },
        {
            "customer_id": "B-2",
            "customer_name": "Bruno Maplewood",
            "email": "b@x.example",
            "phone": "5550100002",
        },
    ],
    "C-1": [
        {
            "customer_id": f"C-{number}",
            "customer_name": "Al Li",
            "email": "al@x.example",
        }
        for number in (1, 2)
    ],
    "short": [
        {"customer_id": "short", "customer_name": "Al Lu", "email": "al@x.example"}
    ],
    **{
        name: [{"customer_id": name, "customer_name": name, "phone": "555-010-0003"}]
        for name in ("Mark Smith", "Mary Smith", "Gary Smyth")
    },
    "housemate": [
        {
            "customer_id": "housemate",
            "customer_name": "Carlo Lee",
            "address": "1 Elm Row",
        }
    ],
    "namesake": [
        {
            "customer_id": "namesake",
            "customer_name": "Annabel Lee",
            "phone": SHARED_PHONE,
        }
    ],
    "colleague": [
        {
            "customer_id": "colleague",
            "customer_name": "Dora Birch",
            "phone": SHARED_PHONE,
        }
    ],
    "nameless 1": [
        {
            "customer_id": "nameless 1",
            "customer_name": "",
            "phone": SHARED_PHONE,
            "email": "NaN",
        }
    ],
    "nameless 2": [
        {
            "customer_id": "nameless 2",
            "customer_name": "",
            "phone": SHARED_PHONE,
            "email": "NaN",
        }
    ],
}


@pytest.fixture(scope="module")
def people(archive) -> str:
    accounts = [
        account | {"landed_at": LATER if i else EARLIER}
        for accounts in PEOPLE.values()
        for i, account in enumerate(accounts)
    ]
    invalid_accounts = [
        {"customer_name": "No Id", "email": "b@x.example"},
        {"customer_id": "no name"},
    ]
    profits = [
        ("A-1", 1.0),
        ("A-3", 2.0),
        ("A-3", 2.0),
        ("namesake", 8.0),
        ("B-2", None),
        ("stranger", 16.0),
    ]
    orders = [
        {"customer_id": customer, "profit": profit} for customer, profit in profits
    ]
    return archive(raw_customers=accounts * 2 + invalid_accounts, raw_orders=orders)


@pytest.mark.usefixtures("as_if_huge")
def test_accounts_merge_only_on_strong_matches(spark, people):
    expected = [
        (account["customer_id"], golden_id)
        for golden_id, accounts in PEOPLE.items()
        for account in accounts
    ]
    assert_same_rows(customer_golden_ids(spark, people), expected)


def test_golden_record_uses_earliest_name_and_latest_valid_contact_details(
    spark, people
):
    records = {
        row["golden_id"]: row
        for row in customer_golden_records(spark, people).toArrow().to_pylist()
    }
    assert {key: row["accounts"] for key, row in records.items()} == {
        key: len(rows) for key, rows in PEOPLE.items()
    }
    actual = [
        records["A-1"][name]
        for name in (
            "customer_name",
            "email",
            "phone",
            "address",
            "first_seen",
            "last_seen",
        )
    ]
    assert actual == [
        "Annabel Lee",
        "ANN@x.example",
        "555-010-0001",
        "1 Elm Row",
        EARLIER,
        LATER,
    ]


def test_profit_is_aggregated_by_golden_id_not_by_name(spark, people):
    profit_df = profit_by_person(spark, people).filter("ordering_accounts > 0")
    expected = [
        ("A-1", "Annabel Lee", 4, 2, Decimal(5)),
        ("namesake", "Annabel Lee", 1, 1, Decimal(8)),
        ("B-1", "Bruno Oak", 2, 1, Decimal(0)),
    ]
    assert_same_rows(profit_df, expected)


def test_sample_accounts_get_one_golden_id_and_do_not_merge_on_shared_phone_alone(
    spark, sample
):
    assignments = customer_golden_ids(spark, sample).collect()
    records = [
        row
        for row in run_sql_spec("clean_customer_records", sample).to_pylist()
        if row["customer_id"]
    ]
    assert sorted(row.customer_id for row in assignments) == sorted(
        {row["customer_id"] for row in records}
    )

    golden_ids = dict(assignments)
    accounts_by_phone = defaultdict(set)
    for row in records:
        if row["phone"] != "Invalid phone":
            accounts_by_phone[row["phone"]].add(row["customer_id"])
    largest_phone_group = max(accounts_by_phone.values(), key=len)
    match_keys = defaultdict(set)
    for row in records:
        values = (row["customer_id"], row["email"], row["address"])
        match_keys[row["customer_id"]] |= {
            "".join(value.lower().split()) for value in values if value
        }
    merged_pairs = [
        (a, b)
        for a, b in combinations(largest_phone_group, 2)
        if golden_ids[a] == golden_ids[b]
    ]
    assert len(largest_phone_group) > 3 and all(
        match_keys[a] & match_keys[b] for a, b in merged_pairs
    )
    merged_count = sum(size - 1 for size in Counter(golden_ids.values()).values())
    assert 0.02 < merged_count / len(golden_ids) < 0.10


def test_finds_injected_duplicates_without_merging_on_high_frequency_phone(
    spark, archive
):
    rng = Random(1)
    first_names = [
        "Mark",
        "Mary",
        "Gary",
        "Cary",
        "Marc",
        "Anna",
        "Anne",
        "Jon",
        "John",
        "Joan",
    ]
    last_names = [
        "".join(parts)
        for parts in product(
            "BDFHKLMPRS", "aeiou", ["ll", "rt", "nd"], ["er", "on", "ey", "s"]
        )
    ]
    accounts = [
        {
            "customer_id": f"A{number}",
            "customer_name": f"{rng.choice(first_names)} {rng.choice(last_names)}",
            "email": f"{number}@x.example",
            "address": f"{number} Elm Row",
            "phone": SHARED_PHONE,
        }
        for number in range(7500)
    ]
    duplicates = []
    for account in accounts[:300]:
        name = account["customer_name"]
        match_field = rng.choice(["email", "address"])
        name_variant = rng.choice([name, name[:-1], name + name[-1], name[:-1] + "x"])
        duplicates.append(
            {
                "customer_id": f"B{account['customer_id']}",
                "customer_name": name_variant,
                match_field: account[match_field],
            }
        )

    golden_ids = dict(
        customer_golden_ids(
            spark, archive(raw_customers=accounts + duplicates)
        ).collect()
    )
    merged = {
        account: golden_id
        for account, golden_id in golden_ids.items()
        if account != golden_id
    }
    assert all(
        account == f"B{golden_id}" for account, golden_id in merged.items()
    ) and len(merged) >= 0.98 * len(duplicates)
