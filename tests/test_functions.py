"""Tests for column-level cleaning and casting. All names, addresses and numbers are synthetic and deliberately corrupted."""

from __future__ import annotations

from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import product
from random import Random
from string import ascii_letters

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from tests.comparing import get_column_values
from tests.scale import with_settings
from tillworks.functions.dates import (
    day_first_date,
    to_micros,
    utc,
    utc_date,
    utc_midnight,
    week_start,
)
from tillworks.functions.numbers import strict_cast, to_cents
from tillworks.functions.text import (
    clean_address,
    clean_email,
    clean_name,
    clean_phone,
    column_name,
)
from tillworks.plans.customers import clean_customers
from tillworks.sources.deliveries import RAW_CUSTOMERS
from tillworks.tables import CUSTOMER_FIELDS


@pytest.fixture
def check(frame):
    """Assert that a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, cases: dict, data_type: str = "string") -> None:
        input_df = frame(f"value {data_type}", [(value,) for value in cases])
        assert (
            dict(zip(cases, get_column_values(input_df, column_fn(F.col("value")))))
            == cases
        )

    return assert_cases


def test_clean_email_removes_only_line_feeds(check):
    check(
        clean_email,
        {
            "ann\n@shop.example\n\n": "ann@shop.example",
            " A@B\r": " A@B\r",
            "": "",
            None: None,
        },
    )


def test_clean_address_replaces_consecutive_line_feeds_with_one_space(check):
    check(
        clean_address,
        {
            "9 Mill \n\nRow": "9 Mill  Row",
            "a\nb\r\nc\n": "a b\r c ",
            "": "",
            None: None,
        },
    )


def test_clean_name_normalizes_corrupted_names(check):
    cases = {
        "Ann Lee": "Ann Lee",
        "A77nn L%1ee": "Ann Lee",
        "Jo hn van Oak": "Johnvan Oak",
        "Ann Lee": "AnnLee",
        " ' 'O'Hara\t\n Jr ": "O'Hara Jr",
        "Zoë Ünal": "Zonal",
        "123": "",
        None: None,
    }
    check(clean_name, cases)


def test_clean_name_matches_python_reference_for_all_short_strings(check):
    def clean_name_reference(text: str) -> str:
        words = (
            "".join(char for char in text if char in ascii_letters + "' \n")
            .lstrip("' \n")
            .split()
        )
        return "".join(
            word if word[0].islower() else f" {word}" for word in words
        ).strip()

    texts = (
        "".join(chars)
        for length in range(6)
        for chars in product("Ab' \n4é", repeat=length)
    )
    check(clean_name, {text: clean_name_reference(text) for text in texts})


def test_clean_phone_formats_valid_numbers_and_flags_invalid_ones(check):
    cases = {
        "555-010-0199": "555-010-0199",
        "(555) 010.0199": "555-010-0199",
        "555010-0199 ext 42": "555-010-0199x42",
        "001-555-010-0199": "001-555-0100x199",
        "1234567890" * 4: "123-456-7890x" + "1234567890" * 2,
        **dict.fromkeys(
            ["555010019", "５５５０１００１９９", "#ERROR!", "", None], "Invalid phone"
        ),
    }
    check(clean_phone, cases)


def test_clean_customers_drops_only_null_and_placeholder_names(frame):
    names = ["Ann", "", "42", "nan", None, "NaN", " N4aN "]
    customers_df = frame(CUSTOMER_FIELDS, [{"customer_name": name} for name in names])
    assert get_column_values(clean_customers(customers_df), "customer_name") == [
        "Ann",
        "",
        "",
        "nan",
    ]
    assert get_column_values(
        clean_customers(customers_df, ["NaN", "nan", ""]), "customer_name"
    ) == ["Ann"]


def test_clean_customers_is_idempotent(spark, sample):
    cleaned_df = clean_customers(RAW_CUSTOMERS.read(spark, sample))
    assert clean_customers(cleaned_df).collect() == cleaned_df.collect()


def test_dates_are_parsed_day_first(check):
    valid_cases = {
        "01/1/2025": date(2025, 1, 1),
        "9/11/2024": date(2024, 11, 9),
        "29/02/2000": date(2000, 2, 29),
        "10/10/1582": date(1582, 10, 10),
        "1/1/0001": date.min,
        "31/12/9999": date.max,
    }
    invalid_inputs = [
        *(
            "29/2/1900",
            "31/4/2024",
            "1/13/2024",
            "0/1/2024",
            "1/1/0000",
            "1/1/24",
            "1/1/20245",
            "001/1/2024",
        ),
        *(
            "2024-01-01",
            " 1/1/2024",
            "1/1/2024\n",
            "\n1/1/2024",
            "1/1/2024 10:00",
            "１/1/2024",
            "--",
            "$1",
            "",
            None,
        ),
    ]
    check(day_first_date, valid_cases | dict.fromkeys(invalid_inputs))


def test_date_parsing_matches_python_for_all_day_month_combinations(check):
    def date_or_none(*parts: int) -> date | None:
        try:
            return date(*parts)
        except ValueError:
            return None

    date_parts = product((2023, 2024, 2100), range(14), range(33))
    check(
        day_first_date,
        {
            f"{day}/{month}/{year}": date_or_none(year, month, day)
            for year, month, day in date_parts
        },
    )


def test_to_cents_rounds_decimal_repr_half_away_from_zero(check):
    rng = Random(1)
    amounts = [
        1.005,
        -1.005,
        2.675,
        0.004,
        9e17,
        *(rng.randrange(-(10**7), 10**7) / 1000 for _ in range(2000)),
    ]
    rounded = {
        amount: Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for amount in amounts
    }
    check(
        to_cents,
        rounded | dict.fromkeys([1e18, float("inf"), float("nan"), None]),
        "double",
    )


def test_to_cents_rounds_strings_and_exact_float_values(check):
    check(
        to_cents, {"70.6049": Decimal("70.60"), "8.0899": Decimal("8.09"), "n/a": None}
    )
    check(to_cents, {2.675: Decimal("2.67"), 0.125: Decimal("0.13")}, "float")


def test_strict_cast_accepts_only_plain_numeric_strings(check):
    invalid_ints = dict.fromkeys(
        ["4512.0", "NaN", " 7", "7\n", "1e3", "2147483648", "", None]
    )
    check(
        lambda col: strict_cast(col, "int"),
        {"007": 7, "+7": 7, "-2147483648": -(2**31)} | invalid_ints,
    )
    invalid_doubles = dict.fromkeys(
        ["$4.50", "4,50", "4f", "NaN", "Infinity", "0x10", ".", ""]
    )
    check(
        lambda col: strict_cast(col, "double"),
        {"4.5": 4.5, ".5": 0.5, "-5.": -5.0, "1E3": 1000.0} | invalid_doubles,
    )


def test_labels_are_normalized_to_column_names(check):
    check(
        column_name,
        {"Order ID": "order_id", "SHIP  MODE ": "ship__mode_", "row_id": "row_id"},
    )


def test_date_functions_ignore_session_time_zone(spark, check):
    sunday = date(2024, 3, 10)
    monday = date(2024, 3, 11)
    with with_settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        check(
            utc_date,
            {
                utc(2024, 3, 10, 23, 59): sunday,
                utc(1969, 12, 31, 23): date(1969, 12, 31),
            },
            "timestamp",
        )
        check(
            lambda day: unix_micros(utc_midnight(day)),
            {monday: to_micros(utc(2024, 3, 11))},
            "date",
        )
        check(week_start, {sunday: date(2024, 3, 4), monday: monday}, "date")
