"""Test column expressions against known results. All contact details are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tellerlake.functions import checks, dates, money, parsing, text
from tests.building import make_df

TODAY = date(2025, 1, 1)


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


@pytest.fixture(
    params=[("UTC", "true"), ("America/St_Johns", "false")], ids=["utc", "elsewhere"]
)
def check(request, spark):
    """Return a helper that asserts a column function's output across time zones and ANSI modes."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", request.param[0])
    session.conf.set("spark.sql.ansi.enabled", request.param[1])

    def assert_results(func, input_types: str, cases: dict) -> None:
        columns = [f"c{i}" for i, _ in enumerate(input_types.split())]
        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in zip(columns, input_types.split())
        )
        df = make_df(
            session, schema, [key if len(columns) > 1 else (key,) for key in cases]
        )
        results = df.select(func(*map(F.col, columns))).toArrow().column(0).to_pylist()
        assert dict(zip(cases, results)) == cases

    return assert_results


def test_title_case_splits_words_on_spaces_only(check):
    cases = {" aSHA ": "Asha", "o'NEIL": "O'neil", "ann-MARIE  lee": "Ann-marie  Lee"}
    check(
        text.title_case,
        "string",
        cases | {"\tbo": "\tbo", "ИРА é": "Ира É", None: None},
    )


def test_masks_emails_and_phone_numbers(check):
    emails = {
        "asha@x.test": "as***@x.test",
        "b@x.test": "b@***@x.test",
        "ab@c@d": "ab***@c@d",
    }
    check(text.mask_email, "string", emails | {"plain": "pl***@", None: None})
    phones = {
        "5550100123": "******0123",
        "12": "******12",
        "": "******",
        "1😀345": "******😀345",
    }
    check(text.mask_phone, "string", phones | {None: None})


def test_parse_date_requires_valid_date_in_exact_format(check):
    invalid = [
        "2023-02-29",
        "2024-1-5",
        " 2024-01-05",
        "2024-01-05\n",
        "2024",
        "0000-01-01",
        "",
        None,
    ]
    valid = {"2024-02-29": date(2024, 2, 29), "1582-10-10": date(1582, 10, 10)}
    check(parsing.parse_date, "string", valid | dict.fromkeys(invalid))


def test_parse_timestamp_defaults_to_utc(check):
    valid = {
        "2024-03-10": utc(2024, 3, 10),
        "2024-03-10 02:30": utc(2024, 3, 10, 2, 30),
        "\t2024-03-10T02:30:05.25 ": utc(2024, 3, 10, 2, 30, 5, 250_000),
        "2024-03-10T02:30:05Z": utc(2024, 3, 10, 2, 30, 5),
        " 2024-03-10 08:00:00+05:30\n": utc(2024, 3, 10, 2, 30),
        "2024-03-09 23:00:00.5-0330": utc(2024, 3, 10, 2, 30, 0, 500_000),
    }
    invalid = [
        "10:30:00",
        "2024",
        "2024-02-30",
        "2024-03-10 24:00",
        "10/03/2024 02:30:00",
        "",
        None,
    ]
    check(parsing.parse_timestamp, "string", valid | dict.fromkeys(invalid))


def test_parse_double(check):
    valid = {" +1.5E2 ": 150.0, "-.5": -0.5, "Infinity": float("inf")}
    check(
        parsing.parse_double,
        "string",
        valid | dict.fromkeys(["1,5", "3%", "INR 4", "", None]),
    )


def test_strict_parsing_error_includes_invalid_value(spark):
    df = make_df(spark, "amount string", [(None,), ("1,5",)])
    parsed_amount = parsing.require_parsed(
        F.col("amount"), parsing.parse_double(F.col("amount")), "amount"
    )
    assert df.limit(1).select(parsed_amount).first()[0] is None
    with pytest.raises(SparkRuntimeException, match="Unreadable amount: 1,5"):
        df.select(parsed_amount).collect()


def test_only_membership_check_propagates_null(check):
    check(
        lambda c: checks.is_one_of(c, ["ATM"]),
        "string",
        {"ATM": True, "atm": False, None: None},
    )
    check(checks.filled, "string", {" ": True, "": False, None: False})
    check(
        checks.is_email, "string", {"a.b+c@x-y.test": True, "a@x.t": False, None: False}
    )
    check(
        checks.positive,
        "double",
        {0.0: False, float("nan"): True, 1e-9: True, None: False},
    )


def test_date_checks_use_inclusive_bounds(check):
    too_early = date(1899, 12, 31)
    tomorrow = date(2025, 1, 2)
    date_cases = {
        date(1900, 1, 1): True,
        TODAY: True,
        None: True,
        too_early: False,
        tomorrow: False,
    }
    check(lambda c: checks.is_plausible_date(c, TODAY), "date", date_cases)
    period_cases = {(TODAY, None): True, (TODAY, TODAY): True, (TODAY, tomorrow): True}
    period_cases |= dict.fromkeys(
        [(TODAY, too_early), (tomorrow, None), (tomorrow, tomorrow), (None, None)],
        False,
    )
    check(
        lambda start, end: checks.is_valid_period(start, end, TODAY),
        "date date",
        period_cases,
    )


def test_closing_date_must_be_consistent_with_status(check):
    valid = [
        ("Closed", TODAY),
        ("Active", None),
        ("Dormant", None),
        (None, TODAY),
        (None, None),
    ]
    cases = dict.fromkeys(valid, True) | {
        ("Closed", None): False,
        ("Active", TODAY): False,
    }
    check(checks.closing_fits_status, "string date", cases)


def test_utc_date_and_hour_before_and_after_epoch(check):
    pre_epoch = utc(1969, 12, 31, 23, 59, 59, 999_999)
    post_epoch = utc(2999, 1, 1, 23, 59, 59, 999_999)
    check(
        dates.utc_date,
        "timestamp",
        {pre_epoch: date(1969, 12, 31), post_epoch: date(2999, 1, 1)},
    )
    check(
        dates.utc_hour, "timestamp", {pre_epoch: 23, post_epoch: 23, utc(2024, 1, 1): 0}
    )


def test_to_cents_rounds_decimal_representation(check):
    cases = {
        1.005: "1.01",
        2.675: "2.68",
        0.004: "0.00",
        999999999999999.9: "999999999999999.90",
    }
    check(
        money.to_cents,
        "double",
        {amount: Decimal(cents) for amount, cents in cases.items()},
    )


def test_to_utc_date_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        dates.to_utc_date(datetime(2025, 1, 1))
    assert dates.months_before(date(2025, 1, 15), 3) == date(2024, 10, 1)
