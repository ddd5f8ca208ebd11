"""Report tests with hand-calculated results and boundary values around each threshold."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tellerlake.analytics import balances, customers
from tellerlake.plans.bank import Bank
from tellerlake.quality import outcomes
from tellerlake.risk import sequences
from tellerlake.sources.extract import YEAR_END
from tests.building import after, make_fact, make_df, collect_tuples

TICK = 1e-6


def make_transaction_on_day(
    day: str, transaction_type: str, amount: float, **values
) -> dict:
    row = {
        "transaction_date": date.fromisoformat(day),
        "transaction_type": transaction_type,
        "amount": amount,
    }
    return row | values


@pytest.fixture(scope="module")
def ledger(spark):
    rows = [
        make_transaction_on_day("2024-02-20", "Withdrawal", 1100),
        make_transaction_on_day("2023-12-31", "Deposit", 1000),
        make_transaction_on_day("2024-03-01", "Fee", 1.005),
        make_transaction_on_day("2024-03-01", "Interest Credit", 2.0049),
        make_transaction_on_day("2024-03-02", "Transfer", 7),
        make_transaction_on_day(
            "2024-03-02", "Deposit", 7, transaction_status="Failed"
        ),
        make_transaction_on_day("2024-03-02", "Deposit", 1e15),
    ]
    accounts = [("A1", 3.65), ("A2", 0.0), (None, 1.0)]
    return make_fact(spark, rows), make_df(
        spark, "account_id string, interest_rate double", accounts
    )


def test_running_balances_are_ordered_by_booking_date_and_round_half_up(ledger):
    balances_df = balances.running_balances(ledger[0])
    assert collect_tuples(
        balances_df, "posting_number", "transaction_id", "balance"
    ) == [
        (1, "T1", 1000),
        (2, "T0", -100),
        (3, "T2", Decimal("-101.01")),
        (4, "T3", Decimal("-99.01")),
    ]


def test_statements_carry_balance_forward_through_inactive_months(ledger):
    rows = collect_tuples(balances.monthly_statements(*ledger, 2024))
    months = [date(2024, month, 1) for month in range(1, 13)]
    assert [row[:2] for row in rows] == [
        (account, m) for account in ("A1", "A2") for m in months
    ]
    assert [tuple(map(float, row[2:])) for row in (*rows[:3], rows[11], rows[12])] == [
        (1000, 0, 0, 1000, 0),
        (1000, 0, 1100, -100, 1),
        (-100, 2, 1.01, -99.01, 2),
        (-99.01, 0, 0, -99.01, 0),
        (0, 0, 0, 0, 0),
    ]


def test_interest_accrues_only_on_positive_daily_balances(ledger):
    rows = collect_tuples(balances.interest_accruals(*ledger, 2024))
    assert len(rows) == 12
    january, february, march = (tuple(map(float, row[2:])) for row in rows[:3])
    assert january == pytest.approx((1000, 1000, 3.1, 0))
    assert february == pytest.approx((-100, (19 * 1000 - 10 * 100) / 29, 1.9, 0))
    assert march == pytest.approx((-99.01, -99.01, 0, 2))


def test_rfm_scores_count_strictly_lower_ranked_customers(spark):
    payments = {
        "C1": [(1, 5)],
        "C2": [(1, 5.004)],
        "C3": [(2, 5.005)],
        "C4": [(1, 1), (31, 1)],
    }
    rows = [
        make_transaction_on_day(
            f"2024-12-{day:02}", "Payment", amount, customer_id=customer_id
        )
        for customer_id, customer_payments in payments.items()
        for day, amount in customer_payments
    ]
    fact_df = make_fact(spark, [*rows, make_transaction_on_day("2024-12-31", "Fee", 9)])
    assert collect_tuples(customers.rfm_scores(fact_df, date(2025, 1, 1))) == [
        ("C1", 31, 1, 5, 1, 1, 2),
        ("C2", 31, 1, 5, 1, 1, 2),
        ("C3", 30, 1, Decimal("5.01"), 3, 1, 4),
        ("C4", 1, 2, 2, 4, 4, 1),
    ]


def test_detects_double_charges_within_two_minutes(spark):
    rows = [
        after(0),
        after(120),
        after(240 + TICK),
        after(240 + TICK),
        after(1, amount=10.01),
    ]
    double_charges_df = sequences.find_double_charges(make_fact(spark, rows))
    columns = ("transaction_id", "previous_transaction_id", "gap_seconds")
    assert collect_tuples(double_charges_df, *columns) == [
        ("T1", "T0", 120),
        ("T3", "T2", 0),
    ]


def test_matches_retries_strictly_after_failure_and_within_ten_minutes(spark):
    rows = [*(after(seconds, "Failed") for seconds in (-TICK, 0, 600)), after(600)]
    columns = ("transaction_id", "retry_transaction_id", "seconds_to_retry")
    retries = collect_tuples(sequences.match_retries(make_fact(spark, rows)), *columns)
    assert retries == [("T0", None, None), ("T1", "T3", 600), ("T2", None, None)]


def test_hour_and_day_velocity_windows_exclude_lower_bound(spark):
    rows = [
        after(0),
        after(3600 - TICK, "Failed"),
        after(3600),
        after(86400 - TICK),
        after(86400),
    ]
    velocity_rows = collect_tuples(sequences.compute_velocity(make_fact(spark, rows)))
    assert [row[3:] for row in velocity_rows] == [
        (1, 1, 0, 10),
        (2, 2, 1, 10),
        (2, 3, 1, 20),
        (1, 4, 1, 30),
        (2, 4, 1, 30),
    ]


def test_outlier_requires_ten_peers_and_amount_over_eight_times_lower_median(spark):
    rows = [{"amount": amount} for amount in (1, 2, 3, 4, 10, 20, 30, 40, 80, 80.01)]
    rows += [{"currency": None, "amount": amount} for amount in (*[1] * 8, 999)]
    columns = ("amount", "median_amount", "peer_count")
    assert collect_tuples(
        sequences.find_amount_outliers(make_fact(spark, rows)), *columns
    ) == [(80.01, 10, 10)]


def test_rejections_are_traced_to_root_cause_record(spark):
    # The customer data is synthetic.
    def make_account(
        account_id: str,
        customer_id: str,
        branch_id: str,
        account_type: str | None = "Savings",
    ) -> tuple:
        return account_id, customer_id, branch_id, account_type, "Active", "2020-01-01"

    def make_payment(index: int, account_id: str | None) -> tuple:
        return (
            f"T{index}",
            account_id,
            "Payment",
            "ATM",
            "Completed",
            "5",
            "INR",
            *["2024-01-01"] * 2,
        )

    payment_account_ids = ["A1", "A2", "A2", "A3", "A4", "A5", "A6", None]
    records = {
        "customers": [
            ("C1", "Ann", "Lee", "ann@example.test"),
            ("C2", "Bo", "Li", "no address"),
        ],
        "branches": [("B1", *[None] * 4, "Metro")],
        "accounts": [
            make_account("A1", "C1", "B1"),
            make_account("A2", "C2", "B9"),
            make_account("A3", "C2", "B1"),
            make_account("A4", "C1", "B9"),
            make_account("A5", "C1", "B1", "Loan"),
            make_account("A6", "C1", "B1", None),
        ],
        "transactions": [
            make_payment(*args) for args in enumerate(payment_account_ids)
        ],
    }

    def make_raw_df(feed):
        rows = [(row_id, *row) for row_id, row in enumerate(records[feed.name])]
        columns = list(feed.columns)[: len(rows[0]) - 1]
        return make_df(
            spark,
            ", ".join(["row_id long", *(f"{name} string" for name in columns)]),
            rows,
        )

    assert collect_tuples(
        outcomes.find_root_causes(Bank(make_raw_df, YEAR_END, ["row_id"]))
    ) == [
        ("accounts", None, "missing", 1, 0, 5),
        ("accounts", "A5", "Invalid account type", 1, 1, 5),
        ("accounts", "A6", "undecided", 1, 1, 5),
        ("branches", "B9", "missing", 1, 1, 5),
        ("customers", "C2", "Invalid email format", 3, 2, 15),
    ]
