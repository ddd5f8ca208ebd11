"""Definitions of the four feeds: keys, column cleaning functions and validation rules."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellerlake.functions import checks
from tellerlake.functions.parsing import (
    PARSERS,
    parse_date,
    parse_double,
    parse_timestamp,
)
from tellerlake.functions.text import lower_case, title_case, upper_case
from tellerlake.operators.validation import Rule

# Allowed values for categorical columns from the bank's source systems.
BRANCH_TYPES = ("Metro", "Semi-Urban", "Urban", "Rural")
ACCOUNT_TYPES = ("Savings", "Current", "Salary", "Business")
ACCOUNT_STATUSES = ("Active", "Dormant", "Closed")
TRANSACTION_TYPES = (
    "Payment",
    "Deposit",
    "Transfer",
    "Withdrawal",
    "Fee",
    "Interest Credit",
)
TRANSACTION_STATUSES = ("Completed", "Failed", "Reversed")
CHANNELS = ("Mobile", "Internet Banking", "Branch", "ATM", "System")

# The order in which raw records arrived: by load, then by record number within the load.
ARRIVAL_ORDER = ("ingestion_date", "row_id")


@dataclass(frozen=True, eq=False)
class Feed:
    """The definition of a source feed.

    ``columns`` maps each known column to its cleaning function, or to None to leave it unchanged.
    ``rules`` are in priority order. ``parents`` maps a foreign key rule's flag to the feed whose
    clean keys it references. ``unpublished`` columns are excluded from the clean table.
    """

    name: str
    key: str
    columns: Mapping[str, Callable[[Column], Column] | None] = field(repr=False)
    rules: tuple[Rule, ...] = field(repr=False)
    parents: Mapping[str, Feed] = field(default_factory=dict, repr=False)
    unpublished: Sequence[str] = ()

    @property
    def typed_columns(self) -> list[str]:
        return [name for name, func in self.columns.items() if func in PARSERS]

    @cached_property
    def cleaned(self) -> Mapping[str, Column]:
        """The cleaning expression for each known column."""
        return {
            name: func(F.col(name)) if func else F.col(name)
            for name, func in self.columns.items()
        }

    @property
    def with_ancestors(self) -> list[Feed]:
        """The feed's ancestors in dependency order, followed by the feed itself."""
        ancestors = [
            feed for parent in self.parents.values() for feed in parent.with_ancestors
        ]
        return [*ancestors, self]


def _allowed_values_rule(
    flag: str, reason: str, column: str, allowed: Sequence[str]
) -> Rule:
    return Rule(flag, reason, lambda _: checks.is_one_of(F.col(column), allowed))


def _foreign_key_rule(flag: str, reason: str) -> Rule:
    """Build a rule that reads the flag set by the join with the parent feed."""
    return Rule(flag, reason, lambda _: F.col(flag))


# Column names match the source files. Flags and reasons match the published quarantine tables.
CUSTOMERS = Feed(
    name="customers",
    key="customer_id",
    columns={
        "customer_id": None,
        "first_name": title_case,
        "last_name": title_case,
        "email": lower_case,
        "phone": F.trim,
        "address": F.trim,
        "date_of_birth": parse_date,
        "updated_at": None,
    },
    rules=(
        Rule(
            "is_valid_customer_id",
            "Invalid or missing customer_id",
            lambda _: checks.filled(F.col("customer_id")),
        ),
        Rule(
            "is_valid_email",
            "Invalid email format",
            lambda _: checks.is_email(F.col("email")),
        ),
        Rule(
            "is_valid_name",
            "Missing or invalid name",
            lambda _: checks.filled(F.col("first_name"), F.col("last_name")),
        ),
        Rule(
            "is_valid_date",
            "Invalid date of birth",
            lambda today: checks.is_plausible_date(F.col("date_of_birth"), today),
        ),
    ),
    unpublished=("updated_at",),
)

BRANCHES = Feed(
    name="branches",
    key="branch_id",
    columns={
        "branch_id": None,
        "branch_name": title_case,
        "city": title_case,
        "state": title_case,
        "region": title_case,
        "branch_type": None,
        "branch_status": title_case,
        "opening_date": parse_date,
    },
    rules=(
        Rule(
            "is_valid_branch_id",
            "Invalid or missing branch_id",
            lambda _: checks.filled(F.col("branch_id")),
        ),
        Rule(
            "is_valid_branch_type",
            "Invalid branch type",
            lambda _: checks.is_true(
                checks.is_one_of(F.col("branch_type"), BRANCH_TYPES)
            ),
        ),
        # This checks the opening date, but the reason text must not change: consumers match on it.
        Rule(
            "is_valid_date",
            "Invalid date of birth",
            lambda today: checks.is_plausible_date(F.col("opening_date"), today),
        ),
    ),
)

ACCOUNTS = Feed(
    name="accounts",
    key="account_id",
    columns={
        "account_id": F.trim,
        "customer_id": F.trim,
        "branch_id": F.trim,
        "account_type": title_case,
        "account_status": title_case,
        "opening_date": parse_date,
        "closing_date": parse_date,
        "currency": upper_case,
        "account_tier": title_case,
        "interest_rate": parse_double,
    },
    rules=(
        _foreign_key_rule(
            "is_valid_customer", "Customer ID not found in customers table"
        ),
        _foreign_key_rule("is_valid_branch", "Branch ID not found in branches table"),
        _allowed_values_rule(
            "is_valid_account_type",
            "Invalid account type",
            "account_type",
            ACCOUNT_TYPES,
        ),
        _allowed_values_rule(
            "is_valid_account_status",
            "Invalid account status",
            "account_status",
            ACCOUNT_STATUSES,
        ),
        Rule(
            "is_valid_dates",
            "Invalid account dates (opening/closing date)",
            lambda today: checks.is_valid_period(
                F.col("opening_date"), F.col("closing_date"), today
            ),
        ),
        Rule(
            "is_valid_status_date",
            "Account status and closing date mismatch",
            lambda _: checks.closing_fits_status(
                F.col("account_status"), F.col("closing_date")
            ),
        ),
    ),
    parents={"is_valid_customer": CUSTOMERS, "is_valid_branch": BRANCHES},
)

TRANSACTIONS = Feed(
    name="transactions",
    key="transaction_id",
    columns={
        "transaction_id": F.trim,
        "account_id": F.trim,
        "transaction_type": title_case,
        "transaction_channel": F.trim,
        "transaction_status": title_case,
        "amount": parse_double,
        "currency": upper_case,
        "transaction_date": parse_date,
        "transaction_timestamp": parse_timestamp,
        "merchant_name": F.trim,
        "merchant_category": title_case,
        "reference_number": F.trim,
        "created_at": parse_timestamp,
    },
    rules=(
        _foreign_key_rule("is_valid_account", "Account ID not found in accounts table"),
        _allowed_values_rule(
            "is_valid_transaction_type",
            "Invalid transaction type",
            "transaction_type",
            TRANSACTION_TYPES,
        ),
        _allowed_values_rule(
            "is_valid_transaction_status",
            "Invalid transaction status",
            "transaction_status",
            TRANSACTION_STATUSES,
        ),
        _allowed_values_rule(
            "is_valid_channel",
            "Invalid transaction channel",
            "transaction_channel",
            CHANNELS,
        ),
        Rule(
            "is_valid_amount",
            "Invalid or missing amount",
            lambda _: checks.positive(F.col("amount")),
        ),
        Rule(
            "is_valid_dates",
            "Invalid transaction dates",
            lambda today: checks.has_occurred(
                F.col("transaction_date"), F.col("transaction_timestamp"), today
            ),
        ),
    ),
    parents={"is_valid_account": ACCOUNTS},
)

# In dependency order: parent feeds come before their children.
FEEDS = (CUSTOMERS, BRANCHES, ACCOUNTS, TRANSACTIONS)
