"""Business predicates and aggregates over fact rows, shared by KPIs, reports and monitors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellerlake.functions.money import sum_if

# Transaction types by cash flow direction. The feeds do not specify a direction for transfers.
INFLOW_TYPES = ("Deposit", "Interest Credit")
OUTFLOW_TYPES = ("Withdrawal", "Payment", "Fee")
TRANSFER_TYPES = ("Transfer",)


def is_completed() -> Column:
    return F.col("transaction_status") == "Completed"


def is_failed() -> Column:
    return F.col("transaction_status") == "Failed"


def is_reversed() -> Column:
    return F.col("transaction_status") == "Reversed"


def is_type(*types: str) -> Column:
    return F.col("transaction_type").isin(*types)


def is_customer_initiated() -> Column:
    """Match transactions made through a customer channel, excluding system-generated ones."""
    return F.col("transaction_channel") != "System"


def is_merchant_payment() -> Column:
    """Match completed payments with a non-empty merchant name."""
    return is_completed() & is_type("Payment") & (F.col("merchant_name") != "")


def flow_totals() -> list[Column]:
    """Return aggregate expressions for total inflows, outflows and transfers."""
    flows = {
        "inflow": INFLOW_TYPES,
        "outflow": OUTFLOW_TYPES,
        "transfer": TRANSFER_TYPES,
    }
    amount = F.col("amount")
    return [
        sum_if(is_type(*types), amount).alias(f"total_{flow}")
        for flow, types in flows.items()
    ]


def activity_totals() -> list[Column]:
    """Return aggregate expressions for transaction count, failed count and completed value."""
    return [
        F.count("*").alias("transaction_count"),
        F.count_if(is_failed()).alias("failed_count"),
        sum_if(is_completed(), F.col("amount")).alias("completed_value"),
    ]
