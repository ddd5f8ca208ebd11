"""Entity resolution and link analysis based on names, contact details and transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.functions.text import full_name
from tellerlake.operators.dedup import top_n_per_key
from tellerlake.operators.graph import connected_components, nearest_sources
from tellerlake.operators.similarity import pairs_within_one_edit
from tellerlake.plans import terms

MIN_PHONE_DIGITS = 7


def near_duplicates(customers: DataFrame) -> DataFrame:
    """Pair clean customers with the same birth date and lowercased names within edit distance 1."""
    name = F.lower(full_name(F.col("first_name"), F.col("last_name"))).alias("name")
    normalized_df = customers.select("customer_id", "date_of_birth", "email", name)
    return pairs_within_one_edit(
        normalized_df, "customer_id", "date_of_birth", "name"
    ).selectExpr(
        "a.customer_id AS customer_id_a",
        "b.customer_id AS customer_id_b",
        "a.date_of_birth",
        "distance AS name_distance",
        "a.email <=> b.email AS same_email",
    )


def build_contact_edges(customers: DataFrame, max_holders: int) -> DataFrame:
    """Build edges from the lowest customer ID with each email or phone to all who share it.

    Contacts shared by more than ``max_holders`` customers are treated as placeholders and ignored.
    """
    digits = F.regexp_replace("phone", "[^0-9]", "")
    contacts = (
        customers.withColumn(
            "phone", F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)
        )
        .unpivot("customer_id", ["email", "phone"], "kind", "contact")
        .filter("contact IS NOT NULL")
    )
    # max_holders + 1 rows are enough to detect a placeholder, so avoid collecting the rest.
    return (
        top_n_per_key(
            contacts, ["kind", "contact"], ["customer_id"], max_holders + 1, "place"
        )
        .groupBy("kind", "contact")
        .agg(F.collect_list("customer_id").alias("holders"))
        .filter(F.size("holders").between(2, max_holders))
        .selectExpr("array_min(holders) AS src", "explode(holders) AS dst")
    )


def find_identity_clusters(customers: DataFrame, max_holders: int = 20) -> DataFrame:
    """Assign each clean customer to a connected component of the shared-contact graph."""
    clusters = connected_components(build_contact_edges(customers, max_holders))
    return customers.join(
        clusters, F.col("customer_id") == F.col("node"), "left"
    ).selectExpr(
        "customer_id",
        "coalesce(component, customer_id) AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )


def build_transfer_edges(fact: DataFrame) -> DataFrame:
    """Build an edge per reference number whose completed transfers involve exactly two accounts."""
    is_completed_transfer = terms.is_completed() & terms.is_type(*terms.TRANSFER_TYPES)
    return (
        fact.filter(is_completed_transfer & (F.col("reference_number") != ""))
        .select("reference_number", "account_id")
        .distinct()
        .groupBy("reference_number")
        .agg(F.min("account_id"), F.max("account_id"), F.count("*"))
        .toDF("reference_number", "src", "dst", "accounts")
        .filter("accounts = 2")
        .select("src", "dst")
    )


def compute_transfer_exposure(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return accounts reachable via transfers from a dormant or closed account, with hop counts."""
    sources = accounts.filter(F.col("account_status").isin("Dormant", "Closed")).select(
        "account_id"
    )
    reachable_df = nearest_sources(build_transfer_edges(fact), sources)
    return reachable_df.toDF("account_id", "hops", "nearest_source_id")
