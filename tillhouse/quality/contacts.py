"""Customer contact cleansing and identity resolution by shared email or phone number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.components import find_component_roots
from tillhouse.operators.lookup import lookup_join


def cleanse_contacts(contacts: DataFrame) -> DataFrame:
    """Add ``email_clean`` (INVALID without an @) and ``phone_clean`` (UNKNOWN if null), keeping the original columns."""
    return contacts.selectExpr(
        "*",
        "IF(contains(email, '@'), email, 'INVALID') AS email_clean",
        "coalesce(phone, 'UNKNOWN') AS phone_clean",
    )


def cluster_identities(
    contacts: DataFrame, max_customers_per_contact: int = 20
) -> DataFrame:
    """Cluster customers into connected components linked by a shared email or phone number.

    Values shared by more than ``max_customers_per_contact`` customers are ignored as placeholders, such as a POS
    default. For other values, each customer is linked to the minimum customer ID sharing it, avoiding pairwise edges.
    """
    identified_contacts = contacts.filter("customer_id IS NOT NULL")
    normalized = (
        identified_contacts.selectExpr(
            "customer_id",
            "lower(trim(email)) AS email",
            "regexp_replace(phone, '[^0-9]', '') AS digits",
        )
        .selectExpr(
            "customer_id",
            "stack(2, IF(email LIKE '_%@%_', email, NULL), IF(length(digits) >= 7, digits, NULL)) AS contact",
        )
        .filter("contact IS NOT NULL")
        .distinct()
    )
    contact_stats = normalized.groupBy("contact").agg(
        F.count("*").alias("holders"), F.min("customer_id").alias("least_holder")
    )
    edges = lookup_join(
        normalized,
        contact_stats.filter(f"holders BETWEEN 2 AND {max_customers_per_contact}"),
        ["contact"],
        "inner",
    )
    roots = find_component_roots(edges, "customer_id", "least_holder").toDF(
        "customer_id", "cluster_id"
    )

    customers = (
        identified_contacts.select("customer_id")
        .distinct()
        .join(roots, "customer_id", "left")
    )
    members = customers.selectExpr(
        "customer_id", "coalesce(cluster_id, customer_id) AS cluster_id"
    )
    members_with_counts = lookup_join(
        members, roots.groupBy("cluster_id").count(), ["cluster_id"]
    )
    return members_with_counts.selectExpr(
        "customer_id", "cluster_id", "1 + coalesce(count, 0) AS cluster_size"
    )
