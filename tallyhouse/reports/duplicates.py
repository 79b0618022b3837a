"""Entity resolution reports that find duplicates in the address and customer dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import coalesce_zero
from tallyhouse.functions.text import normalize_whitespace, strip
from tallyhouse.model import ADDRESS, CUSTOMER, FACTS
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.scratch import materialize
from tallyhouse.operators.skew import salted_join
from tallyhouse.sources.warehouse import read_tables

MIN_PHONE_DIGITS = 7


def address_variant_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group addresses that differ only in case and whitespace, and count the facts that reference each."""
    snapshot = read_tables(spark, location)
    # Whitespace normalization removes newlines, so a newline is a safe field delimiter.
    match_key = F.concat_ws(
        "\n", *(normalize_whitespace(F.lower(name)) for name in ADDRESS.natural_key)
    )
    addresses = snapshot.table(ADDRESS.table).select(
        "address_key", match_key.alias("place")
    )
    groups = addresses.groupBy("place").agg(
        F.min("address_key").alias("main_key"), F.count("*").alias("group_size")
    )
    variants = salted_join(
        addresses, groups.filter("group_size > 1"), "place", "address_key"
    )
    variant_counts = variants.join(
        snapshot.table(FACTS).groupBy("address_key").count(), "address_key", "left"
    )
    return variant_counts.select(
        "address_key", "main_key", "group_size", coalesce_zero("count").alias("facts")
    )


def customer_identity_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Cluster customer accounts that are transitively linked by shared phone numbers or emails.

    Accounts that share a contact each get an edge to the one with the lowest key, rather than pairwise
    edges, so the graph has at most two edges per account.
    """
    customers = read_tables(spark, location).table(CUSTOMER.table)
    contacts = customers.select(
        "customer_key", F.explode(_usable_contacts()).alias("contact")
    ).dropna()
    contact_groups = contacts.groupBy("contact").agg(
        F.min("customer_key").alias("target"), F.count("*").alias("holders")
    )
    edges = salted_join(
        contacts, contact_groups.filter("holders > 1"), "contact", "customer_key"
    )
    components = materialize(
        connected_components(edges.selectExpr("customer_key AS source", "target"))
    )
    clusters = components.groupBy("leader").agg(
        F.min("node").alias("first"), F.count("*").alias("size")
    )
    assignments = salted_join(components, clusters, "leader", "node").withColumnRenamed(
        "node", "customer_key"
    )
    return customers.join(assignments, "customer_key", "left").selectExpr(
        "customer_key",
        "customer_id",
        "coalesce(first, customer_key) AS cluster_key",
        "coalesce(size, 1) AS cluster_size",
    )


def _usable_contacts() -> Column:
    """Return an array of the normalized phone and email, each null if it is a placeholder.

    Only emails contain '@', so the two types of contact cannot collide.
    """
    digits = F.regexp_replace("phone_number", "[^0-9]", "")
    is_valid_phone = (F.length(digits) >= MIN_PHONE_DIGITS) & (
        F.replace(digits, F.substring(digits, 1, 1)) != ""
    )
    email = F.lower(strip("email"))
    return F.array(F.when(is_valid_phone, digits), F.when(email.contains("@"), email))
