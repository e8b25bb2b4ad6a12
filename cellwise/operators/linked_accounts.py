"""Accounts that belong together because they share an e-mail address, phone number or handset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwise.operators.components import connected_components

MIN_PHONE_DIGITS = 7


def account_traits(customers: DataFrame, devices: DataFrame) -> DataFrame:
    """Distinct (CustomerID, kind, value) of everything that can tie accounts together."""
    email = F.lower(F.trim("Email"))
    phone = F.regexp_replace("PhoneNumber", "[^0-9]", "")
    held = [customers.select("CustomerID", F.lit("email").alias("kind"), email.alias("value"))
            .filter(F.contains("value", F.lit("@"))),
            customers.select("CustomerID", F.lit("phone").alias("kind"), phone.alias("value"))
            .filter(F.length("value") >= MIN_PHONE_DIGITS),
            devices.select("CustomerID", F.lit("handset").alias("kind"), F.col("IMEI").alias("value"))
            .filter(F.col("value").rlike(r"\A[0-9]{15}\z"))]
    return held[0].unionByName(held[1]).unionByName(held[2]).filter("CustomerID IS NOT NULL").distinct()


def linked_accounts(customers: DataFrame, devices: DataFrame) -> DataFrame:
    """One row per account that is linked with another, directly or through others.

    Accounts that share a value are each linked with the smallest of them, so
    a value held by many accounts gives as many links, not all pairs.
    ``GroupID`` is the smallest id of the group.
    """
    traits = account_traits(customers, devices)
    shared = (traits.groupBy("kind", "value").agg(F.min("CustomerID").alias("b"), F.max("CustomerID").alias("last"))
              .filter("b < last").drop("last"))
    links = traits.join(shared, ["kind", "value"]).select(F.col("CustomerID").alias("a"), "b").filter("a != b")
    groups = connected_components(links).select(F.col("id").alias("CustomerID"), F.col("component").alias("GroupID"))
    sizes = groups.groupBy("GroupID").agg(F.count(F.lit(1)).alias("GroupSize"))
    return groups.join(sizes, "GroupID").select("CustomerID", "GroupID", "GroupSize")
