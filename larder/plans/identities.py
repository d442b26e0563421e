"""Who is behind the customer accounts: accounts that share an email or a phone belong to one person."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from larder.operators.components import connected_components

_OUTER_SPACE = r"^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$"


def same_email(email: Column) -> Column:
    """An email in lower case without white space around it, whatever its kind."""
    return F.regexp_replace(F.lower(email), _OUTER_SPACE, "")


def same_phone(phone: Column) -> Column:
    """The digits of a phone number without leading zeros."""
    return F.regexp_replace(F.regexp_replace(phone, "[^0-9]", ""), "^0+", "")


def customer_identities(customers: DataFrame, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Per customer, the smallest customer id of the same person and how many accounts that person holds.

    Every account is linked to the first one with the same email and to the first with the
    same phone, so a value that very many share costs one link each.  Chains of links join
    accounts that share nothing themselves.  Null and empty values link nobody.
    """
    customers = keep(customers.select("customer_id", "email", "phone"), "customers")
    marks = customers.select("customer_id", F.explode(F.array(
        F.struct(F.lit("email").alias("kind"), same_email(F.col("email")).alias("value")),
        F.struct(F.lit("phone").alias("kind"), same_phone(F.col("phone")).alias("value")))).alias("mark")).filter("mark.value <> ''")
    firsts = marks.groupBy("mark").agg(F.min("customer_id").alias("first"), F.max("customer_id").alias("last")).filter("first < last")
    links = marks.join(firsts, "mark").select(F.col("customer_id").alias("src"), F.col("first").alias("dst"))
    persons = connected_components(links, keep).select(F.col("node").alias("customer_id"), F.col("component").alias("person_id"))
    told = customers.select("customer_id").join(persons, "customer_id", "left").withColumn("person_id", F.coalesce("person_id", "customer_id"))
    accounts = told.groupBy("person_id").agg(F.count("*").alias("accounts"))
    return told.join(accounts, "person_id").select("customer_id", "person_id", "accounts")
