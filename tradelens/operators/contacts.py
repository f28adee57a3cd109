"""Retailer contact list: filters, top-k and joins to retailer orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def missing_email(contacts: DataFrame) -> DataFrame:
    """Contacts whose email is null, empty, or exactly the text ``NULL``."""
    email = F.col("email")
    return contacts.where(email.isNull() | email.isin("", "NULL")).select("id", "name", "email")


def by_initial(contacts: DataFrame, initial: str) -> DataFrame:
    """Contacts whose name starts with ``initial`` exactly (no trimming), by name descending then id."""
    return (
        contacts.where(F.substring("name", 1, len(initial)) == F.lit(initial))
        .select("id", "name", "email")
        .orderBy(F.col("name").desc(), F.col("id").asc())
    )


def score_above(contacts: DataFrame, bound: float) -> DataFrame:
    """Contacts whose text score, trimmed and read as a number, exceeds ``bound``; non-numbers never pass."""
    score = F.trim(F.col("score")).try_cast("decimal(38,6)")
    return contacts.where(score > F.lit(bound)).select("id", "name", score.cast("bigint").alias("score_value"))


def top_by_email(contacts: DataFrame, k: int) -> DataFrame:
    """The first k contacts by email descending (nulls last), then id and name ascending; one-space names excluded."""
    order = [F.col("email").desc_nulls_last(), F.col("id").asc(), F.col("name").asc()]
    top = contacts.where(~F.col("name").eqNullSafe(F.lit(" "))).orderBy(*order).limit(k)
    # The window numbers the k rows left after the top-k cut only.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "id", "name", "email")


def join_retailer_orders(contacts: DataFrame, orders: DataFrame) -> DataFrame:
    """Contacts matched to their retailer order rows by customer code; every match counts."""
    c = contacts.select("id", "name", "email")
    o = orders.select(F.col("customer_code").alias("id"), "period", "product_code", "ordered")
    return c.join(o, "id", "inner").select("id", "name", "email", "period", "product_code", "ordered")


def customers_with_contacts(contacts: DataFrame, orders: DataFrame) -> DataFrame:
    """Every distinct retailer customer, with its contact rows where they exist (right outer join)."""
    customers = orders.select("customer_code").distinct()
    c = contacts.select("id", "name", "email")
    return c.join(customers, c["id"] == customers["customer_code"], "right").select(
        c["id"], customers["customer_code"], c["name"], c["email"]
    )
