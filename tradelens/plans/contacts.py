"""Contact list jobs, each a function of (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.operators import contacts as ops
from tradelens.session import read_table


def _contacts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "contacts")


CONTACTS_MISSING_EMAIL_SQL = "SELECT id, name, email FROM contacts WHERE email IS NULL OR email IN ('', 'NULL')"


def contacts_missing_email(spark: SparkSession, root: str) -> DataFrame:
    """Contacts with an empty or NULL-text email."""
    return ops.missing_email(_contacts(spark, root))


CONTACTS_BY_INITIAL_SQL = """
SELECT id, name, email FROM contacts WHERE substring(name, 1, 1) = 'J' ORDER BY name DESC, id
"""


def contacts_by_initial(spark: SparkSession, root: str) -> DataFrame:
    """Contacts whose name starts with J, by name descending."""
    return ops.by_initial(_contacts(spark, root), "J")


CONTACTS_SCORE_FILTER_SQL = """
SELECT id, name, CAST(TRY_CAST(trim(score) AS DECIMAL(38,6)) AS BIGINT) AS score_value
FROM contacts WHERE TRY_CAST(trim(score) AS DECIMAL(38,6)) > 500
"""


def contacts_score_filter(spark: SparkSession, root: str) -> DataFrame:
    """Contacts whose text score is above 500."""
    return ops.score_above(_contacts(spark, root), 500)


CONTACTS_TOP_EMAILS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY email DESC NULLS LAST, id, name) AS INTEGER) AS rank, id, name, email
FROM contacts WHERE name IS DISTINCT FROM ' '
ORDER BY email DESC NULLS LAST, id, name LIMIT 7
"""


def contacts_top_emails(spark: SparkSession, root: str) -> DataFrame:
    """The first seven contacts by email descending."""
    return ops.top_by_email(_contacts(spark, root), 7)


CONTACT_RETAILER_JOIN_SQL = """
SELECT c.id, c.name, c.email, o.period, o.product_code, o.ordered
FROM contacts c JOIN retailer_orders o ON c.id = o.customer_code
"""


def contact_retailer_join(spark: SparkSession, root: str) -> DataFrame:
    """Contacts with their retailer order rows."""
    return ops.join_retailer_orders(_contacts(spark, root), read_table(spark, root, "retailer_orders"))


CONTACT_CUSTOMER_RIGHT_JOIN_SQL = """
SELECT c.id, k.customer_code, c.name, c.email
FROM contacts c RIGHT JOIN (SELECT DISTINCT customer_code FROM retailer_orders) k ON c.id = k.customer_code
"""


def contact_customer_right_join(spark: SparkSession, root: str) -> DataFrame:
    """Every retailer customer with its contact details where present."""
    return ops.customers_with_contacts(_contacts(spark, root), read_table(spark, root, "retailer_orders"))
