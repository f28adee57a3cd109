"""Export jobs: tables written as delimited text with a header and read back, each a function of (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.session import job_dir, read_table
from tradelens.sources.csv_files import read_delimited, write_delimited


def export_table(spark: SparkSession, df: DataFrame, out_path: str, sep: str = ",", overwrite: bool = False) -> DataFrame:
    """Write ``df`` to ``out_path`` and return the files read back with the same schema."""
    write_delimited(df, out_path, sep=sep, overwrite=overwrite)
    return read_delimited(spark, out_path, df.schema, sep=sep)


ORDER_CSV_EXPORT_SQL = "SELECT * FROM order_lines"


def order_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """The order table written as comma-separated text with a header, then read back."""
    return export_table(spark, read_table(spark, root, "order_lines"), job_dir(spark, "orders-csv"))


CONTACTS_CSV_EXPORT_SQL = "SELECT name AS contact_name, email FROM contacts"


def contacts_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Contact names and emails written as pipe-separated text with a header, then read back."""
    contacts = read_table(spark, root, "contacts").select(F.col("name").alias("contact_name"), "email")
    return export_table(spark, contacts, job_dir(spark, "contacts-csv"), sep="|")
