"""Ingest jobs: exports in text form to typed tables.

Each job takes the location of the export files and an output folder.  The
delimited exports go through ``tradelens.sources.delimited.ingest_export``:
one pass over the text writes every line, partitioned by status, so the
typed table, the rejected lines with their reason and the line counts come
from the same write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.functions.columns import split_fields, strip_quotes
from tradelens.sources import layouts
from tradelens.sources.delimited import IngestResult, ingest_export, malformed_lines, read_lines


def ingest_orders(spark: SparkSession, source: str, out_path: str) -> IngestResult:
    """Order export → typed order lines (exactly 100 fields; header lines dropped)."""
    return ingest_export(spark, source, layouts.ORDER_EXPORT, out_path)


def ingest_cancellations(spark: SparkSession, source: str, out_path: str) -> IngestResult:
    """Cancellation export → cancel type, order id and duty (exactly 32 fields)."""
    return ingest_export(spark, source, layouts.CANCEL_EXPORT, out_path)


def ingest_vendor_items(spark: SparkSession, source: str, out_path: str) -> IngestResult:
    """Vendor item export → vendor item, item, vendor and creation-time text (more than 3 fields)."""
    return ingest_export(spark, source, layouts.VENDOR_EXPORT, out_path)


def ingest_deliveries(spark: SparkSession, source: str, out_path: str) -> IngestResult:
    """Delivery export → delivery id and time used (no width check)."""
    return ingest_export(spark, source, layouts.DELIVERY_EXPORT, out_path)


def ingest_price_history(spark: SparkSession, source: str, out_path: str) -> IngestResult:
    """Price history export → vendor item and price."""
    return ingest_export(spark, source, layouts.PRICE_HISTORY_EXPORT, out_path)


def ingest_retail(
    spark: SparkSession, sales: str, stock: str, retailers: str, out_path: str
) -> dict[str, IngestResult]:
    """Shop sales, shop stock and retailer order exports → three typed tables under ``out_path``."""
    return {
        "sales": ingest_export(spark, sales, layouts.SALES_EXPORT, f"{out_path}/sales"),
        "stock": ingest_export(spark, stock, layouts.STOCK_EXPORT, f"{out_path}/stock"),
        "retailers": ingest_export(spark, retailers, layouts.RETAILER_EXPORT, f"{out_path}/retailers"),
    }


def kept_rows(spark: SparkSession, results: dict[str, IngestResult]) -> DataFrame:
    """One row per source with its kept line count."""
    out = None
    for name, res in results.items():
        part = res.table(spark).agg(F.count(F.lit(1)).alias("kept_rows")).select(
            F.lit(name).alias("source"), "kept_rows"
        )
        out = part if out is None else out.unionByName(part)
    return out


def malformed_order_lines(spark: SparkSession, source: str, n: int = 100) -> DataFrame:
    """Order export lines with fewer than ``n`` fields, for inspection."""
    return malformed_lines(read_lines(spark, source), n, ",", layouts.ORDER_EXPORT.header_token)


def parse_page_export(lines: DataFrame) -> DataFrame:
    """Quoted tab-separated page lines → page_id, category, 22 features ('?' as 0) and label."""
    parts = F.transform(split_fields("value", "\t"), lambda v: strip_quotes(v))
    feats = F.transform(
        F.slice(parts, layouts.PAGE_FIRST_FEATURE + 1, layouts.PAGE_FEATURES),
        lambda v: F.when(v == layouts.PAGE_MISSING, F.lit(0.0)).otherwise(v.try_cast("double")),
    )
    last = layouts.PAGE_FIRST_FEATURE + layouts.PAGE_FEATURES
    return lines.select(
        F.get(parts, 1).try_cast("bigint").alias("page_id"),
        F.get(parts, 3).alias("category"),
        feats.alias("features"),
        F.get(parts, last).try_cast("int").alias("label"),
    )


def ingest_pages(spark: SparkSession, source: str, out_path: str) -> DataFrame:
    """Page export → typed page table written to ``out_path`` and read back."""
    parse_page_export(read_lines(spark, source)).write.parquet(out_path)
    return spark.read.parquet(out_path)


CENSUS_SCHEMA = T.StructType(
    [
        T.StructField("age", T.DoubleType()),
        T.StructField("workclass", T.StringType()),
        T.StructField("fnlwgt", T.DoubleType()),
        T.StructField("education", T.StringType()),
        T.StructField("marital_status", T.StringType()),
        T.StructField("occupation", T.StringType()),
        T.StructField("relationship", T.StringType()),
        T.StructField("race", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("capital_gain", T.DoubleType()),
        T.StructField("capital_loss", T.DoubleType()),
        T.StructField("hours_per_week", T.DoubleType()),
        T.StructField("native_country", T.StringType()),
        T.StructField("income", T.StringType()),
    ]
)


def read_census(spark: SparkSession, source: str) -> DataFrame:
    """Comma-space separated census records without header, under the explicit schema; '?' stays text."""
    return spark.read.schema(CENSUS_SCHEMA).option("sep", ", ").option("header", False).csv(source)


DIGIT_SCHEMA = T.StructType(
    [T.StructField(f"pix{i}", T.DoubleType()) for i in range(1, 17)] + [T.StructField("label", T.DoubleType())]
)


def read_digits(spark: SparkSession, source: str) -> DataFrame:
    """Comma-space separated pen-digit records: 16 pixels then a label, under the explicit schema."""
    raw = spark.read.schema(DIGIT_SCHEMA).option("sep", ", ").csv(source)
    return raw.select(F.array(*[f"pix{i}" for i in range(1, 17)]).alias("pixels"), "label")
