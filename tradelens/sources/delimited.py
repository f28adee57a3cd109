"""Delimited text exports to typed tables, driven by a declarative layout.

An export is a set of text files, one record per line, fields separated by a
delimiter and optionally wrapped in double quotes.  A ``Layout`` names the
fields to keep (position, name, type, what an empty field becomes), the
header token and the width rule.  Ingest is one narrow pass over the lines:

* a line containing the header token is a header, wherever it appears (files
  may repeat their header mid-file);
* the width is the number of delimited fields, counted before quotes are
  removed, not counting trailing empty fields;
* fields are read after removing double quotes and cast with ``try_cast``.

Every line ends with a ``status``: ``kept``, ``header``, ``width`` (wrong field
count) or ``uncastable`` (a number that does not parse, where the layout
rejects those).  ``ingest_export`` writes all lines once, partitioned by
status, so the typed table and the rejects with their reason come from one
scan of the text.  The lines of each status are counted during that write; the
counts are logged and saved beside the table.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.functions.columns import field_count, split_fields, strip_quotes

KEPT = "kept"
REJECTED = ("header", "width", "uncastable")
#: Folder of the line counts; readers of the table skip names that start with an underscore.
COUNTS = "_line_counts"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Field:
    """One column read from a field position.

    ``empty`` is the value of an empty field (None keeps null).  ``on_bad``
    says what happens to text that does not parse as the type: ``reject``
    the line, or read it as ``null``.  ``keep_quotes`` keeps double quotes inside
    a text, for exports that don't wrap their texts in quotes.
    """

    name: str
    position: int
    dtype: str = "string"
    empty: object = None
    on_bad: str = "reject"
    keep_quotes: bool = False


@dataclass(frozen=True)
class Layout:
    fields: tuple[Field, ...]
    sep: str = ","
    header_token: str | None = None
    exact_width: int | None = None
    more_than: int | None = None
    remove_quotes: bool = True

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, _TYPES[f.dtype], True) for f in self.fields])


_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType()}


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines of text files (a file, folder or glob) as a ``value`` column, UTF-8."""
    return spark.read.text(path)


def _typed(raw: Column, f: Field) -> tuple[Column, Column | None]:
    """(typed value, condition marking text that does not parse) for one field."""
    if f.dtype == "string":
        value = raw if f.empty is None else F.when(raw == "", F.lit(f.empty)).otherwise(raw)
        return value, None
    cast = raw.try_cast(f.dtype)
    empty = raw.isNull() | (raw == "")
    value = F.when(empty, F.lit(f.empty).cast(f.dtype)).otherwise(cast)
    # With a value for the empty field, only text that does not parse leaves a null.
    bad = ~empty & cast.isNull() if f.empty is None else value.isNull()
    return value, (bad if f.on_bad == "reject" else None)


def classify(lines: DataFrame, layout: Layout) -> DataFrame:
    """Every line with its typed fields, its width and a ``status``; the raw text is kept for non-kept lines."""
    line = F.col("value")
    parts = split_fields(line, layout.sep)
    width = field_count(line, layout.sep)
    values, bad = [], []
    for f in layout.fields:
        raw = F.get(parts, f.position)
        if layout.remove_quotes and not f.keep_quotes:
            raw = strip_quotes(raw)
        v, b = _typed(raw, f)
        values.append(v.alias(f.name))
        if b is not None:
            bad.append(b)
    status = F.lit(KEPT)
    if bad:
        any_bad = bad[0]
        for b in bad[1:]:
            any_bad = any_bad | b
        status = F.when(any_bad, F.lit("uncastable")).otherwise(status)
    if layout.exact_width is not None:
        status = F.when(width != layout.exact_width, F.lit("width")).otherwise(status)
    if layout.more_than is not None:
        status = F.when(width <= layout.more_than, F.lit("width")).otherwise(status)
    if layout.header_token:
        status = F.when(line.contains(layout.header_token), F.lit("header")).otherwise(status)
    classified = lines.select(line.alias("line"), width.alias("fields"), status.alias("status"), *values)
    return classified.select(
        F.when(F.col("status") != KEPT, F.col("line")).alias("line"),
        F.when(F.col("status") != KEPT, F.col("fields")).alias("fields"),
        "status",
        *[f.name for f in layout.fields],
    )


@dataclass(frozen=True)
class IngestResult:
    """Where an ingest wrote its lines; the typed table, rejects and counts are read from there."""

    path: str
    layout: Layout

    def _all(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType(
            [T.StructField("line", T.StringType()), T.StructField("fields", T.IntegerType())]
            + list(self.layout.schema().fields)
            + [T.StructField("status", T.StringType())]
        )
        return spark.read.schema(schema).parquet(self.path)

    def table(self, spark: SparkSession) -> DataFrame:
        """The typed table: kept lines only (the status partition prunes the rest)."""
        return self._all(spark).where(F.col("status") == KEPT).select(*[f.name for f in self.layout.fields])

    def rejects(self, spark: SparkSession) -> DataFrame:
        """Lines not kept, with the raw text, width and reason."""
        return self._all(spark).where(F.col("status") != KEPT).select("line", "fields", F.col("status").alias("reason"))

    def counts(self, spark: SparkSession) -> DataFrame:
        """Line counts by status, plus ``raw`` (all lines), as saved by the ingest; statuses without lines are left out."""
        return spark.read.schema("status string, lines bigint").parquet(f"{self.path}/{COUNTS}")


def ingest_export(spark: SparkSession, source: str | list[str], layout: Layout, out_path: str) -> IngestResult:
    """Read an export, classify every line and write them once, partitioned by status, to ``out_path``.

    The same pass counts the lines: raw, kept, and dropped by reason.
    """
    seen = Observation()
    by_status = [F.count_if(F.col("status") == status).alias(status) for status in (KEPT, *REJECTED)]
    lines = classify(read_lines(spark, source), layout).observe(seen, F.count(F.lit(1)).alias("raw"), *by_status)
    lines.write.partitionBy("status").parquet(out_path)
    counts = [(status, n) for status, n in seen.get.items() if n or status == "raw"]
    log.info("%s: %s", out_path, ", ".join(f"{n} lines {status}" for status, n in counts))
    spark.createDataFrame(counts, "status string, lines bigint").coalesce(1).write.parquet(f"{out_path}/{COUNTS}")
    return IngestResult(out_path, layout)


def malformed_lines(lines: DataFrame, n: int, sep: str = ",", header_token: str | None = None) -> DataFrame:
    """Lines with fewer than ``n`` fields (trailing empty fields not counted, quotes ignored); headers excluded."""
    width = field_count("value", sep)
    keep = width < n
    if header_token:
        keep = keep & ~F.col("value").contains(header_token)
    return lines.where(keep).select(F.col("value").alias("line"), width.cast("int").alias("fields"))
