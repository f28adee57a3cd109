"""Format-agnostic readers and writers, and schema listings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Export(NamedTuple):
    """Where an export lies, and the format name and reader options that fit it."""

    format: str
    options: Mapping[str, object]
    path: str


def read_by_options(spark: SparkSession, fmt: str, path: str | list[str], options: Mapping[str, object] | None = None,
                    schema=None) -> DataFrame:
    """Load files by format name and an option map, optionally under an explicit schema."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path)


def load_text_exports(spark: SparkSession, exports: Sequence[Export]) -> DataFrame:
    """Exports of differing layout as one table, each read by its own format and options; columns meet by name.

    All columns are text exactly as written.  An empty field is empty text, quoted
    or not; only fields that hold an export's ``nullValue`` are null.  (Spark's own
    reader takes unquoted empty fields for nulls, whatever that option says.)
    """
    tables = []
    for export in exports:
        options = dict(export.options)
        marker = next((options.pop(name) for name in list(options) if name.lower() == "nullvalue"), None)
        table = read_by_options(spark, export.format, export.path, options).fillna("")
        if marker is not None:
            table = table.select(*[F.nullif(table[f"`{c}`"], F.lit(marker)).alias(c) for c in table.columns])
        tables.append(table)
    return reduce(DataFrame.unionByName, tables)


def describe_schema(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Column names and type names of a table, in column order."""
    rows = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, name string, type string")


def write_text_lines(df: DataFrame, columns: Sequence[str], path: str, sep: str = ",", overwrite: bool = False) -> None:
    """Write one line per row: the given columns as text joined by ``sep`` (nulls left empty)."""
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]).alias("value")
    df.select(line).write.mode("overwrite" if overwrite else "errorifexists").text(path)
