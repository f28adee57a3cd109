"""Delimited files with a header: write a table and read it back unchanged.

Nulls are written as the marker ``\\N`` and empty strings as a quoted empty
field, so the two stay apart on the way back; white space is kept as
written and timestamps keep microseconds.  Backslashes and line breaks inside
texts are written as ``\\\\``, ``\\n`` and ``\\r``, so a row is always one line.  A write refuses a folder that
holds or lies inside the table's own input files, and overwrites only when
asked.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARKER = "\\N"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _options(sep: str) -> dict:
    return {
        "header": True,
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "nullValue": NULL_MARKER,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampFormat": TIMESTAMP_FORMAT,
    }


def _qualified(spark: SparkSession, path: str) -> str:
    """The path with the scheme and host of its file system, whichever way it was written."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(found).toString().rstrip("/")


def _overlaps(spark: SparkSession, out_path: str, inputs: list[str]) -> bool:
    out = _qualified(spark, out_path)
    folders = {_qualified(spark, folder) for folder in {os.path.dirname(unquote(f)) for f in inputs}}
    return any(f"{out}/".startswith(f"{folder}/") or f"{folder}/".startswith(f"{out}/") for folder in folders)


def _escaped(text: Column) -> Column:
    for raw, written in (("\\", r"\\"), ("\n", r"\n"), ("\r", r"\r")):
        text = F.replace(text, F.lit(raw), F.lit(written))
    return text


def _unescaped(text: Column) -> Column:
    """A mark counts only after an even number of backslashes; each pair of these is one in the text."""
    for mark, raw in (("n", "\n"), ("r", "\r")):
        text = F.regexp_replace(text, rf"(?<!\\)((?:\\\\)*)\\{mark}", f"$1{raw}")
    return F.replace(text, F.lit(r"\\"), F.lit("\\"))


def _with_texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({name: change(df[name]) for name in texts})


def write_delimited(df: DataFrame, path: str, sep: str = ",", overwrite: bool = False) -> None:
    """Write ``df`` as delimited text with one header line per file to ``path``."""
    if _overlaps(df.sparkSession, path, df.inputFiles()):
        raise ValueError(f"refusing to write {path}: it overlaps the input of the table")
    mode = "overwrite" if overwrite else "errorifexists"
    _with_texts(df, _escaped).write.mode(mode).options(**_options(sep)).option("emptyValue", '""').csv(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read files written by ``write_delimited``, or by others in that form, under an explicit schema.

    An empty text field is empty text, quoted or not; only the marker is null.  An
    empty or unreadable field of any other type is null.
    """
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    options = {**_options(sep), "nullValue": ""}  # bare empty fields always read as null, so the marker is looked for below
    raw = spark.read.schema(texts).options(**options).csv(path).fillna("")

    def typed(field: T.StructField) -> Column:
        text = F.nullif(raw[f"`{field.name}`"], F.lit(NULL_MARKER))
        return _unescaped(text) if isinstance(field.dataType, T.StringType) else text.try_cast(field.dataType)

    return raw.select(*[typed(field).alias(field.name) for field in schema.fields])
