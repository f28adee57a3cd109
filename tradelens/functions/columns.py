"""Column expressions shared by the jobs.

Everything here builds a Catalyst expression, so it runs inside whole-stage
code generation; nothing is a Python UDF.  Casts use ``try_cast`` and
divisions ``try_divide`` because the session runs in ANSI mode, where a bad
cast or a zero divisor would fail the whole job.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_if_null(c: Column | str, zero=0) -> Column:
    """``IF(x IS NULL, 0, x)``."""
    return F.coalesce(col_of(c), F.lit(zero))


def strip_quotes(c: Column | str) -> Column:
    """Remove every double quote."""
    return F.replace(col_of(c), F.lit('"'), F.lit(""))


def clean_text(c: Column | str) -> Column:
    """Remove every double quote, then trim white space."""
    return F.trim(strip_quotes(c))


def field_count(line: Column | str, sep: str = ",") -> Column:
    """Number of ``sep``-separated fields, not counting trailing empty fields.

    Quotes are ignored: a quoted separator still splits.  This follows the
    usual ``String.split`` rule, so ``a,b,,`` has 2 fields, ``a,,c`` has 3 and
    a line of separators only has 0.  A line with a letter or digit in its last
    field has no trailing empty ones, so its plain split is counted, which is
    shared with other uses of ``split_fields``; other lines are trimmed first.
    """
    line = col_of(line)
    full = F.substring_index(line, sep, -1).rlike(r"[\p{L}\p{N}]")
    sep_re = re.escape(sep)
    trimmed = F.regexp_replace(line, F.lit(f"(?:{sep_re})+$"), F.lit(""))
    n = F.size(F.split(trimmed, sep_re, -1))
    return F.when(full, F.size(split_fields(line, sep))).when((trimmed == "") & (line != ""), F.lit(0)).otherwise(n)


def split_fields(line: Column | str, sep: str = ",") -> Column:
    """All fields of a line, trailing empty ones included, as an array."""
    return F.split(col_of(line), re.escape(sep), -1)


def day_key(sold_at: Column | str) -> Column:
    """Day number ``yyyyMMdd`` from a digit timestamp ``yyyyMMddHHmmss``.

    The text is trimmed and integer-divided by 10^6; a timestamp carrying one
    extra trailing digit gives a result above 30,000,000 and is divided by 10
    once more.
    """
    d = F.trim(col_of(sold_at)).try_cast("bigint")
    # The values stay below 2^53, so the double division is exact before floor.
    day = F.floor(d / F.lit(1_000_000))
    return F.when(day > 30_000_000, F.floor(day / F.lit(10))).otherwise(day).cast("bigint")


def null_zero_array(c: Column | str) -> Column:
    """Array with its null elements replaced by 0.0."""
    return F.transform(col_of(c), lambda v: F.coalesce(v, F.lit(0.0)))


def clamp_negative_array(c: Column | str) -> Column:
    """Array with negative elements replaced by 0.0."""
    return F.transform(col_of(c), lambda v: F.greatest(v, F.lit(0.0)))


def hash_fraction(cols: Sequence[Column | str], seed: int) -> Column:
    """A uniform number in [0, 1) from a seeded 64-bit hash of the given columns.

    It depends only on the values and the seed, never on partitioning or row
    order, so a split built on it is reproducible on any cluster.
    """
    h = F.xxhash64(F.lit(int(seed)), *[col_of(c) for c in cols])
    return (h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))).cast("double") / F.lit(float(2**63))


def one_hot_array(idx: Column | str, size: Column | int) -> Column:
    """Array of ``size`` doubles with 1.0 at ``idx`` and 0.0 elsewhere."""
    n = F.lit(size) if isinstance(size, int) else size
    # A sequence from 0 to -1 would count down, so one slot too many is made and cut off.
    return F.transform(
        F.slice(F.sequence(F.lit(0), n), 1, n),
        lambda i: F.when(i == col_of(idx), F.lit(1.0)).otherwise(F.lit(0.0)),
    )


def percent_text(part: Column | str, whole: Column | str, decimals: int = 4) -> Column:
    """``part`` of ``whole`` (whole numbers from 0) as text like ``6.2500%``; null when ``whole`` is 0.

    The division is done on integers, so an exact half is always rounded up.
    """
    part, whole, unit = col_of(part).cast("bigint"), F.nullif(col_of(whole).cast("bigint"), F.lit(0)), 10**decimals
    doubled = part * (200 * unit) + whole
    steps = (doubled - doubled % (2 * whole)) / (2 * whole)
    steps = steps.cast("bigint")
    digits = F.lpad((steps % unit).cast("string"), decimals, "0")
    return F.concat(((steps - steps % unit) / unit).cast("bigint").cast("string"), F.lit("."), digits, F.lit("%"))


def epoch_day(time: Column | str) -> Column:
    """Days since 1970-01-01 of a timestamp in UTC, whatever the session's time zone."""
    return F.floor(F.unix_micros(col_of(time)) / F.lit(86_400_000_000)).cast("int")


def calendar_day(day: Column | str) -> Column:
    """Date of a day number ``yyyyMMdd``; null if it is no calendar date."""
    text = col_of(day).cast("string")
    return F.when(F.length(text) == 8, F.try_to_timestamp(text, F.lit("yyyyMMdd")).cast("date"))
