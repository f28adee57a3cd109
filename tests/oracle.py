"""Compare a Spark result with a SQL statement run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "order_lines order_cancels vendor_offers deliveries price_history shop_sales shop_stock "
    "retailer_orders contacts page_features census_people digit_samples"
).split()


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0.0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x), digits) for x in v.toArray())
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    from decimal import Decimal

    if isinstance(v, Decimal):
        return float(f"{float(v):.{digits}g}")
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def normalise(rows, digits=9):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def assert_same_rows(df, root: str, sql: str, digits: int = 9, ordered: bool = False):
    """The Spark DataFrame and the SQL result hold the same rows as a multiset, with the same column names.

    With ``ordered`` the rows must also come in the same order.
    """
    cols, expected = duckdb_rows(root, sql)
    got = [tuple(r) for r in df.collect()]
    assert list(df.columns) == cols, (df.columns, cols)
    if ordered:
        a = [tuple(_norm(v, digits) for v in r) for r in got]
        b = [tuple(_norm(v, digits) for v in r) for r in expected]
    else:
        a, b = normalise(got, digits), normalise(expected, digits)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert _close(x, y), (x, y)


def _close(x, y, rel=1e-9, abs_=1e-9) -> bool:
    """Equal, with floats compared to a relative or absolute tolerance (residuals near 0 need the latter)."""
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=abs_)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q, rel, abs_) for p, q in zip(x, y))
    return x == y
