"""Row normalization and multiset comparison of query results.

Spark rows and DuckDB rows are brought to plain comparable values:
timestamps as naive UTC, structs and lists as tuples.  Doubles are compared
with a relative tolerance, since sums may be added up in another order.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import Row

TABLES = ("listings", "reviews", "feed_lines", "feed_files", "api_responses", "endpoints")


def norm(v):
    if v is None:
        return None
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def spark_rows(df):
    return [norm(tuple(r)) for r in df.collect()]


def duckdb_connection(data_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def duckdb_rows(con, sql: str):
    return [norm(tuple(r)) for r in con.execute(sql).fetchall()]


def _coarse(v):
    if isinstance(v, float):
        return float(f"{v:.4g}")
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
    return x == y


def same_rows(a, b) -> bool:
    """Multiset equality with a relative tolerance on doubles."""
    if len(a) != len(b):
        return False
    ka = sorted(a, key=lambda r: repr(_coarse(r)))
    kb = sorted(b, key=lambda r: repr(_coarse(r)))
    return all(_close(x, y) for x, y in zip(ka, kb))


def diff(a, b, limit: int = 5):
    """Rows only in ``a`` and only in ``b`` (multiset difference), each capped for display."""
    ca, cb = Counter(_coarse(r) for r in a), Counter(_coarse(r) for r in b)
    only_a = list((ca - cb).elements())
    only_b = list((cb - ca).elements())
    return only_a[:limit], only_b[:limit], len(only_a), len(only_b)
