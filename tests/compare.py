"""Multiset comparison of a Spark result with a DuckDB result, tolerant on floats."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

SOURCE_TABLES = (
    "bridge_transfers",
    "price_responses",
    "fx_observations",
    "sentiment_responses",
    "native_tokens",
    "token_decimals",
    "chain_registry",
)


def duckdb_rows(source_dir: str, sql: str, models: dict[str, str] | None = None):
    """Columns and rows of a query over the landed tables and stored ``models`` (folder of each by name)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    for name, folder in (models or {}).items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/*.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if hasattr(v, "as_tuple") and not isinstance(v, tuple):
        return ("f", float(v))
    return ("v", v)


def _key(row):
    # Floats are rounded to 9 significant digits for bucketing.
    out = []
    for v in row:
        n = _norm(v)
        if n[0] == "f":
            x = n[1]
            out.append(("f", float(f"{x:.9g}") if x != 0 else 0.0))
        else:
            out.append(n)
    return tuple(out)


def _close(a, b, rel=1e-9, abs_=1e-12):
    na, nb = _norm(a), _norm(b)
    if na[0] == "f" and nb[0] == "f":
        x, y = na[1], nb[1]
        if math.isinf(x) or math.isinf(y):
            return x == y
        return abs(x - y) <= max(abs_, rel * max(abs(x), abs(y)))
    return na == nb


def _cell_close(x, y) -> bool:
    if x[0] == "f" and y[0] == "f":
        return _close(x[1], y[1])
    return x == y


def _rows_close(a, b) -> bool:
    return len(a) == len(b) and all(_cell_close(x, y) for x, y in zip(a, b))


def compare(spark_rows, duck_rows):
    """Return None when both multisets match, else a short description."""
    if len(spark_rows) != len(duck_rows):
        return f"row count {len(spark_rows)} != {len(duck_rows)}"
    exact = Counter(_key(r) for r in spark_rows)
    other = Counter(_key(r) for r in duck_rows)
    if exact == other:
        return None
    left = sorted((exact - other).elements(), key=repr)
    pool = sorted((other - exact).elements(), key=repr)
    unmatched = []
    for row in left:
        hit = next((i for i, cand in enumerate(pool) if _rows_close(row, cand)), None)
        if hit is None:
            unmatched.append(row)
        else:
            pool.pop(hit)
    if not unmatched:
        return None
    return f"{len(unmatched)} rows differ, e.g. spark={unmatched[0]} duck={pool[0] if pool else None}"
