"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime
import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return float(f"{v:.9g}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return float(f"{float(v):.9g}")
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=1e-7, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, duck_con, sql: str) -> int:
    """Assert the Spark DataFrame and the DuckDB query return the same multiset of rows."""
    rel = duck_con.execute(sql)
    duck_cols = [d[0] for d in rel.description]
    duck_rows = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    assert spark_df.columns == duck_cols, (spark_df.columns, duck_cols)
    spark_rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    s_sorted = sorted(spark_rows, key=_key)
    d_sorted = sorted(duck_rows, key=_key)
    for s, d in zip(s_sorted, d_sorted):
        assert all(_close(a, b) for a, b in zip(s, d)), (s, d)
    return len(spark_rows)
