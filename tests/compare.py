"""Order-insensitive comparison of Spark rows with SQL rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("dec", format(v.normalize(), "f") if v == v.to_integral() else format(v.normalize(), "f"))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 6))
    if isinstance(v, int):
        return ("num", float(v)) if abs(v) < 2**53 else ("int", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(spark_df, con, sql: str, columns=None):
    """The Spark result and the SQL result hold the same rows (as multisets,
    decimals by value, doubles to 6 places)."""
    got = spark_df.collect()
    cols = columns or spark_df.columns
    want = con.sql(sql).fetchall()
    got_rows = normalized([tuple(r[c] for c in cols) for r in got])
    want_rows = normalized(want)
    assert len(got_rows) == len(want_rows), f"{len(got_rows)} rows != {len(want_rows)} expected"
    if got_rows != want_rows:
        diff = [(a, b) for a, b in zip(got_rows, want_rows) if a != b][:5]
        raise AssertionError(f"rows differ, first differences: {diff}")
