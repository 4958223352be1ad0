"""Row-set comparison between Spark results and DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

RAW_TABLES = [
    "filings", "institutions", "inst_history", "failures", "industry_summary",
    "api_pages", "landing_lines",
]


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if v is None:
        return ("null",)
    return ("v", v)


def _key(row):
    out = []
    for v in row:
        n = _norm(v)
        if n[0] == "f":
            out.append(("v", round(n[1], 6)))
        else:
            out.append(n)
    return tuple(repr(x) for x in out)


def _close(a, b, rel=1e-9, abs_=1e-9):
    na, nb = _norm(a), _norm(b)
    if na[0] == "f" or nb[0] == "f":
        if na[0] != nb[0]:
            if {na[0], nb[0]} == {"f", "v"}:
                return math.isclose(float(na[1]), float(nb[1]), rel_tol=rel, abs_tol=abs_)
            return False
        return math.isclose(na[1], nb[1], rel_tol=rel, abs_tol=abs_)
    return na == nb


def assert_rows_match(spark_df, data_dir: str, sql: str, abs_tol: float = 1e-9):
    """Same columns and the same multiset of rows, floats compared with a tolerance."""
    cols, expected = duck(data_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    got_s = sorted(got, key=_key)
    exp_s = sorted(expected, key=_key)
    for g, e in zip(got_s, exp_s):
        assert all(_close(a, b, abs_=abs_tol) for a, b in zip(g, e)), (g, e)


def assert_same(a, b):
    """Two Spark DataFrames hold the same columns and the same multiset of rows."""
    assert a.columns == b.columns, (a.columns, b.columns)
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0
