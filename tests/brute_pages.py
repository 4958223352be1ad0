"""Plain-Python statements of the paged-source rules, for checking the Spark jobs."""

from __future__ import annotations

import json
import math
from decimal import Decimal, InvalidOperation

import duckdb


def load(data_dir: str, table: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    rel = con.sql(f"SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def parse_object_with_data(body):
    if body is None:
        return None
    try:
        v = json.loads(body, parse_float=Decimal)
    except ValueError:
        return None
    if isinstance(v, dict) and isinstance(v.get("data"), list):
        return v
    return None


def accepted(rows):
    best = {}
    for r in rows:
        if r["status"] != 200:
            continue
        v = parse_object_with_data(r["body"])
        if v is None:
            continue
        k = (r["run_id"], r["page_offset"])
        rank = (r["attempt"], r["fetched_at"], r["request_id"])
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r, v)
    return {k: (r, v) for k, (_, r, v) in best.items()}


def unwrap(e):
    if isinstance(e, dict) and isinstance(e.get("data"), dict):
        return e["data"]
    return e


def records(rows):
    out = []
    for (run, off), (r, v) in accepted(rows).items():
        for i, e in enumerate(v["data"]):
            out.append((run, r["endpoint"], off, i, unwrap(e)))
    return out


def canon(v) -> str:
    return json.dumps(_plain(v), sort_keys=True, separators=(",", ":"))


def _plain(v):
    if isinstance(v, Decimal):
        f = float(v)
        return int(f) if f == int(f) and "." not in str(v) and "e" not in str(v).lower() else f
    if isinstance(v, dict):
        return {k: _plain(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return v


def typed(rec, name, dtype):
    if not isinstance(rec, dict):
        return None
    for key in (name.upper(), name.lower()):
        if key in rec and rec[key] is not None:
            return convert(rec[key], dtype)
        if key in rec:
            continue
    return None


def convert(x, dtype):
    if isinstance(x, bool):
        return None if dtype != "string" else ("true" if x else "false")
    if dtype == "string":
        if isinstance(x, str):
            return x
        if isinstance(x, (int, Decimal)):
            return str(x)
        return None
    if isinstance(x, str):
        try:
            d = Decimal(x.strip())
        except InvalidOperation:
            return None
        if not d.is_finite():
            return None
    elif isinstance(x, (int, Decimal)):
        d = Decimal(x)
    else:
        return None
    if dtype in ("bigint", "int"):
        return int(d)
    return float(d)


def chain(pages):
    """pages: list of (offset, items) sorted by offset -> (contiguous, chain_end, last_end)."""
    end = None
    contiguous = True
    chain_end = None
    for i, (off, n) in enumerate(pages):
        ok = off == 0 if i == 0 else off == end
        if not ok:
            contiguous = False
        if contiguous:
            chain_end = off + n
        end = off + n
    last_end = pages[-1][0] + pages[-1][1] if pages else None
    return contiguous, chain_end, last_end


def run_stats(rows):
    acc = accepted(rows)
    runs = {}
    for r in rows:
        runs.setdefault(r["run_id"], []).append(r)
    out = {}
    for run, rs in runs.items():
        pages = sorted((off, len(v["data"])) for (rn, off), (_, v) in acc.items() if rn == run)
        latest = None
        for (rn, off), (r, v) in acc.items():
            if rn == run:
                key = (r["fetched_at"], off)
                if latest is None or key > latest[0]:
                    total = v.get("meta", {}).get("total") if isinstance(v.get("meta"), dict) else None
                    latest = (key, None if total is None else int(total))
        total = latest[1] if latest else None
        contiguous, chain_end, last_end = chain(pages)
        out[run] = dict(
            endpoint=rs[0]["endpoint"], requests=len(rs),
            throttled=sum(r["status"] == 429 for r in rs),
            server_errors=sum(r["status"] == 500 for r in rs),
            bad_bodies=sum(r["status"] == 200 and parse_object_with_data(r["body"]) is None for r in rs),
            pages=len(pages), records=sum(n for _, n in pages), total=total,
            complete=bool(pages) and contiguous and total is not None and last_end >= total,
            first=min(r["fetched_at"] for r in rs), last=max(r["fetched_at"] for r in rs),
            chain_end=chain_end or 0,
        )
    return out


def is_nan(x):
    return isinstance(x, float) and math.isnan(x)
