"""Plain-Python statements of the landed-file rules, for checking the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from tests.brute_pages import canon, convert, unwrap

WS = " \t\n\r\x0b\x0c"


def utc(ts):
    if ts is not None and ts.tzinfo is not None:
        return ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return ts


def parts(path):
    p = path.split("/")
    return p[-3], p[-2], p[-1]


def parse(line, kind):
    s = line.strip(WS)
    if not s:
        return None
    try:
        v = json.loads(s, parse_float=Decimal, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    if kind == "arrays" and isinstance(v, list):
        return v
    if kind == "ndjson" and isinstance(v, dict):
        return v
    return None


def files(rows):
    out = {}
    for r in rows:
        out.setdefault(r["file_path"], []).append(r)
    for v in out.values():
        v.sort(key=lambda r: r["line_no"])
    return out


def blank(line):
    return line.strip(WS) == ""


def file_records(path, lines, envelope=True):
    style, ds, name = parts(path)
    out = []
    for r in lines:
        if blank(r["line"]):
            continue
        v = parse(r["line"], style)
        if v is None:
            continue
        items = v if style == "arrays" else [v]
        for i, e in enumerate(items):
            out.append((r["line_no"], i, unwrap(e) if envelope else e))
    return out


def is_bad_file(path, lines):
    style = parts(path)[0]
    return any(not blank(r["line"]) and parse(r["line"], style) is None for r in lines)


def inventory(rows):
    fs = files(rows)
    stats = {}
    for path, lines in fs.items():
        style, ds, name = parts(path)
        nb = sum(blank(r["line"]) for r in lines)
        bad = sum(not blank(r["line"]) and parse(r["line"], style) is None for r in lines)
        recs = len(file_records(path, lines))
        landed = max(utc(r["landed_at"]) for r in lines)
        stats[path] = [path, ds, style, len(lines), nb, bad, recs, landed, None]
    content = {p: sorted((r["line_no"], r["line"]) for r in ls) for p, ls in fs.items()}
    for p in fs:
        cands = [q for q in fs if q != p and content[q] == content[p] and stats[q][7] < stats[p][7]]
        if cands:
            stats[p][8] = min(cands, key=lambda q: (stats[q][7], q))
    return [tuple(v) for v in stats.values()]


def typed_field(rec, name, dtype):
    if not isinstance(rec, dict):
        return None
    for key in dict.fromkeys([name.upper(), name.lower()]):
        if key in rec and rec[key] is not None:
            return convert(rec[key], dtype)
    return None


def present(rec, name):
    return isinstance(rec, dict) and any(
        rec.get(k) is not None for k in dict.fromkeys([name.upper(), name.lower()])
    )


def json_text_equal(a: str, b_obj) -> bool:
    return canon(json.loads(a, parse_float=Decimal)) == canon(b_obj)
