"""A made-up paged JSON API for tests: pages served from memory, scripted failures."""

import json
import urllib.parse

TOTAL = 2500
# Offsets whose first requests are throttled, and how many times.
THROTTLE = {1000: 2}
# Offsets that answer with a server error.
BROKEN: set[int] = set()
calls: dict[int, int] = {}


def record(i: int) -> dict:
    # Made-up filing for the test.
    return {"REPDTE": "20231231", "CERT": i, "ASSET": str(1000 + i), "NAME": None}


def transport(url: str, timeout: float):
    q = urllib.parse.parse_qs(urllib.parse.urlparse(url).query)
    offset, limit = int(q["offset"][0]), int(q["limit"][0])
    calls[offset] = calls.get(offset, 0) + 1
    if offset in BROKEN:
        return 500, "oops"
    if calls[offset] <= THROTTLE.get(offset, 0):
        return 429, json.dumps({"error": "rate limit"})
    recs = [record(i) for i in range(offset, min(TOTAL, offset + limit))]
    wrapped = [{"data": r} if i % 2 else r for i, r in enumerate(recs)]
    return 200, json.dumps({"meta": {"total": TOTAL}, "data": wrapped})


def telling(url: str, timeout: float):
    """Every record's NAME is the field list and filter that were asked for."""
    q = urllib.parse.parse_qs(urllib.parse.urlparse(url).query)
    asked = f"{q['fields'][0]} where {q.get('filters', [''])[0]}"
    recs = [{"data": {"CERT": str(c), "NAME": asked, "ROA": "n/a"}} for c in (5, 7.9, 1)]
    return 200, json.dumps({"meta": {"total": 3}, "data": recs[int(q["offset"][0]):][: int(q["limit"][0])]})


def growing(url: str, timeout: float):
    """As many records as the file named in the URL says; each request is noted beside it."""
    parts = urllib.parse.urlparse(url)
    q = urllib.parse.parse_qs(parts.query)
    offset, limit = int(q["offset"][0]), int(q["limit"][0])
    with open(parts.path) as f:
        total = int(f.read())
    with open(f"{parts.path}.{offset}.{limit}", "a") as f:
        f.write("asked\n")
    return 200, json.dumps({"meta": {"total": total}, "data": [record(i) for i in range(offset, min(total, offset + limit))]})


def always_throttled(url: str, timeout: float):
    q = urllib.parse.parse_qs(urllib.parse.urlparse(url).query)
    if int(q["limit"][0]) == 1:
        return 200, json.dumps({"meta": {"total": 10}, "data": [record(0)]})
    return 429, "{}"


def server_error(url: str, timeout: float):
    q = urllib.parse.parse_qs(urllib.parse.urlparse(url).query)
    if int(q["limit"][0]) == 1:
        return 200, json.dumps({"meta": {"total": 10}, "data": [record(0)]})
    return 500, "boom"
