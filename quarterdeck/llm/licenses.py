"""Find licence statements with ordered signature rules.

Rules come in an order of priority. A cheap search for a rule's keyword decides
whether its pattern is tried at all. Where detections overlap, one that lies
inside a kept detection of a rule with higher priority is dropped, so "CC
BY-NC 4.0" is not also reported as a plain mention. Base phrases are exempt:
they are reported at every place.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterdeck.llm import license_rules
from quarterdeck.llm.arrays import ALNUM
from quarterdeck.sources.raw import read_raw

_SPACED = bytes(b or 32 for b in ALNUM)


class Rule(NamedTuple):
    label: str
    keyword: bytes
    pattern: re.Pattern
    strength: float  #: how sure a hit makes a licence statement, 0 to 1
    base: bool = False


class Detection(NamedTuple):
    first: int  #: first word, from 0
    last: int  #: last word
    label: str
    strength: float
    base: bool


def _rule(label: str, keyword: str, pattern: str, strength: float, base: bool = False) -> Rule:
    return Rule(label, keyword.encode(), re.compile(rb"(?<= )(?:%s)(?= )" % pattern.encode()), strength, base)


def license_rules_in_order() -> list[Rule]:
    """All rules, highest priority first: SPDX tags, grants, passages, names; then the base phrases."""
    rules = []
    for name in license_rules.SPDX_IDS.split():
        words = re.sub(r"[^a-z0-9]+", " ", name.lower())
        rules.append(_rule(name.lower(), "spdx", f"spdx license identifier {words}", 1.0))
    rules.sort(key=lambda r: -len(r.pattern.pattern))
    tables = ((license_rules.GRANTS, 0.95, False), (license_rules.PASSAGES, 0.9, False), (license_rules.NAMES, 0.6, False), (license_rules.BASE, 0.7, True))
    for table, strength, base in tables:
        for line in table.strip().splitlines():
            label, keyword, pattern = (part.strip() for part in line.split("|", 2))
            rules.append(_rule(label, keyword, pattern, strength, base))
    return rules


def detect(text: str | None, rules: Iterable[tuple[bytes, list[tuple[int, Rule]]]]) -> tuple[int, list[Detection]]:
    """Number of words, and the detections that stay. ``rules`` are grouped by keyword, with their rank."""
    words = (text or "").encode().translate(_SPACED).split()
    joined = b" " + b" ".join(words) + b" "
    raw = []
    for keyword, own in rules:
        if keyword in joined:
            raw += [(rank, m.start(), m.end(), rule) for rank, rule in own for m in rule.pattern.finditer(joined)]
    kept: list[tuple[int, int]] = []
    out = []
    for _, start, end, rule in sorted(raw, key=lambda d: d[:3]):
        if rule.base or not any(a <= start and end <= b for a, b in kept):
            if not rule.base:
                kept.append((start, end))
            first = joined.count(b" ", 0, start) - 1
            out.append(Detection(first, first + joined.count(b" ", start, end), rule.label, rule.strength, rule.base))
    return len(words), sorted(out)


def by_keyword(rules: Iterable[Rule]) -> list[tuple[bytes, list[tuple[int, Rule]]]]:
    grouped: dict[bytes, list[tuple[int, Rule]]] = {}
    for rank, rule in enumerate(rules):
        grouped.setdefault(rule.keyword, []).append((rank, rule))
    return list(grouped.items())


def find_licenses(text: str | Column) -> Column:
    """Licence statements of whole texts: ``n_words`` and ``detections``, an array by first word.

    Words are runs of ASCII letters and digits and of all non-ASCII characters,
    lower-cased in A-Z and numbered from 0. A detection has ``first, last,
    label, strength, base``. A null or empty text has no words and none.
    """
    one = "struct<first: bigint, last: bigint, label: string, strength: double, base: boolean>"
    kind = pa.struct([("n_words", pa.int64()), ("detections", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("label", pa.string()), ("strength", pa.float64()), ("base", pa.bool_())])))])

    @F.arrow_udf(f"struct<n_words: bigint, detections: array<{one}>>")
    def scan(texts: pa.Array) -> pa.Array:
        rules = by_keyword(license_rules_in_order())
        found = (detect(t.as_py(), rules) for t in texts)
        return pa.array([{"n_words": n, "detections": [d._asdict() for d in ds]} for n, ds in found], kind)

    return scan(text)


def document_licenses(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Licences named in every document: where the base phrases stand, all labels, and how sure the surest is."""
    found = read_raw(spark, raw_dir, "documents").select("doc_id", find_licenses("text").alias("found")).select("doc_id", "found.*")
    base = F.filter("detections", lambda d: d["base"])
    labels = lambda ds: F.array_join(F.array_sort(F.array_distinct(F.transform(ds, lambda d: d["label"]))), ",")
    starts = F.transform(base, lambda d: d["first"])
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("detections")).alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda d: d["strength"])), F.lit(0.0)).alias("score"))
