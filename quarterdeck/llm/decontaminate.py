"""Find benchmark text in training documents.

The benchmark's word windows become a hash set that every task holds. Each
document's windows are hashed at once and looked up; a hit counts once its
words are compared. Words inside a hit window can be cut out, or whole
documents dropped by their share of hit words.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterdeck.llm.arrays import ALNUM, blocks, find_words, window_hashes
from quarterdeck.llm.tables import settled
from quarterdeck.sources.raw import read_raw

WINDOW = 13
#: Benchmark text held by each task at once; a larger benchmark is searched in several passes.
SET_BYTES = 8 << 20
FOUND = "struct<n_words: bigint, n_hit: bigint, items: array<string>, spans: array<struct<first: int, last: int>>>"


def _window_set(items: list[tuple[str, str]], width: int) -> dict[int, dict[int, dict[bytes, set[str]]]]:
    """Window length -> hash -> words -> items. An item shorter than a window is one window."""
    found: dict = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
    texts = pa.array([text for _, text in items], pa.string())
    for block in blocks(texts):
        words = find_words(block, ALNUM)
        for row in range(len(block.offsets) - 1):
            lo, hi = words.rows[row : row + 2]
            if hi > lo:
                size = min(width, hi - lo)
                for i, key in enumerate(window_hashes(words.hashes[lo:hi], size).tolist(), lo):
                    found[size][key][_joined(words, i, size)].add(items[block.first + row][0])
    return {size: {k: dict(v) for k, v in keys.items()} for size, keys in found.items()}


def _joined(words, first: int, size: int) -> bytes:
    """The lower-cased words of a window with one separator between them."""
    run = words.lowered[words.starts[first] : words.ends[first + size - 1]].tobytes()
    return b" ".join(filter(None, run.split(b"\0")))


def _hits(words, wanted: dict) -> dict[int, list[tuple[int, int, set[str]]]]:
    """Text number -> hit windows (first word, word after the last, items)."""
    out: dict = defaultdict(list)
    for size, keys in wanted.items():
        hashes = window_hashes(words.hashes, size)
        known = np.sort(np.fromiter(keys, np.uint64, len(keys)))
        small = np.zeros(1 << 20, bool)
        small[known & np.uint64((1 << 20) - 1)] = True
        maybe = np.flatnonzero(small[hashes & np.uint64((1 << 20) - 1)])
        near = np.minimum(np.searchsorted(known, hashes[maybe]), len(known) - 1)
        at = maybe[known[near] == hashes[maybe]]
        rows = np.searchsorted(words.rows, at, "right") - 1
        inside = at + size <= words.rows[rows + 1]
        for i, row in zip(at[inside].tolist(), rows[inside].tolist()):
            if items := keys[int(hashes[i])].get(_joined(words, i, size)):
                out[row].append((i - int(words.rows[row]), i - int(words.rows[row]) + size, items))
    return out


def find_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", width: int = WINDOW, as_name: str = "found") -> DataFrame:
    """Add the column ``found`` to ``docs``: what each whole text shares with the benchmark.

    ``benchmark`` has ``item_id, text``. Words are runs of ASCII letters and
    digits and of all non-ASCII characters, lower-cased in A-Z. ``found`` has
    ``n_words``, ``n_hit`` (words inside any occurrence of a window), ``items``
    (ids as text, sorted, of items with an occurring window) and ``spans`` (runs
    of hit words, numbered from 0, end excluded). A null text has no words; items
    without words match nothing; equal items all count, and those without an id
    count as hits but are not listed.
    """
    benchmark = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(total / SET_BYTES))
    context = docs.sparkSession.sparkContext
    docs = docs.withColumn(as_name, F.lit(None).cast(FOUND))
    for k in range(passes):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        wanted = context.broadcast(_window_set([tuple(r) for r in part.collect()], width))
        docs = docs.withColumn(as_name, _search(wanted)(F.col(text), F.col(as_name)))
        if passes > 1:
            docs = settled(docs)
    return docs


def _search(wanted):
    @F.arrow_udf(FOUND)
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        earlier = earlier.to_pylist() if earlier.null_count < len(earlier) else [None] * len(earlier)
        out = []
        for block in blocks(texts):
            words = find_words(block, ALNUM)
            hits = _hits(words, wanted.value)
            for row, n_words in enumerate(np.diff(words.rows).tolist()):
                before = earlier[block.first + row] or {"items": [], "spans": []}
                items, spans = set(before["items"]), [(s["first"], s["last"]) for s in before["spans"]]
                for first, last, names in hits.get(row, ()):
                    items |= names - {None}
                    spans.append((first, last))
                merged: list[list[int]] = []
                for first, last in sorted(spans):
                    if merged and first <= merged[-1][1]:
                        merged[-1][1] = max(last, merged[-1][1])
                    else:
                        merged.append([first, last])
                out.append({"n_words": n_words, "n_hit": sum(b - a for a, b in merged), "items": sorted(items), "spans": [{"first": a, "last": b} for a, b in merged]})
        kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))])
        return pa.array(out, kind)

    return search


def is_contaminated(found: str = "found") -> Column:
    """At least one hit, and hits on a twentieth of the words or more."""
    return (F.col(f"{found}.n_hit") > 0) & (20 * F.col(f"{found}.n_hit") >= F.col(f"{found}.n_words"))


def benchmark_overlap(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per document: words, words shared with the benchmark in windows of 13, the items met, and the verdict."""
    docs = find_benchmark(read_raw(spark, raw_dir, "documents").select("doc_id", "text"), read_raw(spark, raw_dir, "benchmark"))
    return docs.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
