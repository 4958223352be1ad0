"""Find strings that occur more than once in a corpus, and cut them.

A byte goes if a string of ``length`` bytes that covers it also starts anywhere
else. The search works on any symbols: bytes here, whole words in
``quarterdeck.llm.passages``. Every such string is found by its anchor: the
piece of it (64 bytes) with the smallest hash. Strings that start near each other share an anchor and with it
one context, so whole runs of them are settled by counting equal contexts.

Contexts that differ somewhere around a common anchor are compared by a
column-wise construction over all of them at once: each round inserts one
symbol in front of every string, re-sorts the strings by that symbol while
keeping their earlier order (their column of the collection's Burrows-Wheeler
order) and updates the common prefixes of neighbours. A string is repeated when
its common prefix with a neighbour reaches ``length``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterdeck.llm.arrays import Block, blocks, mixed, power_tables
from quarterdeck.llm.tables import set_aside, settled
from quarterdeck.sources.raw import read_raw

#: Bits for a position in a piece of text; longer texts are cut into overlapping pieces.
PLACE = 23


class Symbols(NamedTuple):
    """What strings consist of."""

    read: Callable[[Block], tuple[np.ndarray, np.ndarray]]  #: a block's symbols, and each text's first one with the total
    anchor: int  #: symbols in an anchor
    step: int  #: strings whose offsets from the anchor fall in one step of this size are compared together
    outside: int  #: stands for what lies outside a text; no symbol equals it


BYTES = Symbols(lambda block: (block.data, block.offsets), anchor=64, step=32, outside=0xFF)  # 0xFF is never part of UTF-8


def _sums(data: np.ndarray) -> np.ndarray:
    up, _ = power_tables(len(data) + 1)
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint16(1)) * up[: len(data)], out=out[1:])
    return out


def _hash(sums: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of the symbols from ``first`` to before ``last``."""
    _, down = power_tables(len(sums))
    return (sums[last] - sums[first]) * down[first]


def _anchors(data: np.ndarray, offsets: np.ndarray, length: int, size: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor: text number, first and last start, anchor's place, anchor's and context's hash."""
    n = len(data)
    if n < length:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2
    sums = _sums(data)
    _, down = power_tables(n + 1)
    half, pieces = size // 2, n - size + 1
    halves = (sums[half:] - sums[: n - half + 1]) * down[: n - half + 1]
    periodic = np.zeros(pieces, bool)  # such pieces recur nearby, so others are preferred
    for shift in range(1, half + 1):
        periodic |= halves[:pieces] == halves[shift : shift + pieces]
    grams = mixed((sums[size:] - sums[:-size]) * down[:pieces])
    best = grams >> np.uint64(PLACE + 1) << np.uint64(PLACE)
    best |= periodic.astype(np.uint64) << np.uint64(63)
    best |= np.arange(pieces, dtype=np.uint64)
    span, done = length - size + 1, 1
    while done < span:  # minimum over ``span`` places, by doubling
        step = min(done, span - done)
        best = np.minimum(best[:-step], best[step:])
        done += step
    place = (best & np.uint64((1 << PLACE) - 1)).astype(np.int64)
    text = np.searchsorted(offsets, np.arange(len(place)), "right") - 1
    inside = np.arange(len(place)) + length <= offsets[text + 1]
    new = np.ones(len(place), bool)
    new[1:] = (place[1:] != place[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new & inside)
    stop = inside.copy()
    stop[:-1] &= new[1:] | ~inside[1:]
    last = np.flatnonzero(stop)
    at = place[first]
    context = mixed(_hash(sums, first, last + length) + (at - first).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + (last - first).astype(np.uint64))
    return text[first], first, last, at, grams[at], context


def _pieces(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """A block's symbols, or overlapping pieces of its only text if that is too long: shift, data, offsets."""
    limit = 1 << PLACE
    if len(data) <= limit:
        yield 0, data, offsets
        return
    for at in range(0, len(data) - length + 1, limit - length + 1):
        piece = data[at : at + limit]
        yield at, piece, np.array([0, len(piece)])


def _contexts(docs: DataFrame, length: int, symbols: Symbols) -> DataFrame:
    """``key, first, last, until, place, anchor, context, times``; the same context again right after it is counted, up to ``until``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("_key").to_numpy(zero_copy_only=False)
            for block in blocks(batch.column("_text"), 1 << 21):
                for shift, data, offsets in _pieces(*symbols.read(block), length):
                    text, first, last, place, anchor, context = _anchors(data, offsets, length, symbols.anchor)
                    new = np.ones(len(text), bool)
                    new[1:] = (text[1:] != text[:-1]) | (context[1:] != context[:-1]) | (anchor[1:] != anchor[:-1])
                    head = np.flatnonzero(new)
                    times = np.diff(np.append(head, len(text)))
                    move = shift - offsets[text[head]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in (keys[block.first + text[head]], first[head] + move, last[head] + move, last[head + times - 1] + move, place[head] + move,
                                               anchor[head].view(np.int64), context[head].view(np.int64), times)],
                        names=["key", "first", "last", "until", "place", "anchor", "context", "times"])

    return docs.select("_key", "_text").mapInArrow(find, "key long, first long, last long, until long, place long, anchor long, context long, times long")


def _neighbourhoods(length: int, symbols: Symbols):
    """Strings around anchors, by the part that all strings of one step share: its hash, and the symbols on either side."""
    width = symbols.step
    core = length - width + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, runs = batch.column("_key").to_numpy(zero_copy_only=False), batch.column("runs")
            for block in blocks(batch.column("_text"), 1 << 21):
                data, offsets = symbols.read(block)
                own = runs.slice(block.first, len(block.offsets) - 1)
                count = np.diff(own.offsets.to_numpy())
                flat = own.flatten()
                text = np.repeat(np.arange(len(count)), count)
                first, last, place = (flat.field(c).to_numpy(zero_copy_only=False) + offsets[text] for c in ("first", "last", "place"))
                low, high = (place - last) // width, (place - first) // width
                steps = high - low + 1
                run = np.repeat(np.arange(len(steps)), steps)
                step = np.arange(len(run)) - (np.cumsum(steps) - steps)[run] + low[run]
                at, text = place[run] - width * step, text[run]
                shared = mixed(_hash(_sums(data), at, at + core) + step.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                around = at[:, None] + np.concatenate([np.arange(1 - width, 0), np.arange(core, length)])
                inside = (around >= offsets[text][:, None]) & (around < offsets[text + 1][:, None])
                sides = np.where(inside, data[np.clip(around, 0, max(0, len(data) - 1))], data.dtype.type(symbols.outside))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shared.view(np.int64)), pa.array(keys[block.first + text]), pa.array(at - offsets[text]), pa.array([x.tobytes() for x in sides], pa.binary())],
                    names=["shared", "key", "at", "sides"])

    return cut


def _insert(order: np.ndarray, common: np.ndarray, groups: np.ndarray, symbols: np.ndarray, outside: int) -> tuple[np.ndarray, np.ndarray]:
    """One round: put ``symbols`` in front of the strings; ``common[i]`` is the common prefix of the strings at i - 1 and i.

    ``outside`` is the greatest symbol and equals none, itself included.
    """
    keys = groups[order] * (outside + 1) + symbols[order]
    moved = np.argsort(keys, kind="stable")
    keys = keys[moved]
    equal = (keys[1:] == keys[:-1]) & (symbols[order[moved[1:]]] != outside)
    least = np.minimum.reduceat(np.append(common, 0), np.stack([moved[:-1] + 1, moved[1:] + 1], 1).ravel())[::2] if len(moved) > 1 else common[:0]
    return order[moved], np.append(0, np.where(equal, least + 1, 0))


def repeated_starts(groups: np.ndarray, sides: np.ndarray, length: int, outside: int) -> np.ndarray:
    """For strings that share their middle within a group: which of the starts up to it are repeated.

    ``sides`` has the symbols before the middle and as many after it.
    Column d of the result stands for the string that starts d symbols before.
    """
    around = sides.shape[1] // 2
    order = np.argsort(groups, kind="stable")
    same = np.append(False, groups[order][1:] == groups[order][:-1])
    common = np.zeros(len(order), np.int64)
    for column in range(2 * around - 1, around - 1, -1):
        order, common = _insert(order, common, groups, sides[:, column], outside)
    same = np.append(False, groups[order][1:] == groups[order][:-1])
    common = np.where(same, common + length - around, 0)
    out = np.zeros((len(groups), around + 1), bool)
    for d in range(around + 1):
        if d:
            order, common = _insert(order, common, groups, sides[:, around - d], outside)
        long = common >= length
        out[order, d] = long | np.append(long[1:], False)
    return out


def _compare(length: int, symbols: Symbols):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), pa.schema([("shared", pa.int64()), ("key", pa.int64()), ("at", pa.int64()), ("sides", pa.binary())]))
        if not len(table):
            return
        shared, key, at = (table[c].to_numpy() for c in ("shared", "key", "at"))
        order = np.lexsort((at, key, shared))
        shared, key, at = shared[order], key[order], at[order]
        new = np.append(True, (shared[1:] != shared[:-1]) | (key[1:] != key[:-1]) | (at[1:] != at[:-1]))  # copies of a text count once
        order, shared, key, at = order[new], shared[new], key[new], at[new]
        again = np.append(False, shared[1:] == shared[:-1])
        several = again | np.append(again[1:], False)
        order, shared, key, at = order[several], shared[several], key[several], at[several]
        if not len(order):
            return
        outside = symbols.outside
        sides = np.frombuffer(b"".join(table["sides"].take(pa.array(order)).to_pylist()), np.min_scalar_type(outside))
        if sides.itemsize > 1:  # number the symbols found here, in their order
            known, sides = np.unique(np.append(sides, sides.dtype.type(outside)), return_inverse=True)
            outside, sides = len(known) - 1, sides[:-1]
        sides = sides.reshape(len(order), 2 * symbols.step - 2)
        hits = repeated_starts(np.cumsum(np.append(False, shared[1:] != shared[:-1])), sides, length, outside)
        edge = np.diff(np.pad(hits.astype(np.int8), ((0, 0), (1, 1))), axis=1)
        (row, near), (_, far) = np.nonzero(edge == 1), np.nonzero(edge == -1)
        yield pa.RecordBatch.from_arrays([pa.array(key[row]), pa.array(at[row] - far + 1), pa.array(at[row] - near)], names=["key", "first", "last"])

    return compare


def _without(length: int):
    """Cut from texts the strings of ``length`` bytes that begin within the given runs of starts."""

    @F.arrow_udf("struct<n_bytes: bigint, n_removed: bigint, n_spans: bigint, kept: binary>")
    def cut(texts: pa.Array, starts: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts, starts):
            data = text.as_py().encode()
            parts, kept_to, spans = [], 0, 0
            for first, last in sorted((r["first"], r["last"]) for r in own.as_py() or ()):
                if first > kept_to or not spans:
                    parts.append(data[kept_to:first])
                    spans += 1
                kept_to = max(kept_to, last + length)
            kept = b"".join([*parts, data[kept_to:]])
            out.append({"n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": spans, "kept": kept})
        return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    return cut


def repeated_strings(docs: DataFrame, length: int, symbols: Symbols = BYTES) -> DataFrame:
    """Where strings of ``length`` symbols start that occur again: ``_of``, a text's key, and ``_starts``, runs of starts.

    ``docs`` has the texts as ``_text`` and their hashes as ``_key``; equal
    texts share an entry. A run has its ``first`` and ``last`` start, counted
    in symbols from the text's beginning; runs may overlap.
    """
    contexts = _contexts(docs, length, symbols)  # cheaper to find twice than to store
    kinds = settled(contexts.groupBy("anchor", "context").agg(F.sum("times").alias("times"), F.min(F.struct("key", "first", "last", "place")).alias("run")))
    repeated = contexts.join(kinds.where("times > 1").select("anchor", "context"), ["anchor", "context"]).select("key", "first", F.col("until").alias("last"))
    several = kinds.groupBy("anchor").agg(F.count("*").alias("n"), F.min("times").alias("fewest")).where("n > 1 and fewest = 1").select("anchor")
    open_runs = kinds.join(several, "anchor").select("run.*").groupBy("key").agg(F.collect_list(F.struct("first", "last", "place")).alias("runs"))
    near = docs.select("_key", "_text").join(open_runs, F.col("_key") == F.col("key")).select("_key", "_text", "runs")
    around = near.mapInArrow(_neighbourhoods(length, symbols), "shared long, key long, at long, sides binary")
    partly = around.repartition("shared").mapInArrow(_compare(length, symbols), "key long, first long, last long")
    return repeated.unionByName(partly).distinct().groupBy(F.col("key").alias("_of")).agg(F.collect_list(F.struct("first", "last")).alias("_starts"))


def cut_repeats(docs: DataFrame, length: int = 400, text: str = "text", as_name: str = "cut") -> DataFrame:
    """Add the column ``cut`` to ``docs``: ``n_bytes, n_removed, n_spans`` and the ``kept`` bytes.

    Texts are UTF-8 bytes; null counts as empty. All occurrences of a repeated
    string go, the first too, in one text or several; strings never span texts
    and are judged on the input. ``kept`` may break a character at a cut.
    Repeated rows are copies of each other. A text shorter than ``length`` stays
    whole. Other columns are kept; one named like ``as_name`` is replaced.
    """
    docs, names = set_aside(docs.drop(as_name), text)
    docs = docs.withColumn("_text", F.coalesce(F.col(text), F.lit(""))).withColumn("_key", F.xxhash64("_text"))
    starts = repeated_strings(docs, length)
    return (
        docs.join(starts, F.col("_key") == F.col("_of"), "left")
        .withColumn(as_name, _without(length)("_text", "_starts")).drop("_text", "_key", "_of", "_starts").withColumnsRenamed(names)
    )


def document_repeats(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur elsewhere."""
    docs = cut_repeats(read_raw(spark, raw_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))
