"""Whole texts as byte arrays: word boundaries and 64-bit word hashes without a loop per word.

Operators that read every word of a corpus run inside ``mapInArrow``. They
see each text column as one byte array with one offset per row, so finding
words and hashing them costs a few nanoseconds a byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once; a longer text is a block of its own.
BLOCK_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Byte classes after lower-casing A-Z: a word is a run of non-zero bytes.
ALNUM = np.where(((_LOWER >= 0x30) & (_LOWER <= 0x39)) | ((_LOWER >= 0x61) & (_LOWER <= 0x7A)) | (_LOWER >= 0x80), _LOWER, 0).astype(np.uint8)
GRAPH = np.where((_LOWER == 0x20) | ((_LOWER >= 0x09) & (_LOWER <= 0x0D)), 0, np.maximum(_LOWER, 1)).astype(np.uint8)


class Block(NamedTuple):
    """Consecutive rows of a text column."""

    first: int  #: row number of the first text
    data: np.ndarray  #: uint8, all texts one after another
    offsets: np.ndarray  #: int64, one more than texts


class Words(NamedTuple):
    """Words of a block, in order. ``rows`` has for each text its first word's number, and the total."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray
    lowered: np.ndarray


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts of about ``limit`` bytes; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, at, data = texts.buffers()
    at = np.frombuffer(at, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        yield Block(first, data[at[first] : at[last]], at[first : last + 1] - at[first])
        first = last


_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = n + n // 8  # the next blocks are about as long
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps))
        _powers = tables[0], tables[1]
    return _powers


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a finalizer with multiply and shift steps)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_FIRST_BITS = 18


def first_places(known: np.ndarray) -> np.ndarray:
    """Where sorted hashes (int64) with each combination of first bits begin, and their number."""
    half = 1 << (_FIRST_BITS - 1)
    return np.searchsorted(known >> (64 - _FIRST_BITS), np.arange(-half, half + 1)).astype(np.int32)


def look_up(known: np.ndarray, places: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Like ``np.searchsorted(known, hashes)``, but faster where hashes are spread evenly; ``places`` are the ``first_places`` of ``known``."""
    at = places[(hashes >> (64 - _FIRST_BITS)) + (1 << (_FIRST_BITS - 1))]
    if len(known):
        for _ in range(int(np.diff(places).max())):
            at = at + (known.take(at, mode="clip") < hashes)
    return np.minimum(at, len(known))


def stable_order(keys: np.ndarray, width: int) -> np.ndarray:
    """Like ``np.argsort(keys, kind="stable")`` for unsigned keys of ``width`` bits, but faster.

    A key and its place are sorted as one number; the first bits that don't fit are sorted before.
    """
    place = len(keys).bit_length()
    extra = max(0, width + place - 64)
    first = np.arange(len(keys), dtype=np.uint64)
    edges = [0, len(keys)]
    if extra:
        top = (keys >> np.uint64(width - extra)).astype(np.min_scalar_type((1 << extra) - 1))
        first = np.argsort(top, kind="stable").astype(np.uint64)
        edges = np.append(0, np.flatnonzero(np.diff(top[first])) + 1).tolist() + [len(keys)]
        keys = keys[first]
    both = keys << np.uint64(place) | first
    for begin, end in zip(edges, edges[1:]):
        both[begin:end].sort()
    return (both & np.uint64((1 << place) - 1)).astype(np.int64)


def find_words(block: Block, classes: np.ndarray) -> Words:
    """Words of each text: runs of bytes whose class is not 0. Equal words have equal hashes."""
    lowered = classes[block.data]
    n = len(lowered)
    inside = np.zeros(n + 1, bool)
    np.not_equal(lowered, 0, out=inside[:n])
    cut = np.zeros(n + 1, bool)
    cut[block.offsets] = True
    opens, closes = inside.copy(), np.zeros(n + 1, bool)
    opens[1:] &= ~inside[:-1] | cut[1:]
    closes[1:] = inside[:-1] & (~inside[1:] | cut[1:])
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    up, down = power_tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(lowered * up[:n], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * down[starts])
    return Words(starts, ends, hashes, np.searchsorted(starts, block.offsets), lowered)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive word hashes."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total *= np.uint64(_BASE)
        total += hashes[k : k + n]
    return mixed(total)
