"""Similarity digests of texts: the quartile of every byte-triplet bucket, and the length.

Hashed byte triplets are counted in 128 buckets. A digest keeps, for each
bucket, which quarter of the text's own bucket counts it falls in, so small
edits change few of the two-bit codes. Two digests compare without their texts.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterdeck.llm.arrays import Block, blocks

BUCKETS = 128
#: Triplets taken from each window of five bytes; each contains the first byte.
TRIPLETS = ((1, 2), (1, 3), (2, 3), (2, 4), (1, 4), (3, 4))
HEADER = 3
#: Difference at which two digests count as unrelated.
BOUND = 160


def _digests(block: Block) -> np.ndarray:
    """One digest a row: checksum, length code, two quartile ratios, then four buckets a byte."""
    rows, sizes = len(block.offsets) - 1, np.diff(block.offsets)
    counts = np.zeros((rows + 1) * BUCKETS, np.int64)
    n = len(block.data)
    if n > 4:
        row = np.repeat(np.arange(rows, dtype=np.int64) * BUCKETS, sizes)
        for k in range(1, 5):  # windows that would run into the next text
            tails = block.offsets[1:][sizes >= k] - k
            row[tails] = rows * BUCKETS
        data = block.data.astype(np.uint32)
        first = data[: n - 4] * np.uint32(0x9E3779B1)
        for salt, (b, c) in enumerate(TRIPLETS, 1):
            mixed = first + data[b : n - 4 + b] * np.uint32(0x85EBCA77) + data[c : n - 4 + c] * np.uint32(0xC2B2AE3D)
            mixed ^= mixed >> np.uint32(15)
            mixed *= np.uint32(0x27D4EB2F + 2 * salt)
            counts += np.bincount(row[: n - 4] + (mixed >> np.uint32(25)), minlength=len(counts))
    counts = counts.reshape(-1, BUCKETS)[:rows]
    q = np.sort(counts, 1)[:, [BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    codes = (counts[:, :, None] > q[:, None, :]).sum(2).astype(np.uint8).reshape(rows, -1, 4)
    out = np.empty((rows, HEADER + BUCKETS // 4), np.uint8)
    out[:, 0] = [zlib.crc32(block.data[a:b]) & 255 for a, b in zip(block.offsets[:-1], block.offsets[1:])]
    out[:, 1] = np.minimum(255, np.round(np.log1p(sizes) / np.log(1.1)))
    top = np.maximum(q[:, 2], 1)
    out[:, 2] = (15 * q[:, 0] // top) * 16 + 15 * q[:, 1] // top
    out[:, HEADER:] = codes[:, :, 0] | codes[:, :, 1] << 2 | codes[:, :, 2] << 4 | codes[:, :, 3] << 6
    return out


def fingerprint(text: str | Column) -> Column:
    """Digest of a whole text in hexadecimal. Equal texts have equal digests; null counts as empty."""

    @F.arrow_udf("string")
    def digest(texts: pa.Array) -> pa.Array:
        return pa.array([d.tobytes().hex() for block in blocks(texts) for d in _digests(block)], pa.string())

    return digest(text)


def _read(digests: pa.Array) -> np.ndarray:
    size = HEADER + BUCKETS // 4
    raw = bytes.fromhex("".join(d or "00" * size for d in digests.to_pylist()))
    return np.frombuffer(raw, np.uint8).reshape(-1, size)


def likeness(left: str | Column, right: str | Column) -> Column:
    """How alike two digests are, from 0 (unrelated) to 1 (equal); null if either is null.

    Differences add up over buckets (three quarters apart counts double), length
    and quartile ratios, each limited, and so is their sum.
    """

    @F.arrow_udf("double")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        missing = np.array([x is None or y is None for x, y in zip(a.to_pylist(), b.to_pylist())], bool)
        x, y = _read(a), _read(b)
        total = np.minimum(np.abs(x[:, 1].astype(int) - y[:, 1]), 24)
        total += np.minimum(np.abs((x[:, 2] >> 4).astype(int) - (y[:, 2] >> 4)), 6) + np.minimum(np.abs((x[:, 2] & 15).astype(int) - (y[:, 2] & 15)), 6)
        total += x[:, 0] != y[:, 0]
        for shift in (0, 2, 4, 6):
            apart = np.abs((x[:, HEADER:] >> shift & 3).astype(int) - (y[:, HEADER:] >> shift & 3))
            total += np.where(apart == 3, 6, apart).sum(1)
        return pa.array(1 - np.minimum(total, BOUND) / BOUND, mask=missing)

    return compare(left, right)
