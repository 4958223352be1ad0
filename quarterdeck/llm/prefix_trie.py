"""Prefix trie of conversations: which openings are shared, by how many, and what sharing them saves.

Conversations are sorted by their turns over range partitions, so the members of
a node lie next to each other. The first path of every partition is a splitter.
A node that no splitter starts with lies within one partition and is finished
there. The splitters' own nodes form the skeleton: a small trie that all tasks
know. They add up what they hold of its nodes, and a reduction combines that.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.llm.tables import settled

#: Bytes that stand for one turn in a path.
TURN = 16
#: Characters of a list of ids that travel in one row.
PIECE = 1 << 14
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long, ends_sha256 string"
#: A finished node, whose parent may be skeleton node ``above``; or a task's part of node ``skeleton``, or a piece of its ids.
FOUND = NODE + ", above long, skeleton long, bytes long, shard long, piece long, ends string"


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path, sizes``: 16 bytes per turn that tell its role and text, and each turn's UTF-8 bytes.

    A null role or text counts as empty. Turns go by ``turn``, null first, then
    by role and text; repeated rows count apiece. ``conversations`` adds ids
    that may have no turns. Rows without an id are left out. One row holds a
    conversation's whole path, 20 bytes a turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    steps = turns.select("conv_id", F.struct("turn", role.alias("role"), digest.alias("digest"), F.octet_length(text).alias("size")).alias("step"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    steps = steps.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("step")).alias("steps"))
    return steps.select("conv_id", F.unhex(F.array_join("steps.digest", "")).alias("path"), F.col("steps.size").alias("sizes"))


def _shared(a: bytes, b: bytes) -> int:
    """Turns that two paths have in common at their start."""
    if b.startswith(a):
        return len(a) // TURN
    low, high = 0, min(len(a), len(b)) // TURN
    while low < high:
        middle = (low + high + 1) // 2
        if a[: middle * TURN] == b[: middle * TURN]:
            low = middle
        else:
            high = middle - 1
    return low


class Skeleton:
    """The trie of all splitters. Node 0 is the root; ``nodes[k][d]`` is splitter k's node at depth d."""

    def __init__(self, splitters: list[bytes]):
        self.splitters = splitters
        self.parents, self.nodes = [None], []
        for k, path in enumerate(splitters):
            known = _shared(splitters[k - 1], path) if k else 0
            line = self.nodes[-1][: known + 1] if k else [0]
            for _ in range(known, len(path) // TURN):
                self.parents.append(line[-1])
                line.append(len(self.parents) - 1)
            self.nodes.append(line)

    def line(self, path: bytes) -> list[int]:
        """Skeleton nodes on a path, from the root down. Only the splitters next to a path can share its start."""
        k = bisect_right(self.splitters, path)
        near = [(_shared(self.splitters[i], path), i) for i in (k - 1, k) if 0 <= i < len(self.splitters)]
        depth, i = max(near, default=(0, None))
        return self.nodes[i][: depth + 1] if near else [0]


class Node:
    """An open node: what its finished children add up to, and rows that wait for its smallest member."""

    def __init__(self, skeleton: int | None, size: int):
        self.skeleton, self.size = skeleton, size
        self.first, self.convs, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.waiting: list[tuple] = []
        self.ends: list[str] = []
        self.sha = hashlib.sha256()
        self.ended = False

    def add(self, first: int, convs: int) -> None:
        self.first = first if self.first is None else min(self.first, first)
        self.convs += convs


def _finish_shard(skeleton: Skeleton, rows: Iterator[tuple[int, int, bytes, list[int]]]) -> Iterator[tuple]:
    """Rows of ``FOUND`` for sorted ``(shard, conv_id, path, sizes)``."""
    none = (None,) * 8
    pieces = 0
    stack, last = [Node(0, 0)], b""

    def ids(node: Node, shard: int) -> tuple:
        nonlocal pieces
        text, node.ends = ",".join(node.ends), []
        pieces += 1
        return (*none, None, node.skeleton, None, shard, pieces, text)

    def close(shard: int) -> Iterator[tuple]:
        node = stack.pop()
        above = stack[-1] if stack else None
        if above:
            above.add(node.first, node.convs)
        if node.skeleton is not None:
            if node.ends:
                yield ids(node, shard)
            yield node.first, None, None, node.convs, node.children, node.leaves, node.saved, None, None, node.skeleton, node.size, None, None, None
            return
        saved, leaves = node.saved + (node.convs - 1) * node.size, node.leaves or 1
        above.children, above.leaves, above.saved = above.children + 1, above.leaves + leaves, above.saved + saved
        for row in node.waiting:
            yield (*row[:2], node.first, *row[3:])
        row = (node.first, len(stack), None, node.convs, node.children, leaves, saved, node.sha.hexdigest(), above.skeleton, *none[:5])
        if above.skeleton is None:
            above.waiting.append(row)
        else:
            yield row

    shard = None
    for shard, conv_id, path, sizes in rows:
        while len(stack) > _shared(last, path) + 1:
            yield from close(shard)
        if len(stack) <= len(sizes):
            line = skeleton.line(path)
            for depth in range(len(stack), len(sizes) + 1):
                stack.append(Node(line[depth] if depth < len(line) else None, sizes[depth - 1]))
        node, last = stack[-1], path
        node.add(conv_id, 1)
        if node.skeleton is None:
            node.sha.update(f",{conv_id}".encode() if node.ended else str(conv_id).encode())
            node.ended = True
        else:
            node.ends.append(str(conv_id))
            if len(node.ends) * 20 > PIECE:
                yield ids(node, shard)
    while shard is not None and stack:
        yield from close(shard)


def _batches(rows: Iterator[tuple], schema: pa.Schema, at_once: int = 10_000) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, at_once)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each skeleton node's pieces, which come one after another."""
    schema = pa.schema({"skeleton": pa.int64(), "ends_sha256": pa.string()})
    pieces = (row for b in batches for row in zip(b["skeleton"].to_pylist(), b["ends"].to_pylist()))

    def hashes() -> Iterator[tuple[int, str]]:
        for node, group in groupby(pieces, key=lambda row: row[0]):
            sha = hashlib.sha256(next(group)[1].encode())
            for _, text in group:
                sha.update(f",{text}".encode())
            yield node, sha.hexdigest()

    return _batches(hashes(), schema)


def _combined(skeleton: Skeleton, found: DataFrame) -> list[tuple]:
    """The skeleton's finished nodes, from the tasks' parts; there are at most as many as turns in all splitters."""
    parts = found.where("skeleton is not null")
    sums = parts.groupBy("skeleton").agg(F.min("conv_id").alias("conv_id"), F.max("bytes").alias("bytes"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")])
    pieces = parts.where("ends is not null").select("skeleton", "shard", "piece", "ends").repartition("skeleton").sortWithinPartitions("skeleton", "shard", "piece")
    ends = {r.skeleton: r.ends_sha256 for r in pieces.mapInArrow(_hashed, "skeleton long, ends_sha256 string").collect()}
    nodes = {r.skeleton: r.asDict() for r in sums.collect()}
    for k in sorted(nodes, reverse=True):  # children have higher numbers than their parents
        node = nodes[k]
        node["saved_bytes"] += (node["n_convs"] - 1) * node["bytes"]
        node["n_leaves"] = node["n_leaves"] or 1
        if k:
            above = nodes[skeleton.parents[k]]
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_bytes"] += node["saved_bytes"]
    depth, rows = {}, []
    for k in sorted(nodes):
        above = skeleton.parents[k]
        depth[k] = depth[above] + 1 if k else 0
        n = nodes[k]
        rows.append((n["conv_id"], depth[k], nodes[above]["conv_id"] if k else None, n["n_convs"], n["n_children"], n["n_leaves"], n["saved_bytes"],
                     ends.get(k, hashlib.sha256().hexdigest()), k))
    return rows


def prefix_trie(paths: DataFrame) -> DataFrame:
    """One row per distinct opening of the conversations in ``paths`` (see ``conversation_paths``).

    ``conv_id`` is the smallest member, so a node's turns are the first
    ``depth`` of that conversation. ``parent_conv_id`` is null for the root,
    whose members are all conversations. ``n_convs`` counts members,
    ``n_leaves`` the childless nodes of the subtree, the node itself included.
    ``saved_bytes`` is what a subtree's turns would take again if every member
    repeated them. ``ends_sha256`` is the hash of the members that end at the
    node, in ascending order with commas between. No conversations give no nodes.
    """
    spark = paths.sparkSession
    order = "path", "conv_id"
    shards = paths.select("conv_id", "path", "sizes").repartitionByRange(*order).sortWithinPartitions(*order)
    shards = settled(shards).withColumn("shard", F.spark_partition_id().cast("long"))
    splitters = sorted(bytes(r.path) for r in shards.groupBy("shard").agg(F.min("path").alias("path")).collect())
    skeleton = spark.sparkContext.broadcast(Skeleton(splitters))
    schema = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (c.split() for c in FOUND.split(", "))])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(b[c].to_pylist() for c in ("shard", "conv_id", "path", "sizes"))))
        return _batches(_finish_shard(skeleton.value, rows), schema)

    found = settled(shards.mapInArrow(finish, FOUND))
    top = spark.createDataFrame(_combined(skeleton.value, found), NODE + ", above long")
    parents = F.broadcast(top.select("above", F.col("conv_id").alias("top")))
    rest = found.where("skeleton is null").join(parents, "above", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "top"))
    return rest.select(*top.columns[:-1]).unionByName(top.drop("above"))
