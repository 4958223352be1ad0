"""Move a stored dataset to a new set of shards while moving the fewest bytes.

The dataset's Parquet files are its old shards. A minimum-cost flow over shard
sizes says how many bytes each old shard keeps and how many go where: bytes that
stay with the shard that continues their file cost nothing, others one each. The
flow is carried out in runs of consecutive rows, so the whole plan is a short
list of row ranges, however many rows there are. Only files that lose rows are
written anew; shards that only gain rows get further files.

Documents too large to even out the shards (over 1 % of one) are placed one by
one first, at home where they fit and else where most room is left.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterdeck.llm.tables import settled
from quarterdeck.session import new_run_dir
from quarterdeck.sources.raw import read_raw

#: Documents over this part of an average shard are placed one by one; there are at most ``shards / FINE`` of them.
FINE = 0.01
#: Rows whose sizes are added up together when a place in a file is looked for.
STRETCH = 4096
#: Text bytes per written file.
FILE_BYTES = 512 << 20


class Run(NamedTuple):
    """Rows ``first`` to before ``last`` of file ``old`` become rows of ``shard`` from ``slot`` on."""

    old: int
    first: int
    last: int
    shard: int
    slot: int


def min_cost_flow(arcs: Sequence[tuple], source, sink) -> list[int]:
    """Flow through each arc ``(tail, head, capacity, cost)`` of a largest flow at the lowest cost.

    Every turn finds the cheapest distance to the sink, shortest in arcs, and
    fills all paths of that length.
    """
    out, heads, room, price = defaultdict(list), [], [], []
    for tail, head, capacity, cost in arcs:  # each arc is followed by the one that takes flow back
        out[tail].append(len(heads))
        out[head].append(len(heads) + 1)
        heads += [head, tail]
        room += [capacity, 0]
        price += [cost, -cost]
    while True:
        far, queue = {source: (0, 0)}, deque([source])
        while queue:
            node = queue.popleft()
            for e in out[node]:
                reach = far[node][0] + price[e], far[node][1] + 1
                if room[e] and reach < far.get(heads[e], (float("inf"), 0)):
                    far[heads[e]] = reach
                    queue.append(heads[e])
        if sink not in far:
            return room[1::2]
        tried, path, node = defaultdict(int), [], source
        while True:
            if node == sink:
                amount = min(room[e] for e in path)
                for e in path:
                    room[e] -= amount
                    room[e ^ 1] += amount
                path, node = [], source
            while tried[node] < len(out[node]):
                e = out[node][tried[node]]
                if room[e] and far.get(heads[e]) == (far[node][0] + price[e], far[node][1] + 1):
                    break
                tried[node] += 1
            else:
                if node == source:
                    break
                node = heads[path.pop() ^ 1]
                tried[node] += 1
                continue
            path.append(e)
            node = heads[e]


def transfers(sizes: Sequence[int], room: Sequence[int], home: dict[int, int]) -> list[list[tuple[int, int]]]:
    """For each old shard, ``(new shard, bytes)`` in the order in which its bytes are dealt out.

    ``room`` holds the new shards' capacities, as much together as all ``sizes``.
    ``home`` maps old shards to the new ones that continue them.
    """
    arcs = [("all", ("old", i), n, 0) for i, n in enumerate(sizes)]
    arcs += [(("new", j), "end", n, 0) for j, n in enumerate(room)]
    stay = [(("old", i), ("new", j), sizes[i], 0) for i, j in home.items()]
    leave = [(("old", i), "moved", n, 1) for i, n in enumerate(sizes)]
    enter = [("moved", ("new", j), n, 0) for j, n in enumerate(room)]
    flow = min_cost_flow(arcs + stay + leave + enter, "all", "end")[len(arcs):]
    dealt = [[] for _ in sizes]
    for (i, j), n in zip(home.items(), flow):
        dealt[i].append((j, n))
    gained = deque((j, n) for j, n in enumerate(flow[len(stay) + len(leave):]) if n)
    for i, left in enumerate(flow[len(stay) : len(stay) + len(leave)]):
        while left:
            j, n = gained.popleft()
            dealt[i].append((j, min(n, left)))
            if n > left:
                gained.appendleft((j, n - left))
            left -= min(n, left)
    return [[(j, n) for j, n in parts if n] for parts in dealt]


def _rows_at(small: DataFrame, cuts: list[tuple[str, int, int]]) -> dict[int, int]:
    """For each cut ``(file, number, bytes)``, the first row with at least that many bytes of listed rows before it."""
    if not cuts:
        return {}
    cuts = small.sparkSession.createDataFrame(cuts, "old string, cut int, at long")
    upward = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    small = small.withColumn("stretch", F.floor(F.col("row") / STRETCH))
    starts = small.groupBy("old", "stretch").agg(F.sum("size").alias("bytes"))
    starts = starts.withColumn("start", F.coalesce(F.sum("bytes").over(upward("old", "stretch")), F.lit(0)))
    near = starts.join(cuts, "old").where("start < at and at <= start + bytes").drop("bytes")
    rows = small.join(near, ["old", "stretch"])
    rows = rows.withColumn("before", F.col("start") + F.coalesce(F.sum("size").over(upward("cut", "row")), F.lit(0)))
    # A row that straddles the cut goes to the side that holds most of it.
    found = rows.groupBy("cut").agg(F.min(F.when(F.col("before") + F.col("size") / 2 >= F.col("at"), F.col("row"))).alias("row"), F.max("row").alias("last"))
    return {r.cut: r.last + 1 if r.row is None else r.row for r in found.collect()}


def plan_runs(sizes: DataFrame, capacities: Sequence[float]) -> tuple[list[str], list[Run]]:
    """File names in order, and the runs of rows that go to each new shard.

    ``sizes`` has ``old`` (file name), ``row`` (0 to rows - 1) and ``size``.
    The driver holds one row per file, per large document and per run.
    """
    files = sizes.groupBy("old").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes")).orderBy("old").collect()
    if not files:
        return [], []
    names = [f.old for f in files]
    number = {name: i for i, name in enumerate(names)}
    total = sum(f.bytes for f in files)
    shares = np.array(capacities, float) / sum(capacities)
    room = [float(x) for x in shares * total]
    largest = lambda values: sorted(range(len(values)), key=lambda k: (-values[k], k))
    home = dict(zip(largest([f.bytes for f in files]), largest(room)))

    limit = max(1, int(FINE * total / len(room)))
    placed = [{} for _ in files]
    for r in sorted(sizes.where(F.col("size") > limit).collect(), key=lambda r: (-r["size"], r.old, r.row)):
        old = number[r.old]
        shard = home.get(old)
        if shard is None or room[shard] < r["size"]:
            shard = max(range(len(room)), key=lambda j: (room[j], -j))
        room[shard] -= r["size"]
        placed[old][r.row] = shard, r["size"]

    rest = [f.bytes - sum(n for _, n in p.values()) for f, p in zip(files, placed)]
    open_room = np.maximum(room, 0)
    ends = np.round(np.cumsum(open_room) * (sum(rest) / max(open_room.sum(), 1))).astype(np.int64)
    ends[-1] = sum(rest)
    dealt = transfers(rest, np.diff(ends, prepend=0).tolist(), home)
    cuts, until = [], []
    for i, parts in enumerate(dealt):
        for (_, n), (shard, _) in zip(parts, parts[1:]):
            at = n + (cuts[-1][2] if until and until[-1][0] == i else 0)
            until.append((i, shard))
            cuts.append((names[i], len(cuts), at))
    rows = _rows_at(sizes.where(F.col("size") <= limit), cuts)

    pieces = []
    for i, f in enumerate(files):
        changes = {0: dealt[i][0][0] if dealt[i] else 0}
        for cut, (old, shard) in enumerate(until):
            if old == i:
                changes[rows[cut]] = shard
        stops = sorted({*changes, *placed[i], *(row + 1 for row in placed[i]), f.rows})
        shard = None
        for first, last in zip(stops, stops[1:]):
            shard = changes.get(first, shard)
            goes = placed[i][first][0] if first in placed[i] else shard
            if pieces and pieces[-1][0] == i and pieces[-1][3] == goes:
                first = pieces.pop()[1]
            pieces.append((i, first, last, goes))
    runs, filled = [], [0] * len(room)
    for old, first, last, shard in sorted(pieces, key=lambda p: (home.get(p[0]) != p[3], p)):
        runs.append(Run(old, first, last, shard, filled[shard]))
        filled[shard] += last - first
    return names, sorted(runs)


def _place(names: list[str], runs: list[Run]):
    """``(file, row) -> shard, slot`` by binary search in the runs."""
    code = {name: i << 40 for i, name in enumerate(names)}  # rows of a file stay below 2**40
    firsts = np.array([(r.old << 40) + r.first for r in runs])
    shards, moves = np.array([r.shard for r in runs], np.int32), np.array([r.slot - r.first for r in runs])

    @F.pandas_udf("shard int, slot long")
    def place(old: pd.Series, row: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(firsts, old.map(code).to_numpy() + row.to_numpy(), "right") - 1
        return pd.DataFrame({"shard": shards[run], "slot": row.to_numpy() + moves[run]})

    return place


def reshard(docs: DataFrame, size: Column, capacities: Sequence[float], out_dir: str) -> DataFrame:
    """Deal the rows of a Parquet dataset to ``len(capacities)`` shards; returns the new layout as read from its files.

    ``docs`` must be read straight from Parquet files, since files and row
    numbers tell rows apart: repeated rows and null ids count apiece. ``size``
    gives a row's bytes (1 or more); ``capacities`` are relative. All columns
    stay, and ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard)
    are added, in place of any columns of these names. Files whose rows all
    stay together are read where they are; all others' rows go to new files in
    ``out_dir``. An empty dataset gives no rows; with fewer rows than shards
    some shards stay empty.
    """
    replaced = [c for c in docs.columns if c.lower() in ("shard", "slot")]
    origin = docs.metadataColumn("_metadata")
    docs = docs.withColumns({"_old": origin["file_path"], "_row": origin["row_index"]}).drop(*replaced)
    columns = [*[c for c in docs.columns if c not in ("_old", "_row")], "shard", "slot"]
    sizes = settled(docs.select(F.col("_old").alias("old"), F.col("_row").alias("row"), size.cast("long").alias("size")))
    names, runs = plan_runs(sizes, capacities)
    if not runs:
        return docs.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")}).select(columns)
    pieces = Counter(run.old for run in runs)
    whole = [name for i, name in enumerate(names) if pieces[i] == 1]
    docs = docs.withColumn("_to", _place(names, runs)("_old", "_row"))
    docs = docs.withColumns({"shard": F.col("_to.shard"), "slot": F.col("_to.slot")}).select(*columns, "_old")
    stays = F.col("_old").isin(whole) if whole else F.lit(False)
    moved, kept = docs.where(~stays).drop("_old"), docs.where(stays).drop("_old")

    total = sizes.agg(F.sum("size")).first()[0]
    files = max(1, round(total / len(capacities) / FILE_BYTES))
    rows = [0] * len(capacities)
    for run in runs:
        rows[run.shard] += run.last - run.first
    per_file = F.get(F.array(*[F.lit(max(1, -(-n // files))) for n in rows]), F.col("shard"))
    part = F.col("shard") * files + F.floor(F.col("slot") / per_file).cast("int")
    moved.repartitionById(files * len(rows), part).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(out_dir)
    written = docs.sparkSession.read.schema(moved.schema).parquet(out_dir).select(columns)
    return written.unionByName(kept) if whole else written


def corpus_shards(spark: SparkSession, raw_dir: str, shards: int = 24) -> DataFrame:
    """Deal all documents to shards of nearly equal bytes, starting from the files they are stored in.

    A document counts its UTF-8 bytes plus 8. ``text_crc32`` is taken from the
    written shards, so it shows that texts arrived whole; a null text counts as
    no bytes.
    """
    docs = read_raw(spark, raw_dir, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 8
    docs = reshard(docs, size, [1] * shards, new_run_dir(spark, "shards"))
    return docs.select(
        "doc_id", size.cast("long").alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
