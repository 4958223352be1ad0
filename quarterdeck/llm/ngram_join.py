"""Join documents whose sets of word n-grams are alike (Jaccard similarity).

Vertical partitioning: the order of all n-grams is cut into fragments by hash.
Each fragment sees its part of every set, so it knows how many sets hold each of
its n-grams; n-grams that only one set holds can match nothing and go no
further. In the global order of rising frequency, two similar sets share an
n-gram among their first few. Sets that have only unique n-grams there drop
out; the others are compared by counting the overlap of each fragment
separately and adding up per pair.

Large groups of near copies are not compared pair by pair. Sets with a common
early n-gram are first compared with the one that shares most; only sets that this leaves in
different components are then compared with each other, and only if enough of
both sets follows that n-gram in the global order. No link between components
is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterdeck.llm.arrays import GRAPH, Block, blocks, find_words, mixed, window_hashes
from quarterdeck.llm.graph import components
from quarterdeck.llm.tables import settled
from quarterdeck.sources.raw import read_raw

#: Fragments in which the overlap of a pair is counted separately.
PARTS = 4


def _sets(block: Block, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-gram hashes sorted by text, how many each text has, and an id that equal sets share."""
    words = find_words(block, GRAPH)
    lengths = np.diff(words.rows)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    grams = window_hashes(words.hashes, width)
    whole = np.arange(len(grams)) + width <= words.rows[owner[: len(grams)] + 1]
    short = np.flatnonzero((lengths > 0) & (lengths < width))
    rest = [window_hashes(words.hashes[words.rows[r] : words.rows[r + 1]], int(lengths[r])) for r in short]
    rows = np.append(owner[: len(grams)][whole], short)
    grams = np.concatenate([grams[whole], *rest]) if rest else grams[whole]
    order = np.lexsort((grams, rows))
    rows, grams = rows[order], grams[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (grams[1:] != grams[:-1])
    rows, grams = rows[new], grams[new]
    sizes = np.bincount(rows, minlength=len(lengths))
    sums = np.append(np.uint64(0), np.cumsum(grams, dtype=np.uint64))
    ends = np.cumsum(sizes)
    ids = mixed(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
    return grams, sizes, ids.view(np.int64)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values))


def shingle_sets(docs: DataFrame, width: int = 5) -> DataFrame:
    """``doc_id, n_shingles, set_id`` for each row of ``docs`` (``doc_id, text``)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for block in blocks(batch.column("text")):
                _, sizes, sets = _sets(block, width)
                yield pa.RecordBatch.from_arrays([ids.slice(block.first, len(sizes)), pa.array(sizes, pa.int64()), pa.array(sets)], names=["doc_id", "n_shingles", "set_id"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {kind}, n_shingles long, set_id long")


def _fragments(docs: DataFrame, width: int, count: int) -> DataFrame:
    """For each block of texts and fragment: the sets' ids and sizes, how many n-grams of the fragment each has, and those."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                grams, sizes, ids = _sets(block, width)
                owner = np.repeat(np.arange(len(sizes)), sizes)
                fragment = ((grams >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)
                order = np.argsort(fragment, kind="stable")
                edges = np.searchsorted(fragment[order], np.arange(count + 1))
                rows = []
                for k in np.flatnonzero(np.diff(edges)):
                    own = order[edges[k] : edges[k + 1]]
                    texts, held = np.unique(owner[own], return_counts=True)
                    rows.append((int(k), ids[texts], sizes[texts], held, grams[own].view(np.int64)))
                if rows:
                    columns = list(zip(*rows))
                    arrays = [pa.array(columns[0], pa.int32())] + [pa.array(list(c), pa.list_(t)) for c, t in zip(columns[1:], (pa.int64(), pa.int32(), pa.int32(), pa.int64()))]
                    yield pa.RecordBatch.from_arrays(arrays, names=["fragment", "sets", "sizes", "held", "grams"])

    return docs.select("text").mapInArrow(cut, "fragment int, sets array<long>, sizes array<int>, held array<int>, grams array<long>")


def _flat(batches: Iterator[pa.RecordBatch], names: tuple[str, ...]) -> list[np.ndarray]:
    parts: list[list[np.ndarray]] = [[] for _ in names]
    for batch in batches:
        for own, name in zip(parts, names):
            column = batch.column(name)
            own.append((column.flatten() if pa.types.is_list(column.type) else column).to_numpy(zero_copy_only=False))
    return [np.concatenate(p) if p else np.zeros(0, np.int64) for p in parts]


def _count(buckets: int):
    """In one fragment: keep n-grams that several sets hold, with the number of those sets, packed by bucket of sets."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, sizes, held, grams = _flat(batches, ("sets", "sizes", "held", "grams"))
        if not len(grams):
            return
        kinds, first, which = np.unique(sets, return_index=True, return_inverse=True)
        sizes = sizes[first]
        owner = np.repeat(which, held)
        order = np.lexsort((owner, grams))
        owner, grams = owner[order], grams[order]
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])  # copies of a set count once
        owner, grams = owner[new], grams[new]
        edges = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
        often = np.diff(np.append(edges, len(grams)))
        often = np.repeat(often, often)
        kept = often > 1
        owner, grams, often = owner[kept], grams[kept], often[kept]
        order = np.argsort(owner, kind="stable")
        owner, grams, often = owner[order], grams[order], often[order]
        texts, held = np.unique(owner, return_counts=True)
        # Ids are evenly spread and sorted, so ranges of them make even buckets.
        bucket = ((kinds[texts] >> 32) + 2**31) * buckets >> 32
        at = np.append(0, np.cumsum(held))
        for low in range(0, buckets, 16):
            edges = np.searchsorted(bucket, np.arange(low, min(low + 16, buckets) + 1))
            full = np.flatnonzero(np.diff(edges))
            if len(full):
                a, b, own = edges[0], edges[-1], np.diff(edges)[full]
                inside = np.diff(at[edges])[full]
                yield pa.RecordBatch.from_arrays(
                    [pa.array((low + full).astype(np.int32)), _lists(kinds[texts[a:b]], own), _lists(sizes[texts[a:b]].astype(np.int32), own), _lists(held[a:b].astype(np.int32), own), _lists(grams[at[a] : at[b]], inside), _lists(often[at[a] : at[b]].astype(np.int32), inside)],
                    names=["bucket", "sets", "sizes", "held", "grams", "often"])

    return keep


def _survivors(percent: int):
    """Of sets gathered whole: those with shared n-grams early enough, cut into parts, with their early n-grams."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, sizes, held, grams, often = _flat(batches, ("sets", "sizes", "held", "grams", "often"))
        if not len(grams):
            return
        kinds, first, which = np.unique(sets, return_index=True, return_inverse=True)
        sizes = sizes[first].astype(np.int64)
        owner = np.repeat(which, held)
        early = sizes - (-(-percent * sizes // 100)) + 1
        shared = np.bincount(owner, minlength=len(kinds))
        alive = sizes - shared < early
        central = (np.bincount(owner, often, len(kinds)) + sizes - shared) / np.maximum(sizes, 1)
        kept = alive[owner]
        owner, grams, often = owner[kept], grams[kept], often[kept]
        order = np.lexsort((grams, often, owner))
        owner, grams = owner[order], grams[order]
        place = np.arange(len(owner)) - np.searchsorted(owner, owner) + (sizes - shared)[owner]
        is_early = place < early[owner]
        # Sets whose first common n-gram stands here overlap at most in what follows, which bounds the other's size.
        reach = (sizes[owner] - place) * (100 + percent) // percent - sizes[owner]
        part = (grams.view(np.uint64) & np.uint64(PARTS - 1)).astype(np.int64)
        order = np.argsort(owner * PARTS + part, kind="stable")
        owner, grams, part, is_early, reach = owner[order], grams[order], part[order], is_early[order], reach[order]
        keys, count = np.unique(owner * PARTS + part, return_counts=True)
        earlies = np.bincount(np.searchsorted(keys, (owner * PARTS + part)[is_early]), minlength=len(keys))
        at, at_early, early_grams, reach = np.append(0, np.cumsum(count)), np.append(0, np.cumsum(earlies)), grams[is_early], reach[is_early]
        for a in range(0, len(keys), 5000):
            b = min(a + 5000, len(keys))
            own = keys[a:b] // PARTS
            yield pa.RecordBatch.from_arrays(
                [pa.array(kinds[own]), pa.array(sizes[own]), pa.array(shared[own]), pa.array(central[own]), pa.array((keys[a:b] % PARTS).astype(np.int32)), _lists(grams[at[a] : at[b]], count[a:b]), _lists(early_grams[at_early[a] : at_early[b]], earlies[a:b]), _lists(reach[at_early[a] : at_early[b]], earlies[a:b])],
                names=["set_id", "size", "shared", "central", "part", "grams", "early", "reach"])

    return pick


def _similar(pairs: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` that reach the similarity: overlaps counted in each part, then summed."""
    left = parts.select(F.col("set_id").alias("a"), F.col("size").alias("size_a"), "part", F.col("grams").alias("grams_a"))
    right = parts.select(F.col("set_id").alias("b"), F.col("size").alias("size_b"), "part", F.col("grams").alias("grams_b"))
    both = pairs.join(left, "a").join(right, ["b", "part"]).groupBy("a", "b", "size_a", "size_b").agg(F.sum(F.size(F.array_intersect("grams_a", "grams_b"))).alias("both"))
    return both.where(100 * F.col("both") >= percent * (F.col("size_a") + F.col("size_b") - F.col("both"))).select("a", "b")


def _fits(a: str, b: str, percent: int) -> Column:
    """Two sets could be similar: they overlap at most in the n-grams that the one with fewer of them shares with any set."""
    most = F.least(f"{a}.shared", f"{b}.shared")
    return 100 * most >= percent * (F.col(f"{a}.size") + F.col(f"{b}.size") - most)


def linked_sets(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """``node, component`` for every distinct set that is similar to another one."""
    fragments = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = _fragments(docs, width, fragments).repartitionById(fragments, "fragment").mapInArrow(_count(fragments), "bucket int, sets array<long>, sizes array<int>, held array<int>, grams array<long>, often array<int>")
    parts = settled(counted.repartitionById(fragments, "bucket").mapInArrow(_survivors(percent), "set_id long, size long, shared long, central double, part int, grams array<long>, early array<long>, reach array<long>"))
    early = (
        parts.select("set_id", "central", "size", "shared", F.explode(F.arrays_zip("early", "reach")).alias("at"))
        .select("set_id", F.struct("central", "set_id", "size", "shared", "at.reach").alias("one"), F.col("at.early").alias("gram"))
    )
    pair = lambda a, b: (F.least(f"{a}.set_id", f"{b}.set_id").alias("a"), F.greatest(f"{a}.set_id", f"{b}.set_id").alias("b"))

    # Of a group of near copies, the text they derive from shares most, so it links to most of them.
    hubs = early.groupBy("gram").agg(F.max("one").alias("hub"), F.count("*").alias("n")).where("n > 1")
    tried = early.join(hubs, "gram").where((F.col("set_id") != F.col("hub.set_id")) & _fits("one", "hub", percent)).select(*pair("one", "hub")).distinct()
    links = settled(_similar(tried, parts, percent))
    known = settled(components(links))

    # Sets in different components that share an early n-gram, found through the components of each n-gram.
    labelled = early.join(known, F.col("set_id") == F.col("node"), "left").select("gram", "one", F.coalesce("component", "set_id").alias("component"))
    mixed_grams = labelled.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("one.size").alias("least")).where("low <> high").select("gram", "least")
    labelled = settled(labelled.join(mixed_grams, "gram").where("one.reach >= least").drop("least"))
    kinds = labelled.groupBy("gram", "component").agg(F.count("*").alias("n"), F.min("one.size").alias("size"), F.max("one.reach").alias("reach"))
    couples = (
        kinds.alias("x").join(kinds.alias("y"), "gram")
        .where("struct(x.n, x.component) < struct(y.n, y.component) and x.size <= y.reach and y.size <= x.reach")
        .select("gram", "x.component", F.col("y.component").alias("other"), "y.size", "y.reach")
    )
    others = labelled.select(F.col("gram").alias("g"), F.col("component").alias("o"), F.col("one").alias("two"))
    meets = (F.col("gram") == F.col("g")) & (F.col("other") == F.col("o")) & F.expr("one.size <= two.reach and two.size <= one.reach")
    few = couples.join(labelled, ["gram", "component"]).where("one.size <= reach and size <= one.reach")  # the smaller component's sets
    crossing = few.join(others, meets & _fits("one", "two", percent)).select(*pair("one", "two")).distinct()
    return components(links.unionByName(_similar(crossing, parts, percent)))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs`` (``doc_id, text``).

    Words are runs of characters other than blanks and ASCII control breaks,
    lower-cased in A-Z. A text's set holds its distinct runs of ``width`` words,
    or all its words as one if it has fewer. Two rows link if their sets' overlap
    is at least ``percent`` of their union; ``component_id`` is the smallest
    doc_id reachable by links. A null text or one without words has an empty set
    and its own id. Rows without doc_id take part and may have a component_id.
    """
    sets = settled(shingle_sets(docs, width))
    known = linked_sets(docs, width, percent)
    grouped = sets.join(known, F.col("set_id") == F.col("node"), "left").select("doc_id", "n_shingles", F.coalesce("component", "set_id").alias("group"))
    heads = grouped.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("head"))
    return grouped.join(heads, "group", "left").select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("head")).otherwise(F.col("doc_id")).alias("component_id"))


def document_near_duplicates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their runs of five words."""
    return near_duplicates(read_raw(spark, raw_dir, "documents"))
