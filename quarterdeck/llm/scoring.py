"""Score texts with language models learned from the corpus: word counts, and mixed contexts.

Tokens are lower-cased words and one end per text. Counts of all training
tokens stay a distributed table. The most frequent ones, a fixed number, go to
every task; only rare tokens are looked up by a join.

The other model predicts the bits of every word's code from the words before it.
What followed each context is a distributed table as well.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterdeck.llm import context_mixing as cm
from quarterdeck.llm.arrays import GRAPH, Words, blocks, find_words, first_places, look_up, mixed, stable_order
from quarterdeck.llm.tables import remainder, set_aside, settled
from quarterdeck.sources.raw import read_raw

WORD_BITS = 18
#: Most frequent tokens that every task holds. The rest, and tokens met only once, share one more code:
#: how often those occur tells how likely a new word is.
FREQUENT = (1 << WORD_BITS) - 1
#: Text whose contexts are looked up together.
TEXT_BYTES = 4 << 20
#: Previous words told apart where the first bits of a code are predicted.
SLOTS = 1 << 12
#: Keys of the context table that one task holds, about.
PART_KEYS = 1 << 20
#: Tokens whose bits are looked at together.
PIECE = 30_000
END = 0  # the hash of an empty word


def _with_ends(words: Words) -> Words:
    """The words with an empty one, of hash ``END``, after each text's last."""
    at = words.rows[1:]
    edge = np.zeros(len(at), np.int64)
    rows = words.rows + np.arange(len(words.rows))
    return Words(np.insert(words.starts, at, edge), np.insert(words.ends, at, edge), np.insert(words.hashes, at, np.uint64(END)), rows, words.lowered)


def token_counts(texts: DataFrame) -> DataFrame:
    """``token, times`` over the column ``text``: each distinct token's hash and its number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, times, fresh = np.zeros(0, np.uint64), np.zeros(0, np.int64), []

        def merge() -> tuple[np.ndarray, np.ndarray]:
            own, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *fresh]), return_counts=True)
            fresh.clear()
            both, which = np.unique(np.concatenate([kinds, own]), return_inverse=True)
            return both, np.bincount(which, np.concatenate([times, n])).astype(np.int64)

        for batch in batches:
            for block in blocks(batch.column("text"), 1 << 20):
                fresh.append(_with_ends(find_words(block, GRAPH)).hashes)
                if sum(map(len, fresh)) > 1 << 19:
                    kinds, times = merge()
                if len(kinds) > 1 << 21:
                    yield pa.RecordBatch.from_arrays([pa.array(kinds.view(np.int64)), pa.array(times)], names=["token", "times"])
                    kinds, times = kinds[:0], times[:0]
        kinds, times = merge()
        yield pa.RecordBatch.from_arrays([pa.array(kinds.view(np.int64)), pa.array(times)], names=["token", "times"])

    return texts.select("text").mapInArrow(count, "token long, times long").groupBy("token").agg(F.sum("times").alias("times"))


class Vocabulary(NamedTuple):
    """Frequent tokens with their codes; numbers follow the order of the codes."""

    hashes: np.ndarray  #: sorted
    places: np.ndarray  #: see ``look_up``
    numbers: np.ndarray  #: of the sorted hashes
    rare: int  #: number of all other tokens
    codes: np.ndarray  #: by number, in the highest of ``CODE_BITS`` bits
    lengths: np.ndarray
    times: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each token."""
        if not len(self.hashes):
            return np.full(len(hashes), self.rare)
        at = np.minimum(look_up(self.hashes, self.places, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.numbers[at], self.rare)


def vocabulary(hashes: np.ndarray, times: np.ndarray, others: int) -> Vocabulary:
    """Codes for tokens with sorted hashes, and one for all others, which occur ``others`` times."""
    times = np.append(times, others + 1)
    lengths = cm.code_lengths(times)
    order = np.argsort(lengths, kind="stable")
    numbers = np.empty(len(order), np.int64)
    numbers[order] = np.arange(len(order))
    width = np.int64(1) << (cm.CODE_BITS - lengths[order])
    return Vocabulary(hashes, first_places(hashes), numbers[:-1], int(numbers[-1]), np.cumsum(width) - width, lengths[order], times[order])


_small, _large = zstandard.ZstdCompressor(1), zstandard.ZstdDecompressor()  # setting one up takes longer than a short text


def _compressed(data: bytes) -> bytes:
    return _small.compress(data)


def _restored(data: bytes) -> bytes:
    return _large.decompress(data)


def _packed(values: np.ndarray) -> bytes:
    """Numbers as compressed planes of equal bytes."""
    return _compressed(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes())


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(_restored(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


_KIND = "part int, block long, kind int, a binary, b binary"
_TEXT = 2  # kind of a row that holds a block's tokens; 1 is added where they are learned from
_FIRST = 4  # kind of a row that holds how often codes began with which bits


def _batch(*rows: tuple[int, int, int, bytes, bytes]) -> pa.RecordBatch:
    kinds = pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary()
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*rows), kinds)], names=["part", "block", "kind", "a", "b"])


def carrier(block: int, parts: int) -> int:
    """The part that a block's tokens travel with. Blocks are numbered anew in each task, so their numbers alone would favour a few parts."""
    return int(mixed(np.array([block], np.uint64))[0]) % parts


def _shuffled_once(df: DataFrame) -> DataFrame:
    """The rows of ``df``; jobs that read them share one shuffle.

    This stays in the JVM: an RDD of Python rows would need Python workers of its own beside those of SQL steps.
    """
    spark = df.sparkSession
    return DataFrame(spark._jsparkSession.createDataFrame(df._jdf.toJavaRDD(), df._jdf.schema()), spark)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield tuple(c[i].as_py() for c in batch.columns)


def _numbered(texts: pa.Array, words: Vocabulary) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole texts of about ``TEXT_BYTES`` together: row of the first, their tokens' numbers, and how many each has."""
    first, held, own, sizes = 0, 0, [], []
    for block in blocks(texts, 1 << 20):
        found = _with_ends(find_words(block, GRAPH))
        own.append(words.find(found.hashes.view(np.int64)).astype(np.int32))
        sizes.append(np.diff(found.rows))
        held += len(block.data)
        if held >= TEXT_BYTES:
            yield first, np.concatenate(own).astype(np.int64), np.concatenate(sizes)
            first, held, own, sizes = block.first + len(sizes[-1]), 0, [], []
    if own:
        yield first, np.concatenate(own).astype(np.int64), np.concatenate(sizes)


def _before(own: np.ndarray, end: int) -> np.ndarray:
    """The token before each one; texts begin after an end."""
    return np.append(end, own[:-1])


def _slots(own: np.ndarray) -> np.ndarray:
    """The most frequent words have a slot each, all others share the rest."""
    half = SLOTS // 2
    return np.where(own < half, own, half + own % half)


def _beginnings(own: np.ndarray, words: Vocabulary, end: int) -> np.ndarray:
    """How often the tokens' codes begin with which first bits, by the slot of the word before."""
    cells = _slots(_before(own, end)) << cm.TOP | words.codes[own] >> (cm.CODE_BITS - cm.TOP)
    return np.bincount(cells, minlength=SLOTS << cm.TOP)


def _first_bits(times: np.ndarray, words: Vocabulary) -> np.ndarray:
    """Log10 probability of a code's first bits, by their number, the slot of the word before and the bits, from all ``_beginnings``."""
    ways = 1 << cm.TOP
    states, cells = [], np.zeros(cm.CELLS, np.int64)
    for bit in range(cm.TOP):
        came = times.reshape(SLOTS, 2 << bit, -1).sum(2)
        other = came.reshape(SLOTS, -1, 2)[:, :, ::-1].reshape(SLOTS, -1)
        usual = np.broadcast_to(cm.usual_states(came.sum(0), other.sum(0)), came.shape)
        states.append(cm.joint(usual, cm.states(came.ravel(), other.ravel()).reshape(came.shape), np.zeros(1, np.int32)))
        real = np.zeros(2 << bit, bool)  # codes that are not over yet
        real[words.codes[words.lengths > bit] >> (cm.CODE_BITS - bit - 1)] = True
        without = cm.joint(usual, cm.states(np.maximum(came - 1, 0).ravel(), other.ravel()).reshape(came.shape), np.zeros(1, np.int32))
        cells += np.bincount(without.ravel(), (came * real).ravel(), cm.CELLS).astype(np.int64)
    chances = cm.log10_chances(cells)
    steps = [np.repeat(chances[own], ways // own.shape[1], axis=1) for own in states]
    return np.cumsum([np.zeros((SLOTS, ways)), *steps], 0).astype(np.float32)


def mixed_scores(texts: DataFrame, words: Vocabulary, tokens: int) -> DataFrame:
    """``key, score`` for ``key, text, learned``: log10 probability of the codes of every text's tokens.

    What followed each context is a distributed table in parts by the context's
    hash; their number grows with ``tokens``, the training tokens. Blocks of text
    send their contexts to the parts and get back what was seen there. What follows
    a context is counted by the text, so that a text that is learned from is no
    evidence for itself once 1 is taken off, however often it repeats a phrase.
    """
    spark = texts.sparkSession
    context = spark.sparkContext
    shared = context.broadcast(words)
    table = np.zeros((len(words.codes), max(1, int(words.lengths.max()))), np.uint8)
    for bit, own, came, other in cm.branch_counts(np.zeros(len(words.codes)), words.codes, words.lengths, words.times, 0):
        table[own, bit] = cm.usual_states(came, other)
    usual = context.broadcast(table)
    bits = max(4, (2 * tokens // PART_KEYS).bit_length())
    spread = min(64 - WORD_BITS, max(bits + 8, tokens.bit_length() + 6))  # bits of a context's hash
    low = np.uint64(spread + WORD_BITS - bits)  # key bits within a part
    word, of_word = np.uint64(WORD_BITS), np.uint64((1 << WORD_BITS) - 1)
    end = int(words.find(np.zeros(1, np.int64))[0])

    def keys(own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens whose codes go on after the first bits; their keys after one word, then after two."""
        one = _before(own, end)
        two = np.where(one == end, end, _before(one, end))
        long = np.flatnonzero(shared.value.lengths[own] > cm.TOP)
        begin = shared.value.codes[own[long]] >> (cm.CODE_BITS - cm.TOP)
        near = (one[long] << cm.TOP | begin) + 1
        both = mixed(np.concatenate([near, (two[long] + 1) << (WORD_BITS + cm.TOP + 1) | near]).astype(np.uint64))
        return long, both >> np.uint64(64 - spread) << np.uint64(WORD_BITS) | np.tile(own[long], 2).astype(np.uint64)

    def distinct(wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sorted keys without repeats, and for each given one its place there."""
        order = stable_order(wanted, spread + WORD_BITS)
        wanted = wanted[order]
        new = np.append(True, wanted[1:] != wanted[:-1])[: len(wanted)]
        which = np.empty(len(wanted), np.int64)
        which[order] = np.cumsum(new) - 1
        return wanted[new], which

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = TaskContext.get().partitionId() << 32
        begun = np.zeros(SLOTS << cm.TOP, np.int64)
        for batch in batches:
            for learned in (1, 0):
                rows = batch.filter(pc.equal(batch.column("learned"), bool(learned)))
                ids = rows.column("key").to_numpy()
                for begin, own, sizes in _numbered(rows.column("text"), shared.value):
                    out = [(carrier(name, 1 << bits), name, _TEXT + learned, _packed(own.astype(np.uint32)),
                            _packed(np.concatenate([ids[begin : begin + len(sizes)], sizes])))]
                    if learned:
                        begun += _beginnings(own, shared.value, end)
                    long, wanted = keys(own)
                    order = stable_order(wanted, spread + WORD_BITS)
                    wanted, text = wanted[order], np.tile(np.repeat(np.arange(len(sizes)), sizes)[long], 2)[order]
                    new = np.append(True, wanted[1:] != wanted[:-1])[: len(wanted)]
                    again = np.append(False, ~new[1:] & (text[1:] == text[:-1]))[: len(wanted)]
                    edges = np.flatnonzero(new)
                    wanted, times = wanted[edges], np.add.reduceat(~again, edges, dtype=np.int64) if len(edges) else edges
                    edges = np.append(np.searchsorted(wanted, np.arange(1 << bits, dtype=np.uint64) << low), len(wanted))
                    for part in np.flatnonzero(np.diff(edges)).tolist():
                        at = slice(edges[part], edges[part + 1])
                        # Contexts and words apart: frequent words have small numbers, which take less space.
                        out.append((part, name, learned, _packed(np.diff(wanted[at] >> word, prepend=np.uint64(part) << low - word)),
                                    _packed(wanted[at] & of_word | (times[at].astype(np.uint64) << word if learned else np.uint64(0)))))
                    yield _batch(*out)
                    name += 1
        yield _batch((carrier(name, 1 << bits), name, _FIRST, _packed(begun), b""))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, lengths = shared.value.codes, shared.value.lengths
        deep = max(1, int(lengths.max()) - cm.TOP)
        for part, group in groupby(_rows(batches), lambda r: r[0]):
            asked, wanted, times = [], [], []
            for _, block, kind, a, b in group:
                if kind >= _TEXT:
                    yield _batch((-1, block, kind, a, b))
                    continue
                asked.append((block, kind))
                own = _unpacked(b, np.uint64)
                wanted.append(np.cumsum(_unpacked(a, np.uint64), dtype=np.uint64) << word | own & of_word)
                times.append((own >> word).astype(np.uint32))
            if not asked:
                continue
            merged, at = distinct(np.concatenate(wanted))
            sums = np.bincount(at, np.concatenate(times)).astype(np.int64)
            own = (merged & np.uint64((1 << WORD_BITS) - 1)).astype(np.int64)
            # Where only one word follows a context, as in most, all its bits have one state.
            seen = np.repeat(np.stack([cm.states(n, np.zeros_like(n)) for n in (sums, np.maximum(sums - 1, 0))])[:, :, None], deep, axis=2)
            group = merged >> word
            same = np.concatenate([[False], group[1:] == group[:-1], [False]])
            several = np.flatnonzero(same[1:] | same[:-1])
            few = own[several]
            for bit, with_bit, came, other in cm.branch_counts(group[several], codes[few], lengths[few], sums[several], cm.TOP):
                seen[0, several[with_bit], bit - cm.TOP] = cm.states(came, other)
                seen[1, several[with_bit], bit - cm.TOP] = cm.states(np.maximum(came - 1, 0), other)
            real = np.arange(deep) < (lengths[own] - cm.TOP)[:, None]
            start, out = 0, []
            for (block, kind), keys_of_block in zip(asked, wanted):
                mine = at[start : start + len(keys_of_block)]
                start += len(mine)
                out.append((part, block, kind, _compressed(seen[kind][mine][real[mine]].tobytes()), b""))
            yield _batch(*out)

    def found(own: np.ndarray, sizes: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, ...]:
        """Tokens with later bits; for each, where its states after one word and after two begin in ``seen``, and how well its text was foreseen lately."""
        long, wanted = keys(own)
        wanted, which = distinct(wanted)
        size = shared.value.lengths[(wanted & np.uint64((1 << WORD_BITS) - 1)).astype(np.int64)] - cm.TOP
        one, two = (np.cumsum(size) - size).astype(np.min_scalar_type(len(seen)))[which].reshape(2, -1)
        foreseen = cm.ODDS[seen[two + shared.value.lengths[own[long]].astype(two.dtype) - two.dtype.type(cm.TOP + 1)]] > 0 if len(long) else np.zeros(0, bool)
        begins = np.searchsorted(long, np.cumsum(sizes) - sizes)
        return long, one, two, cm.lately(foreseen, np.repeat(begins, np.diff(np.append(begins, len(long)))))

    def pieces(own: np.ndarray, sizes: np.ndarray, seen: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Some tokens, where each one's later bits begin, and the joint state of each of these bits."""
        long, one, two, level = found(own, sizes, seen)
        for k in range(0, len(long), PIECE):
            at = slice(k, k + PIECE)
            tokens = long[at]
            more = shared.value.lengths[own[tokens]] - cm.TOP
            begin = np.cumsum(more) - more
            bits = np.arange(more.sum())
            width = usual.value.shape[1]
            yield tokens, begin, cm.joint(usual.value.ravel()[np.repeat(own[tokens] * width + cm.TOP - begin, more) + bits],
                                          *(seen[np.repeat(x[at].astype(np.int64) - begin, more) + bits] for x in (one, two)), np.repeat(level[at], more))

    def situations(rows: Iterator[tuple]) -> Iterator[tuple]:
        """For each block: whether it is learned from, its texts' ids and sizes, its tokens, and what was seen in their contexts."""
        for _, group in groupby(rows, lambda r: r[1]):
            _, _, kind, a, b = next(group)
            ids, sizes = _unpacked(b, np.int64).reshape(2, -1)
            yield kind > _TEXT, ids, sizes, _unpacked(a, np.uint32).astype(np.int64), np.frombuffer(b"".join(_restored(r[3]) for r in group), np.uint8)

    # Blocks are handed on by ``starmap``, which lets go of each before the next is read.
    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How often each joint state of later bits came, then the sum of all ``_beginnings``."""
        times, begun = np.zeros(cm.CELLS, np.int64), np.zeros(SLOTS << cm.TOP, np.int64)

        def of_texts() -> Iterator[tuple]:
            for row in _rows(batches):
                if row[2] == _FIRST:
                    np.add(begun, _unpacked(row[3], np.int64), out=begun)
                else:
                    yield row

        def count(learned: bool, _: np.ndarray, sizes: np.ndarray, own: np.ndarray, seen: np.ndarray) -> None:
            for _, _, states in pieces(own, sizes, seen) if learned else ():
                np.add(times, np.bincount(states, minlength=cm.CELLS), out=times)

        for _ in starmap(count, situations(of_texts())):
            pass
        yield pa.RecordBatch.from_arrays([pa.array([_packed(np.concatenate([times, begun]))])], names=["times"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cm.CELLS + (SLOTS << cm.TOP), np.int64)
        for batch in batches:
            for times in batch.column("times"):
                total += _unpacked(times.as_py(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([_packed(total)])], names=["times"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def of_block(_: bool, ids: np.ndarray, sizes: np.ndarray, own: np.ndarray, seen: np.ndarray) -> pa.RecordBatch:
            begin = shared.value.codes[own] >> (cm.CODE_BITS - cm.TOP)
            logs = first.value[np.minimum(shared.value.lengths[own], cm.TOP), _slots(_before(own, end)), begin].astype(np.float64)
            for tokens, begin, states in pieces(own, sizes, seen):
                logs[tokens] += np.add.reduceat(chances.value[states], begin)
            return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.add.reduceat(logs, np.cumsum(sizes) - sizes))], names=["key", "score"])

        return starmap(of_block, situations(r for r in _rows(batches) if r[2] != _FIRST))

    answers = texts.mapInArrow(send, _KIND).repartition(1 << bits, "part").sortWithinPartitions("part").mapInArrow(answer, _KIND)
    # Both the weights and the scores need the answers.
    tasks = max(8, tokens * 6 // TEXT_BYTES)
    by_block = _shuffled_once(answers.repartition(tasks, "block").sortWithinPartitions("block", "part"))
    sums = by_block.mapInArrow(occurrences, "times binary").repartition(math.isqrt(tasks)).mapInArrow(add_up, "times binary").toArrow()
    times = sum(_unpacked(own.as_py(), np.int64) for own in sums["times"])
    chances = context.broadcast(cm.log10_chances(times[: cm.CELLS]))
    first = context.broadcast(_first_bits(times[cm.CELLS :], words))
    return by_block.mapInArrow(score, "key long, score double")


def score_texts(docs: DataFrame, learned: str) -> DataFrame:
    """Add what two models say about each ``text``, learned from the rows where the column ``learned`` is true.

    Words are runs of characters other than blanks and ASCII control breaks,
    lower-cased in A-Z; each text has an end token after them, so a null or empty
    text has one token. Added: ``n_tokens``, ``n_known`` (tokens met in training),
    ``train_tokens``, ``base_score`` (log10 probability by add-one word counts)
    and ``score`` (log10 probability by mixed contexts; a text that is learned from is
    judged by all other occurrences). Columns of ``docs`` other than ``text``
    are kept; those named like added ones are replaced. With no training text
    every token is unknown.
    """
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    docs, names = set_aside(docs.drop(*[c for c in docs.columns if c.lower() in added]), learned)
    kept = [c for c in docs.columns if c != "text"]
    learns = F.coalesce(learned, F.lit(False))
    counts = settled(token_counts(docs.where(learns)))
    total, kinds = counts.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    frequent = counts.where("times > 1").orderBy(F.desc("times"), "token").limit(FREQUENT).toArrow()
    tokens, times = frequent["token"].to_numpy(), frequent["times"].to_numpy()
    order = np.argsort(tokens)
    shared = docs.sparkSession.sparkContext.broadcast((tokens[order], first_places(tokens[order]), np.log10(times[order] + 1.0)))
    others, other_kinds = int(total - times.sum()), int(kinds - len(times))

    one = pa.struct([("n_tokens", pa.int64()), ("frequent", pa.int64()), ("common", pa.float64()), ("rare", pa.list_(pa.int64()))])

    @F.arrow_udf("struct<n_tokens: bigint, frequent: bigint, common: double, rare: array<bigint>>")
    def measure(texts: pa.Array) -> pa.Array:
        known, places, logs = shared.value
        out = []
        for block in blocks(texts, 1 << 20):
            words = _with_ends(find_words(block, GRAPH))
            own = words.hashes.view(np.int64)
            met, common = np.zeros(len(own), bool), np.zeros(len(own))
            if len(known):
                near = np.minimum(look_up(known, places, own), len(known) - 1)
                met = known[near] == own
                common = np.where(met, logs[near], 0.0)
            sums = [np.add.reduceat(x, words.rows[:-1]) for x in (met.astype(np.int64), common)]
            rare = ~met
            ends = pa.array(np.append(0, np.cumsum(rare))[words.rows], pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(own[rare]))
            out.append(pa.StructArray.from_arrays([pa.array(np.diff(words.rows)), *map(pa.array, sums), lists], fields=list(one)))
        return pa.concat_arrays(out) if out else pa.array([], one)

    text = F.coalesce("text", F.lit(""))
    key = F.xxhash64(text, learns)

    def counted() -> DataFrame:
        """Every row's sums over frequent tokens and rare ones. The lists of rare tokens go no further than this."""
        found = settled(docs.select(*kept, key.alias("_key"), learns.cast("int").alias("_own"), measure(text).alias("_found")))
        found = found.withColumn("_row", F.monotonically_increasing_id())
        rare = (
            found.select("_row", "_own", F.explode("_found.rare").alias("token")).join(counts, "token").groupBy("_row")
            .agg(F.count("*").alias("_met"), F.sum(F.log10(F.col("times") + 1)).alias("_logs"), F.sum(F.log10(F.col("times") + 1 - F.col("_own"))).alias("_others"))
        )
        sized = found.select(*kept, "_row", "_key", *(F.col(f"_found.{c}").alias(f"_{c}") for c in ("n_tokens", "frequent", "common")), F.size("_found.rare").alias("_rare"))
        return settled(sized.join(rare, "_row", "left").drop("_row"))

    scored = counted()  # before the contexts are sent, so that the disk needn't hold the shuffles of both at once
    scores = mixed_scores(docs.select(key.alias("key"), text.alias("text"), learns.alias("learned")), vocabulary(tokens[order], times[order], others), total)
    scores = scores.groupBy(F.col("key").alias("_of")).agg(F.min("score").alias("_score"))  # of repeated texts, one
    none = F.lit(0.0)
    return scored.join(scores, F.col("_key") == F.col("_of"), "left").select(
        *kept, F.col("_n_tokens").alias("n_tokens"), (F.col("_frequent") + F.coalesce("_met", F.lit(0))).alias("n_known"), F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("_common") + F.coalesce("_logs", none) - F.col("_n_tokens") * float(np.log10(total + kinds + 1))).alias("base_score"),
        # a rare word: the code that all share, then its part of them
        (F.col("_score") + F.coalesce("_others", none) - F.col("_rare") * float(np.log10(others + other_kinds + 1))).alias("score"),
    ).withColumnsRenamed(names)


def document_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from six of seven folds."""
    held_out = F.coalesce(remainder("doc_id", 7) == 2, F.lit(False))
    docs = read_raw(spark, raw_dir, "documents").select("doc_id", held_out.alias("held_out"), (~held_out).alias("learned"), "text")
    return score_texts(docs, "learned").select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
