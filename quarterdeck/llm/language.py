"""Label the language of every word with a linear-chain conditional random field.

A word's evidence is the sum of learned weights of its affixes, its character
n-grams and the word itself. Learned transitions say how likely the language
changes between neighbours, and forward-backward gives every word its
probability of each language, so a text may switch languages midway.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterdeck.llm.arrays import Block, Words, blocks, find_words
from quarterdeck.llm.tables import remainder
from quarterdeck.sources.raw import read_raw

#: Byte classes of a word: ASCII letters and everything beyond ASCII.
LETTERS = np.array([b if 0x61 <= b <= 0x7A or b >= 0x80 else 0 for b in range(256)], np.uint8)
FEATURES = 1 << 17
#: Words whose forward and backward messages are worked out side by side.
SEGMENT = 128
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray  #: FEATURES x languages
    moves: np.ndarray  #: probability of a language after another


def _slots(x: np.ndarray, kind: int) -> np.ndarray:
    x = (x + np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15)
    return (x >> np.uint64(47)).astype(np.int64)


def word_features(lowered: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of words, flat, and where each word's begin.

    Per word: itself, its first and last three bytes, and every pair and triple of
    neighbouring bytes with the word's edges as zeros.
    """
    sizes = ends - starts + 1
    begins = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(starts)), sizes)
    at = np.arange(len(owner)) - begins[owner] + starts[owner]
    padded = np.append(lowered, np.zeros(3, np.uint8)).astype(np.uint64)

    def byte(i: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return np.where((i >= first) & (i < last), padded[np.maximum(i, 0)], np.uint64(0))

    s, e = starts[owner], ends[owner]
    pairs = byte(at, s, e) | byte(at - 1, s, e) << np.uint64(8)
    triples = pairs | byte(at - 2, s, e) << np.uint64(16)
    head = sum(byte(starts + k, starts, ends) << np.uint64(8 * k) for k in range(3))
    tail = sum(byte(ends - 1 - k, starts, ends) << np.uint64(8 * k) for k in range(3))
    width = 2 * sizes + 3
    offsets = np.cumsum(width) - width
    flat = np.empty(int(width.sum()), np.int64)
    inner = offsets[owner] + 2 * (at - s)
    flat[inner], flat[inner + 1] = _slots(pairs, 1 << 40), _slots(triples, 2 << 40)
    last = offsets + 2 * sizes
    flat[last], flat[last + 1], flat[last + 2] = _slots(head, 3 << 40), _slots(tail, 4 << 40), _slots(hashes, 5 << 40)
    return flat, offsets


def _evidence(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores - scores.max(1, keepdims=True)) + 1e-12


def forward_backward(evidence: np.ndarray, rows: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Probability of each label for each word.

    ``rows`` has each text's first word and the total. Texts are cut into
    segments; the product of a segment's steps carries messages across it, so
    the number of steps does not grow with the longest text.
    """
    labels = len(moves)
    lengths = np.diff(rows)
    parts = -(-lengths // SEGMENT)
    first = np.cumsum(parts) - parts
    owner = np.repeat(np.arange(len(lengths)), parts)
    start = rows[owner] + (np.arange(len(owner)) - first[owner]) * SEGMENT
    size = np.minimum(SEGMENT, rows[owner + 1] - start)
    order = np.argsort(-size, kind="stable")
    start, size = start[order], size[order]
    live = [int(np.searchsorted(-size, -t, "left")) for t in range(SEGMENT)]  # segments longer than t
    norm = lambda x, axes: x / x.sum(axes, keepdims=True)

    through = np.tile(np.eye(labels), (len(start), 1, 1))
    for t, n in enumerate(live):
        if n:
            step = (through[:n].reshape(-1, labels) @ moves).reshape(n, labels, labels) * evidence[start[:n] + t][:, None, :]
            through[:n] = norm(step, (1, 2))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    before, after = np.full((len(order), labels), 1 / labels), np.full((len(order), labels), 1 / labels)
    longest = int(parts.max(initial=0))
    for k in range(1, longest):
        more = first[parts > k] + k
        here, prior = place[more], place[more - 1]
        before[here] = norm(np.einsum("ni,nij->nj", before[prior], through[prior]), 1)
    for k in range(longest - 1, 0, -1):
        more = first[parts > k] + k
        here, prior = place[more], place[more - 1]
        after[prior] = norm(np.einsum("nij,nj->ni", through[here], after[here]), 1)
    out = np.empty_like(evidence)
    for t, n in enumerate(live):
        if n:
            before[:n] = norm((before[:n] @ moves) * evidence[start[:n] + t], 1)
            out[start[:n] + t] = before[:n]
    for t in range(SEGMENT - 1, -1, -1):
        if n := live[t]:
            at = start[:n] + t
            out[at] = norm(out[at] * after[:n], 1)
            after[:n] = norm((evidence[at] * after[:n]) @ moves.T, 1)
    return out


def _spliced(words: list[np.ndarray], labels: np.ndarray, length: int, total: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Sequences of ``length`` words made of runs from texts of random languages, with each word's label."""
    by_label = [np.flatnonzero(labels == k) for k in np.unique(labels)]
    picked, marks, n = [], [], 0
    while n < total:
        own = by_label[rng.integers(len(by_label))]
        text = words[own[rng.integers(len(own))]]
        at = rng.integers(len(text))
        run = text[at : at + rng.integers(8, 80)]
        picked.append(run)
        marks.append(np.full(len(run), labels[own[0]]))
        n += len(run)
    n = n // length * length
    return np.concatenate(picked)[:n].reshape(-1, length), np.concatenate(marks)[:n].reshape(-1, length)


def train(texts: list[str], languages: list[str], words: int = 200_000, epochs: int = 4, seed: int = 7) -> LanguageModel:
    """Fit weights and transitions by gradient steps on the likelihood of spliced, code-switched sequences."""
    names = sorted(set(languages))
    found: list[np.ndarray] = []
    features, offsets, base = [], [], 0
    rows = []
    for block in blocks(pc.utf8_lower(pa.array(texts, pa.string()))):
        w = find_words(block, LETTERS)
        flat, at = word_features(w.lowered, w.starts, w.ends, w.hashes)
        seen = sum(map(len, offsets))
        features.append(flat)
        offsets.append(at + base)
        base += len(flat)
        rows += [(np.arange(a, b) + seen, block.first + i) for i, (a, b) in enumerate(zip(w.rows[:-1], w.rows[1:])) if b > a]
    labels = np.array([names.index(languages[i]) for _, i in rows])
    model = LanguageModel(names, np.zeros((FEATURES, max(1, len(names)))), np.full((len(names),) * 2, 1 / max(1, len(names))))
    if len(names) < 2 or not rows:
        return model
    flat, at = np.concatenate(features), np.append(np.concatenate(offsets), base)
    rng = np.random.default_rng(seed)
    length, n = 64, len(names)
    for epoch in range(epochs):
        sequences, marks = _spliced([r for r, _ in rows], labels, length, words // epochs, rng)
        switch = np.bincount((marks[:, :-1] * n + marks[:, 1:]).ravel(), minlength=n * n).reshape(n, n) + 1.0
        logits = np.log(switch / switch.sum(1, keepdims=True)) if epoch == 0 else np.log(model.moves)
        for k in range(0, len(sequences), 64):
            tokens, gold = sequences[k : k + 64].ravel(), marks[k : k + 64].ravel()
            width = at[tokens + 1] - at[tokens]
            owner = np.repeat(np.arange(len(tokens)), width)
            ids = flat[np.arange(len(owner)) - (np.cumsum(width) - width)[owner] + at[tokens][owner]]
            scores = np.add.reduceat(model.weights[ids], np.cumsum(width) - width, axis=0)
            evidence, moves = _evidence(scores), np.exp(logits)
            belief = forward_backward(evidence, np.arange(0, len(tokens) + 1, length), moves)
            error = -belief
            error[np.arange(len(tokens)), gold] += 1
            rate = 0.3 / (1 + epoch)
            for label in range(n):
                model.weights[:, label] += rate * np.bincount(ids, error[owner, label] / width[owner], FEATURES)
            # Observed minus expected transitions; neighbours' beliefs give the expectation.
            pairs = belief.reshape(-1, length, n)
            expected = np.einsum("sti,stj->ij", pairs[:, :-1], pairs[:, 1:])
            seen = gold.reshape(-1, length)
            observed = np.bincount((seen[:, :-1] * n + seen[:, 1:]).ravel(), minlength=n * n).reshape(n, n)
            logits += rate * (observed - expected) / len(tokens)
            logits -= np.log(np.exp(logits).sum(1, keepdims=True))
        model = model._replace(moves=np.exp(logits))
    return model


def fit_language(docs: DataFrame, sample: int = 250) -> LanguageModel:
    """Learn from ``docs`` (``doc_id, text, lang``; rows without text or lang are left out).

    At most ``sample`` whole documents of each language, chosen by a hash of the
    id, come to the driver.
    """
    known = docs.where("text is not null and lang is not null and doc_id is not null")
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("doc_id", "lang").withColumn("rank", F.row_number().over(by_hash)).where(F.col("rank") <= sample).select("doc_id").distinct()
    rows = sorted(known.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id").collect())
    return train([r.text for r in rows], [r.lang for r in rows])


def _label(block: Block, words: Words, model: LanguageModel) -> np.ndarray:
    kinds, sample, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    if not len(kinds):
        return np.zeros((0, len(model.languages)))
    flat, at = word_features(words.lowered, words.starts[sample], words.ends[sample], kinds)
    evidence = _evidence(np.add.reduceat(model.weights[flat], at, axis=0))
    return forward_backward(evidence[which], words.rows, model.moves)


def detect_language(model: LanguageModel, text: str | Column) -> Column:
    """Language of whole texts: ``lang``, ``score`` and ``runs``.

    ``lang`` has the highest mean probability over the words, ``score`` is that
    mean, and ``runs`` lists the stretches of words with one most likely
    language (numbered from 0, end excluded). A text that is null or has no
    letter is ``und`` with score 0 and no runs.
    """
    run = pa.struct([("first", pa.int64()), ("last", pa.int64()), ("lang", pa.string())])
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("runs", pa.list_(run))])

    @F.arrow_udf("struct<lang: string, score: double, runs: array<struct<first: bigint, last: bigint, lang: string>>>")
    def detect(texts: pa.Array) -> pa.Array:
        names, out = [*model.languages] or [UNKNOWN], []
        letters = pc.match_substring_regex(texts, r"\pL").to_pylist()
        for block in blocks(pc.utf8_lower(texts)):
            words = find_words(block, LETTERS)
            belief = _label(block, words, model)
            sums = np.vstack([np.zeros((1, belief.shape[1])), np.cumsum(belief, 0)])
            best = belief.argmax(1)
            turns = np.union1d(np.flatnonzero(np.diff(best)) + 1, words.rows)
            for row, (a, b) in enumerate(zip(words.rows[:-1].tolist(), words.rows[1:].tolist())):
                if not letters[block.first + row] or a == b or not model.languages:
                    out.append({"lang": UNKNOWN, "score": 0.0, "runs": []})
                    continue
                mean = (sums[b] - sums[a]) / (b - a)
                edges = turns[np.searchsorted(turns, a) : np.searchsorted(turns, b) + 1].tolist()
                runs = [{"first": x - a, "last": y - a, "lang": names[best[x]]} for x, y in zip(edges[:-1], edges[1:])]
                out.append({"lang": names[int(mean.argmax())], "score": float(min(1.0, mean.max())), "runs": runs})
        return pa.array(out, kind)

    return detect(text)


def document_languages(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Language of every document, learned from the texts of three of four folds."""
    docs = read_raw(spark, raw_dir, "documents")
    held_out = F.coalesce(remainder("doc_id", 4) == 2, F.lit(False))
    model = fit_language(docs.where(~held_out))
    return (
        docs.select("doc_id", held_out.alias("held_out"), detect_language(model, "text").alias("found"))
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
    )
