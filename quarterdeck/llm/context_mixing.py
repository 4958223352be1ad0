"""A language model of running text that mixes bit predictors from several contexts.

Every word has a binary code, short for frequent words (a Huffman code), and is
predicted bit by bit. What followed a context is counted by the word; the counts
of a bit are sums over the words whose codes begin with the bits already known.

A predictor's state is one byte: the odds it gives and how often it was seen. A
logistic mixer adds up the odds with weights that depend on how much each context
has seen and on how many of the text's last words it had foreseen, so that it trusts
long contexts in quoted text and not in new text. The mixed probability is then refined by what really happened in the same
joint state. Both need only the number of times each joint state occurred, which
adds up over tasks, so the model is the same however the texts are stored.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import numpy as np

CODE_BITS = 52
#: First bits of a code, which a table of fixed size predicts.
TOP = 6
_PRIOR, _STEP, _HALF = 0.3, 0.5, 10
_STATES = np.arange(64)
ODDS = np.where(_STATES > 0, ((_STATES - 1) % (2 * _HALF + 1) - _HALF) * _STEP, 0)
SEEN = np.where(_STATES > 0, (_STATES - 1) // (2 * _HALF + 1) + 1, 0)
_OPPOSITE = np.where(_STATES > 0, (SEEN - 1) * (2 * _HALF + 1) + 1 + 2 * _HALF - (_STATES - 1) % (2 * _HALF + 1), 0)
_USUAL_ODDS = np.arange(-3, 4) * 0.4  # states of the word's own frequency, which is always known
#: How well a text's last words were foreseen, in levels.
LATELY = 4
CELLS = LATELY * 8 * 64 * 64
_REFINE = 30.0


def code_lengths(times: np.ndarray) -> np.ndarray:
    """Bits of each symbol's Huffman code."""
    n = len(times)
    heap = [(int(t), i) for i, t in enumerate(times)]
    heapify(heap)
    above = np.zeros(2 * n - 1, np.int64)
    for node in range(n, 2 * n - 1):
        (a, i), (b, j) = heappop(heap), heappop(heap)
        above[i] = above[j] = node
        heappush(heap, (a + b, node))
    depth = [0] * (2 * n - 1)
    for node in range(2 * n - 3, -1, -1):
        depth[node] = depth[above[node]] + 1
    return np.array(depth[:n])


def _state(came: np.ndarray, other: np.ndarray) -> np.ndarray:
    level = np.clip(np.rint(np.log((came + _PRIOR) / (other + _PRIOR)) / _STEP), -_HALF, _HALF).astype(np.int64) + _HALF
    seen = np.searchsorted([1, 2, 5], came + other, "right")
    return np.where(seen > 0, (seen - 1) * (2 * _HALF + 1) + level + 1, 0).astype(np.uint8)


_FEW = 64
_OF_FEW = _state(*np.divmod(np.arange(_FEW * _FEW), _FEW))


def states(came: np.ndarray, other: np.ndarray) -> np.ndarray:
    """State of a predictor that saw the bit that came, and the other one, so many times."""
    out = _OF_FEW[np.minimum(came, _FEW - 1) * _FEW + np.minimum(other, _FEW - 1)]
    many = np.flatnonzero(np.maximum(came, other) >= _FEW)
    out[many] = _state(came[many], other[many])
    return out


def usual_states(came: np.ndarray, other: np.ndarray) -> np.ndarray:
    """State of the predictor that knows only how frequent words are."""
    odds = np.log((came + _PRIOR) / (other + _PRIOR))
    return (np.clip(np.rint(odds / 0.4), -3, 3) + 3).astype(np.uint8)


def branch_counts(group: np.ndarray, codes: np.ndarray, lengths: np.ndarray, times: np.ndarray, first: int):
    """For each code bit from ``first`` on: the keys that have it, and how often it and the other bit came in their group.

    Keys are sorted by group and code.
    """
    if not len(codes):
        return
    shared = CODE_BITS - np.frexp((codes[1:] ^ codes[:-1]).astype(np.float64))[1]
    shared = np.concatenate([[-1], np.where(group[1:] == group[:-1], shared, -1)]).astype(np.int8)
    inside = times
    for bit in range(int(lengths.max()) - 1, first - 1, -1):
        edge = np.flatnonzero(shared < bit)
        total = np.repeat(np.add.reduceat(times, edge), np.diff(np.append(edge, len(codes))))
        own = np.flatnonzero(lengths > bit)
        yield bit, own, inside[own], (total - inside)[own]
        inside = total


def lately(foreseen: np.ndarray, begins: np.ndarray, reach: int = 8) -> np.ndarray:
    """Level of how many of the last ``reach`` words before each one were foreseen; ``begins`` is the first word of its text."""
    sums = np.append(0, np.cumsum(foreseen))
    place = np.arange(len(foreseen))
    levels = np.searchsorted([1, 4, reach], np.arange(reach + 1), "right").astype(np.int8)
    return levels[sums[place] - sums[np.maximum(begins, place - reach)]]


def joint(usual: np.ndarray, one: np.ndarray, two: np.ndarray, level: np.ndarray | int = 0) -> np.ndarray:
    """One number for the level and the states of all predictors of a bit."""
    return (np.asarray(level, np.int32) << 15) | (usual.astype(np.int32) << 12) | (one.astype(np.int32) << 6) | two


def log10_chances(times: np.ndarray) -> np.ndarray:
    """Log10 probability of the bit that came in each joint state, learned from how often each occurred."""
    cell = np.arange(CELLS)
    level, usual, one, two = cell >> 15, np.minimum(cell >> 12 & 7, 6), cell >> 6 & 63, cell & 63
    odds = np.stack([_USUAL_ODDS[usual], ODDS[one], ODDS[two]], 1)
    gate = level * 16 + SEEN[one] * 4 + SEEN[two]
    start = np.array([1.0, 0.5, 0.5])
    weights = np.tile(start, (LATELY * 16, 1))
    for g in np.unique(gate[times > 0]):
        own = np.flatnonzero((gate == g) & (times > 0))
        known, seen = odds[own], times[own]
        for _ in range(20):
            miss = 1 / (1 + np.exp(np.clip(known @ weights[g], -30, 30)))
            slope = known.T @ (seen * miss) - (weights[g] - start)
            weights[g] += np.clip(np.linalg.solve((known.T * (seen * miss * (1 - miss))) @ known + np.eye(3), slope), -0.5, 0.5)
    chance = 1 / (1 + np.exp(-np.clip((weights[gate] * odds).sum(1), -30, 30)))
    opposite = times[joint(6 - usual, _OPPOSITE[one], _OPPOSITE[two], level)]
    return np.log10((times + _REFINE * chance) / (times + opposite + _REFINE))
