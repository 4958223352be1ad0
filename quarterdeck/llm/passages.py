"""Cut runs of words that occur more than once in a corpus.

A word goes if a run of ``words`` words that covers it also starts anywhere
else. Repeated runs are found as repeated strings whose symbols are words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.llm.arrays import GRAPH, Block, blocks, find_words
from quarterdeck.llm.repeats import Symbols, repeated_strings
from quarterdeck.llm.tables import set_aside


def _word_hashes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    found = find_words(block, GRAPH)
    return found.hashes, found.rows


def word_symbols(length: int) -> Symbols:
    """Words as symbols, with anchors and steps that fit into runs of ``length`` words."""
    return Symbols(_word_hashes, anchor=min(16, length), step=min(8, length - min(16, length) + 1), outside=(1 << 64) - 1)


def cut_repeated_words(docs: DataFrame, words: int = 51, text: str = "text", as_name: str = "cut") -> DataFrame:
    """Add the column ``cut`` to ``docs``: ``n_spans``, the number of passages cut, and the ``kept`` text.

    Words are runs of characters other than blanks and ASCII control breaks,
    lower-cased in A-Z, so copies may differ in case and blanks. All
    occurrences of a repeated run go, the first too, in one text or several;
    runs never span texts and are judged on the input. Null counts as empty.
    Other columns are kept; one named like ``as_name`` is replaced.
    """
    docs, names = set_aside(docs.drop(as_name), text)
    docs = docs.withColumn("_text", F.coalesce(F.col(text), F.lit(""))).withColumn("_key", F.xxhash64("_text"))

    @F.arrow_udf("struct<n_spans: bigint, kept: string>")
    def cut(texts: pa.Array, starts: pa.Array) -> pa.Array:
        out = []
        for one, own in zip(texts, starts):
            runs = sorted((r["first"], r["last"]) for r in own.as_py() or ())
            if not runs:
                out.append({"n_spans": 0, "kept": one.as_py()})
                continue
            (block,) = blocks(pa.array([one.as_py()]))
            found = find_words(block, GRAPH)
            data, parts, kept_to, n = block.data.tobytes(), [], 0, 0
            for first, last in runs:
                begin, end = found.starts[first], found.ends[last + words - 1]
                if begin > kept_to or not n:
                    parts.append(data[kept_to:begin])
                    n += 1
                kept_to = max(kept_to, end)
            out.append({"n_spans": n, "kept": b"".join([*parts, data[kept_to:]]).decode()})
        return pa.array(out, pa.struct([("n_spans", pa.int64()), ("kept", pa.string())]))

    starts = repeated_strings(docs, words, word_symbols(words))
    return docs.join(starts, F.col("_key") == F.col("_of"), "left").withColumn(as_name, cut("_text", "_starts")).drop("_text", "_key", "_of", "_starts").withColumnsRenamed(names)
