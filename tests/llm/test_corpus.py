"""Corpus operators against brute-force versions, on small texts made up for the tests."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import cut_repeated_passages
from quarterdeck.llm import arrays
from quarterdeck.llm.context_mixing import branch_counts
from quarterdeck.llm.decontaminate import find_benchmark
from quarterdeck.llm.fingerprints import fingerprint, likeness
from quarterdeck.llm.graph import components
from quarterdeck.llm.language import detect_language, train
from quarterdeck.llm.licenses import find_licenses
from quarterdeck.llm.mixing import mix_sources
from quarterdeck.llm.ngram_join import near_duplicates
from quarterdeck.llm.passages import cut_repeated_words, word_symbols
from quarterdeck.llm.quality import fit_quality, quality_score
from quarterdeck.llm.repeats import cut_repeats, repeated_strings
from quarterdeck.llm.scoring import carrier, score_texts, vocabulary
from quarterdeck.llm.token_files import count_tokens, read_token_files

rng = random.Random(5)
LEXICON = ["".join(rng.choices("abcdefghijklmnopé", k=rng.randint(1, 9))) for _ in range(400)]


def prose(n, words=LEXICON):
    return " ".join(rng.choices(words, k=n))


def edited(text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = "zz" + rng.choice(LEXICON)
    return " ".join(words)


BASE, PASSAGE = prose(120), prose(130)
TEXTS = [None, "", " \t", "one", "One", "two words", "ab " * 400, BASE, BASE, *[edited(BASE, k) for k in (1, 2, 3, 4, 5, 6, 9)],
         *[f"{prose(20)} {PASSAGE} {prose(15)}" for _ in range(4)], *[prose(rng.randint(3, 200)) for _ in range(20)], prose(20_000), PASSAGE]


@pytest.fixture(scope="module")
def docs(spark):
    """Whole texts with odd ones, a repeated row, and extra columns named like the operators' own."""
    rows = [(i, t, "x", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, found string, key long")


def test_near_duplicates_match_all_pairs(spark, docs):
    sets = []
    for text in TEXTS:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_repeats_match_counted_strings(docs):
    data = [(t or "").encode() for t in TEXTS]
    times = Counter(d[i : i + 400] for d in data for i in range(len(d) - 399))
    for row in cut_repeats(docs).select("doc_id", "cut").collect():
        text = data[row.doc_id]
        gone = bytearray(len(text))
        for i in range(len(text) - 399):
            if times[text[i : i + 400]] > 1:
                gone[i : i + 400] = b"\1" * 400
        assert row.cut.kept == bytes(b for b, g in zip(text, gone) if not g)
        assert row.cut.n_spans == len(re.findall(rb"\x01+", bytes(gone)))


def test_pipeline_cuts_every_repeated_run_of_over_50_words(spark):
    short = [" ".join(rng.choices("abcdefgh", k=n)) for n in (51, 50)]  # about 100 bytes
    texts = [*TEXTS, *[f"{prose(30)} {p} {prose(9)}" for p in short for _ in range(2)]]
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    lower = [[w.lower() for w in ws] for ws in split]
    times = Counter(tuple(ws[i : i + 51]) for ws in lower for i in range(len(ws) - 50))
    rows = spark.createDataFrame([(i, t, len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, n_chars int")
    for row in cut_repeated_passages(spark, rows, "").collect():
        ws = lower[row.doc_id]
        gone = {k for i in range(len(ws) - 50) if times[tuple(ws[i : i + 51])] > 1 for k in range(i, i + 51)}
        assert (row.text or "").split() == [w for k, w in enumerate(split[row.doc_id]) if k not in gone]
        assert row.n_chars == len(row.text or "")


@pytest.mark.parametrize("length", [1, 3, 20])
def test_repeated_strings_of_words_match_counted_runs(spark, length):
    texts = ["a b c d", "B c  d e", "", prose(3), *[f"{prose(9)} {PASSAGE[:300]} {prose(5, ['x', 'y'])}" for _ in range(3)], "x y " * 30]
    lower = {i: t.lower().split() for i, t in enumerate(texts)}
    times = Counter(tuple(ws[i : i + length]) for ws in lower.values() for i in range(len(ws) - length + 1))
    rows = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "_text string, _key long")
    got = {r._of: {k for run in r._starts for k in range(run["first"], run["last"] + 1)} for r in repeated_strings(rows, length, word_symbols(length)).collect()}
    want = {key: {i for i in range(len(ws) - length + 1) if times[tuple(ws[i : i + length])] > 1} for key, ws in lower.items()}
    assert got == {key: starts for key, starts in want.items() if starts}


def test_benchmark_hits_match_scanned_windows(spark, docs):
    items = [(1, " ".join(PASSAGE.split()[5:30])), (2, "one"), (3, None), (4, "")]
    found = {r.doc_id: r.f for r in find_benchmark(docs, spark.createDataFrame(items, "item_id int, text string"), as_name="f").select("doc_id", "f").collect()}
    want = PASSAGE.split()[5:30]
    for i, text in enumerate(TEXTS):
        words = (text or "").lower().split()
        hit = {k for k, w in enumerate(words) if w == "one"}
        for a in range(len(words) - 12):
            if any(words[a : a + 13] == want[b : b + 13] for b in range(13)):
                hit |= set(range(a, a + 13))
        assert (found[i].n_words, found[i].n_hit) == (len(words), len(hit)), i


def test_word_scores_match_counts(docs):
    seen = Counter(w for t in TEXTS for w in [*(t or "").lower().split(), None])
    for row in score_texts(docs.withColumn("learned", F.lit(True)), "learned").collect():
        tokens = [*(TEXTS[row.doc_id] or "").lower().split(), None]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), len(tokens), sum(seen.values()))
        assert row.score < 0


def test_word_scores_of_texts_not_learned_from(spark):
    texts = ["a b b c", "B c\td", None, "", "a new word b", "x y z"]
    rows = [(i, t, i < 3) for i, t in enumerate(texts)] + [(6, "x x x x", None)]
    words = {i: [*(t or "").lower().split(), None] for i, t, _ in rows}
    seen = Counter(w for i in range(3) for w in words[i])
    total = sum(seen.values())
    for row in score_texts(spark.createDataFrame(rows, "doc_id int, text string, learned boolean"), "learned").collect():
        tokens = words[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(seen[w] > 0 for w in tokens), total)
        assert row.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in tokens))
        assert row.score < 0


def test_scores_do_not_depend_on_how_texts_are_stored(spark):
    docs = spark.createDataFrame([(i, prose(50), i % 5 > 0) for i in range(120)], "doc_id int, text string, learned boolean")
    one, many = ({r.doc_id: r.score for r in score_texts(docs.repartition(n, "doc_id"), "learned").collect()} for n in (1, 7))
    assert one == pytest.approx(many)
    assert {r.score for r in score_texts(docs.withColumn("learned", F.lit(False)), "learned").collect()} == {0.0}  # nothing learned, nothing told apart
    assert not score_texts(docs.limit(0), "learned").count()


def test_counts_of_code_bits_match_a_loop():
    times = np.array([50, 20, 9, 9, 4, 3, 1, 1])
    words = vocabulary(np.arange(8), times, 2)
    texts = ["".join(str(c >> 51 - b & 1) for b in range(n)) for c, n in zip(words.codes.tolist(), words.lengths)]
    assert not any(a != b and b.startswith(a) for a in texts for b in texts)
    group = np.repeat([0, 1], [9, 4])
    own = np.append(np.arange(9), [1, 3, 4, 8])
    seen = np.arange(1, 14)
    for bit, keys, came, other in branch_counts(group, words.codes[own], words.lengths[own], seen, 0):
        for k, a, b in zip(keys, came, other):
            near = [(texts[w], n) for g, w, n in zip(group, own, seen) if g == group[k] and texts[w][:bit] == texts[own[k]][:bit]]
            assert a == sum(n for t, n in near if t[bit] == texts[own[k]][bit])
            assert a + b == sum(n for _, n in near)


def test_benchmark_items_without_id_count_as_hits(spark):
    docs = spark.createDataFrame([(PASSAGE,)], "text string")
    items = spark.createDataFrame([(None, " ".join(PASSAGE.split()[5:30])), (7, " ".join(PASSAGE.split()[40:60]))], "item_id int, text string")
    found = find_benchmark(docs, items, as_name="f").first().f
    assert (found.n_hit, found.items) == (45, ["7"])


def test_scoring_reads_texts_three_times_at_most(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def text(n):
        read.add(1)
        return f"some words of text number {n}"

    docs = spark.range(40).select("id", text("id").alias("text"), (F.col("id") % 4 > 0).alias("learned"))
    assert len(score_texts(docs, "learned").collect()) == 40
    assert read.value <= 3 * 40


def test_python_workers_of_scoring_are_those_of_sql_steps(spark, monkeypatch):
    """RDD steps would start workers of their own, which hold memory beside the others."""
    def refuse(*_):
        raise AssertionError("an RDD of Python rows")

    docs = spark.createDataFrame([(i, prose(30), i % 5 > 0) for i in range(40)], "doc_id int, text string, learned boolean")
    monkeypatch.setattr(type(docs), "rdd", property(refuse))
    assert len(score_texts(docs, "learned").collect()) == 40


@pytest.mark.parametrize("width", [8, 51, 60, 64])
@pytest.mark.parametrize("size", [0, 1, 5000])
def test_stable_order_matches_argsort(width, size):
    keys = np.random.default_rng(3).integers(0, 1 << width, size, np.uint64) if width < 64 else np.random.default_rng(3).integers(0, 1 << 63, size, np.uint64) * np.uint64(2)
    keys = np.append(keys, keys[::2])
    assert (arrays.stable_order(keys, width) == np.argsort(keys, kind="stable")).all()


@pytest.mark.parametrize("size", [0, 1, 3000])
def test_look_up_matches_searchsorted(size):
    hashes = np.random.default_rng(4).integers(-(1 << 63), (1 << 63) - 1, 2 * size + 5, np.int64)
    known = np.sort(np.append(hashes[:size], np.arange(min(size, 9))))
    assert (arrays.look_up(known, arrays.first_places(known), hashes) == np.searchsorted(known, hashes)).all()


def test_tokens_of_first_blocks_travel_with_many_parts():
    parts = [carrier((task << 32) + block, 256) for task in range(32) for block in range(6)]
    assert max(Counter(parts).values()) <= 6


def test_powers_are_kept_for_the_length_needed(monkeypatch):
    monkeypatch.setattr(arrays, "_powers", (np.ones(1, np.uint64), np.ones(1, np.uint64)))
    up, down = arrays.power_tables(1000)
    assert 1000 <= len(up) < 2000
    assert (up * down == 1).all()


def test_scores_follow_the_order_of_words(spark):
    learned = [" ".join(LEXICON[(7 * i + k) % 400] for k in range(60)) for i in range(200)]
    text = learned[11]
    shuffled = " ".join(random.Random(1).sample(text.split(), 60))
    rows = [(0, text, False), (1, shuffled, False), (2, text, False)] + [(None, t, True) for t in learned]
    got = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, "doc_id int, text string, learned boolean"), "learned").collect()}
    assert got[0].base_score == pytest.approx(got[1].base_score)
    assert got[0].score == got[2].score > got[1].score / 3


def test_token_files_across_blocks(spark):
    ids = [5, 6, 0, 0, 7, 8, 9, 10, 0, 3]
    blocks = [("f", k, np.array(ids[k * 3 : k * 3 + 3], "<u2").tobytes()) for k in range(4)] + [("g", 0, None)]
    got = count_tokens(spark.createDataFrame(blocks, "file string, block long, data binary"), 0).orderBy("document").collect()
    assert [(r.first_token, r.n_tokens, r.complete) for r in got] == [(0, 2, True), (3, 0, True), (4, 4, True), (9, 1, False)]


def test_token_files_are_read_in_ranges(spark, tmp_path):
    np.array([5, 6, 0, 0, 7, 8, 9, 10, 0, 3], "<u2").tofile(tmp_path / "some ids")
    (tmp_path / "empty").touch()
    blocks = read_token_files(spark, str(tmp_path), size=7)
    assert sorted(len(r.data) for r in blocks.collect()) == [2, 6, 6, 6]
    got = count_tokens(blocks, 0).orderBy("document").collect()
    assert [(r.first_token, r.n_tokens, r.complete) for r in got] == [(0, 2, True), (3, 0, True), (4, 4, True), (9, 1, False)]


def test_mix_meets_targets(spark):
    rows = [(i, "abc"[min(i % 5, 2)] if i % 7 else None, i % 11) for i in range(300)]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect()
    taken, target = defaultdict(int), {}
    for r in got:
        assert 0 <= r.taken <= 2 * r.size and len(r.positions) <= 2 + 1
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(r[2] for r in rows))


def test_licences_keep_base_phrases_and_drop_contained_ones(spark):
    text = "Licensed under CC BY-NC 4.0. See the Apache License, Version 2.0; apache license"
    found = spark.createDataFrame([(text,), (None,)], "text string").select(find_licenses("text").alias("f")).collect()
    assert [(d.first, d.label) for d in found[0].f.detections if d.base] == [(2, "cc-by"), (9, "apache"), (14, "apache")]
    assert {d.label for d in found[0].f.detections} == {"cc-by", "cc-by-nc-4.0", "apache", "apache-2.0"}
    assert (found[1].f.n_words, found[1].f.detections) == (0, [])


def test_fingerprints(spark):
    rows = spark.createDataFrame([(BASE, BASE), (BASE, edited(BASE, 2)), (BASE, prose(300)), (None, "")], "a string, b string")
    same, near, far, empty = (r[0] for r in rows.select(likeness(fingerprint("a"), fingerprint("b"))).collect())
    assert same == empty == 1 and near > 0.6 > far


def test_language_runs_follow_switches(spark):
    texts = {"x": [prose(60, ["foo", "bar", "bazza"]) for _ in range(9)], "y": [prose(60, ["quim", "liquet", "quorum"]) for _ in range(9)]}
    model = train([t for ts in texts.values() for t in ts], [k for k, ts in texts.items() for _ in ts], words=20_000)
    rows = spark.createDataFrame([("foo bar " * 10 + "quorum quim " * 8,), ("12 !",), (None,)], "text string")
    mixed, digits, null = (r.f for r in rows.select(detect_language(model, "text").alias("f")).collect())
    assert [(r.first, r.last, r.lang) for r in mixed.runs] == [(0, 20, "x"), (20, 36, "y")]
    assert digits.lang == null.lang == "und"


def test_quality_on_held_out_texts(spark):
    rows = [(i, " ".join(w + "%%%" for w in prose(80).split()) if i % 3 == 0 else prose(80), int(i % 3 > 0)) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    held = [zlib.crc32(str(r[0]).encode()) % 4 == 2 for r in rows]
    model = fit_quality(docs, spark.createDataFrame([(r[0], r[2]) for r, h in zip(rows, held) if not h], "doc_id long, quality int"))
    scores = {r.doc_id: r.s for r in docs.select("doc_id", quality_score(model, "text").alias("s")).collect()}
    assert all((scores[r[0]] >= 0.7) == bool(r[2]) for r, h in zip(rows, held) if h)


def test_components_of_a_path(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(3, 20)] + [(40, 30)], "a long, b long")
    assert {r.node: r.component for r in components(links).collect()} == {**{i: 3 for i in range(3, 21)}, 30: 30, 40: 30}


def test_columns_named_like_helpers_are_kept(spark):
    texts = [BASE, f"{PASSAGE} x", f"y {PASSAGE}", None]
    docs = spark.createDataFrame([(i, t, "s", i, 7, 10 * i, "own") for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string, size long, _key int, _text int, _slice string")
    for result in (cut_repeats(docs), cut_repeated_words(docs), score_texts(docs.withColumn("learned", F.lit(True)), "learned"), mix_sources(docs)):
        assert {(r.doc_id, r._key, r._text, r._slice) for r in result.collect()} == {(i, 7, 10 * i, "own") for i in range(4)}
        assert not {c for c in result.columns if c.startswith("_")} - {"_key", "_text", "_slice"}


def test_a_passage_in_most_texts_is_cut_from_all(spark):
    texts = [f"{prose(30)} {PASSAGE} {prose(30)}" for _ in range(300)] + [prose(200) for _ in range(50)]
    got = cut_repeated_words(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert all((r.cut.kept == r.text) == (r.doc_id >= 300) and (PASSAGE not in r.cut.kept) for r in got)


def test_quality_with_text_ids_is_repeatable(spark):
    rows = [(f"doc {i}", prose(60, ["good", "words"] if i % 2 else LEXICON), i % 2) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, quality int")
    assert fit_quality(docs, docs) == fit_quality(docs.repartition(5), docs)
