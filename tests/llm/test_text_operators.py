"""Corpus operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import collections
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pagelake.llm import decontamination, language_model, near_duplicates, packing, repeats, text

SPACED = re.compile(rb"[^\x20\x09-\x0D]+")
ALNUM = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, words long"


def corpus(seed: int = 3) -> list[tuple]:
    """Invented texts: near and exact copies, shared passages, and odd rows. ``words`` clashes with inner names."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    sentence = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passage, texts = sentence(50), []
    for _ in range(25):
        base = sentence(rng.randint(20, 120))
        texts.append(base)
        for _ in range(rng.randint(0, 3)):
            words = base.split()
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
        texts.append(f"{sentence(rng.randint(0, 60))} {passage} {sentence(rng.randint(0, 60))}")
    texts += [None, "", "   ", "one", "One", "two words", "ab " * 400, sentence(4000), texts[0], texts[0].upper()]
    return [(i, t, 7) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_are_those_of_all_similar_pairs(docs):
    sets = {}
    for doc_id, content, _ in corpus():
        words = SPACED.findall((content or "").encode().lower())
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    component = {d: d for d in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((component[a], component[b]))
                component = {d: low if c == high else c for d, c in component.items()}
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.duplicate_components(docs).collect()}
    assert found == {d: (len(s), component[d]) for d, s in sets.items()}
    kept = {r["doc_id"] for r in near_duplicates.without_duplicates(docs).collect()}
    assert kept == set(component.values())


def test_block_search_finds_what_comparing_all_pairs_finds():
    rng = np.random.default_rng(5)
    families = [rng.choice(10_000, 60, replace=False) for _ in range(6)]
    sets = [np.sort(np.unique(np.concatenate([f[rng.random(60) < 0.93], rng.integers(0, 10_000, 4)]))).astype(np.uint64) for f in families for _ in range(12)]
    expected = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(np.intersect1d(sets[a], sets[b]))
            if 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((expected[a], expected[b]))
                expected = [low if c == high else c for c in expected]
    assert near_duplicates.link_block(sets, np.arange(len(sets))).tolist() == expected


def test_benchmark_windows_are_found(spark, docs, empty):
    contents = {d: t for d, t, _ in corpus()}
    items = [(1, " ".join(contents[0].split()[3:18])), (2, "two words"), (10, None), (3, ""), (4, contents[1]), (None, "one")]
    windows = collections.defaultdict(set)
    for item, content in items:
        words = ALNUM.findall((content or "").encode().lower())
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words and item else 0):
            windows[tuple(words[i : i + size])].add(str(item))
    expected = {}
    for doc_id, content in contents.items():
        words = ALNUM.findall((content or "").encode().lower())
        hit, found = set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[i : i + size])):
                    hit |= set(range(i, i + size))
                    found |= owners
        expected[doc_id] = (len(words), len(hit), sorted(found))
    bench = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.contamination(docs, bench).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in rows} == expected
    assert {r["doc_id"] for r in decontamination.clean_documents(docs, bench).collect()} == {d for d, e in expected.items() if not e[1]}
    assert decontamination.contamination(empty, bench).count() == 0
    assert decontamination.clean_documents(docs, bench.where("false")).count() == len(contents)


def test_repeated_passages_are_removed(docs, empty):
    contents = {d: (t or "").encode() for d, t, _ in corpus()}
    seen = collections.Counter(c[i : i + 200] for c in contents.values() for i in range(len(c) - 199))
    expected = {}
    for doc_id, content in contents.items():
        keep = np.ones(len(content), dtype=bool)
        for i in range(len(content) - 199):
            if seen[content[i : i + 200]] > 1:
                keep[i : i + 200] = False
        spans = np.count_nonzero(np.diff(np.concatenate(([1], keep.astype(int)))) == -1)
        expected[doc_id] = (len(content), int((~keep).sum()), int(spans), np.frombuffer(content, np.uint8)[keep].tobytes())
    rows = repeats.without_repeats(docs).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in rows} == expected
    assert repeats.without_repeats(empty).count() == 0


def test_suffix_array_and_common_prefixes():
    rng = random.Random(1)
    piece = bytes(rng.choice(b"ab") for _ in range(90))
    data = np.frombuffer(piece + bytes(rng.choice(b"ab") for _ in range(300)) + piece + b"a" * 80, dtype=np.uint8)
    order = repeats.suffix_array(data, len(data))
    raw = data.tobytes()
    assert order.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
    shared = repeats.common_prefixes(data, order, 20)
    previous = [None, *order[:-1].tolist()]
    assert shared.tolist() == [p is not None and len(raw) - max(i, p) >= 20 and raw[i : i + 20] == raw[p : p + 20] for i, p in zip(order.tolist(), previous)]


def test_scores_follow_word_counts(docs, empty):
    tokens = {d: [*SPACED.findall((t or "").encode().lower()), 0] for d, t, _ in corpus()}
    held_out = {d for d in tokens if zlib.crc32(str(d).encode()) % 7 == 2}
    counts = collections.Counter(w for d, words in tokens.items() if d not in held_out for w in words)
    total = sum(counts.values())
    learning = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    rows = {r["doc_id"]: r for r in language_model.score(docs, learning).collect()}
    assert rows.keys() == tokens.keys()
    for doc_id, words in tokens.items():
        row = rows[doc_id]
        assert (row["held_out"], row["n_tokens"], row["train_tokens"]) == (doc_id in held_out, len(words), total)
        assert row["n_known"] == sum(counts[w] > 0 for w in words)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
        assert row["score"] < 0
    assert language_model.score(empty, learning).count() == 0


def test_what_was_seen_once_scores_above_the_unseen(spark):
    learned = [(1, "one two"), (2, "three four"), (3, "five six")]
    asked = [(10, "one two"), (11, "one four"), (12, "one seven")]  # a known pair, a known word, neither
    docs = spark.createDataFrame(learned + asked, "doc_id long, text string")
    found = {r["doc_id"]: r["score"] for r in language_model.score(docs, F.col("doc_id") < 10).collect()}
    assert found[10] > found[11] > found[12]


def test_a_filter_in_many_segments_loses_nothing(docs, monkeypatch):
    learning = F.col("doc_id") % 7 != 2
    whole = {r["doc_id"]: r["score"] for r in language_model.score(docs, learning).collect()}
    monkeypatch.setattr(language_model, "SEGMENT_CELLS", 1)
    cut = {r["doc_id"]: r["score"] for r in language_model.score(docs, learning).collect()}
    assert cut == pytest.approx(whole)
    # However many entries there are, each is found with at least its level.
    codes = np.random.default_rng(4).integers(0, 1 << 62, 300_000).astype(np.uint64)
    levels = np.arange(len(codes)) % 3 + 1
    found = language_model.FrequencyFilter.of(codes, levels).levels(codes)
    assert (found >= levels).all() and (found == levels).mean() > 0.9


def test_filter_gives_levels_back():
    rng = np.random.default_rng(2)
    codes = rng.integers(0, 1 << 62, 4000).astype(np.uint64) << np.uint64(1)
    levels = rng.integers(1, 6, len(codes))
    cells = np.zeros(1 << 12, dtype=np.uint64)
    for level in range(1, 6):
        at, mask = language_model.FrequencyFilter.bits(codes[levels >= level], level, len(cells))
        np.bitwise_or.at(cells, at, mask)
    found = language_model.FrequencyFilter(cells).levels(codes)
    assert (found >= levels).all() and (found == levels).mean() > 0.9


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_tokenizer_equals_the_tokenizer(tokenizer_path):
    rng = random.Random(4)
    parts = [*"aBcs'tre.,|<>  12\n\t-éÉñß中́ ", "<|endoftext|>", "'s", "'ll", "<|ENDOFTEXT|>"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(3000)] + ["", None]
    words, found = packing.WordTokenizer(tokenizer_path, most=2000), []
    for _, data, offsets in text.blocks([pa.record_batch({"text": pa.array(texts)})], "text", size=5000):
        ids, edges = words.encode(data, offsets)
        found += [ids[a:b].tolist() for a, b in zip(edges, edges[1:])]
    assert found == [e.ids for e in words.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_packing_is_gapless_and_tight(docs, empty, tokenizer_path):
    pieces = packing.token_pieces(docs, tokenizer_path, size=256, with_ids=True)
    rows = packing.pack(pieces, size=256).collect()
    tokenizer = packing.WordTokenizer(tokenizer_path).tokenizer
    whole = collections.defaultdict(list)
    for row in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert row["start"] == len(whole[row["doc_id"]]) and row["ids_crc32"] == zlib.crc32(np.array(row["ids"], "<u4").tobytes())
        whole[row["doc_id"]] += row["ids"]
    assert whole == {d: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for d, t, _ in corpus()}
    sequences = collections.defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 256
    free = []  # best fit with a plain search over all sequences, longest pieces first
    for length in sorted((r["length"] for r in rows), reverse=True):
        fitting = [f for f in free if f >= length]
        if fitting:
            free.remove(min(fitting))
        free.append((min(fitting) if fitting else 256) - length)
    assert len(sequences) == len(free)
    assert packing.pack(packing.token_pieces(empty, tokenizer_path)).count() == 0


def test_the_fullest_sequence_closes_first():
    open_ones = packing.OpenSequences(size=10, most=2)
    assert [open_ones.place(n) for n in (6, 7, 9)] == [(0, 0), (1, 0), (2, 0)]
    assert open_ones.place(1) == (1, 7)  # the sequence with one place left is closed
