"""Conversation repair, periodic runs and exact copies against brute-force versions.

All chat turns and texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from pagelake.llm import conversations, exact_copies, periodic

TURNS = "conv_id long, turn long, role string, text string, audit int"


def cheapest(kinds: str) -> tuple[int, str]:
    """Least (cost, audit) over all edits with at most one insertion before each turn and two at the end."""
    best = []
    for edits in itertools.product("DKR", repeat=len(kinds)):
        for before in itertools.product(("", "I"), repeat=len(kinds)):
            for end in ("", "I", "II"):
                audit = "".join(i + e for i, e in zip(before, edits)) + end
                letters, roles, cost, ok = iter(kinds), [], 0, True
                for edit in audit:
                    kind = "" if edit == "I" else next(letters)
                    cost += {"D": 2, "K": 0, "R": 1, "I": 5}[edit] + 5 * (edit in "KR" and kind.isupper())
                    ok &= edit == "D" or kind not in ("b", "d")
                    if edit != "D":
                        roles.append(kind.lower() if edit == "K" else "?")
                rest = roles[1:] if roles[:1] == ["s"] else roles
                pattern = len(rest) % 2 == 0 and all(r in ("?", "ua"[i % 2]) for i, r in enumerate(rest))
                if ok and pattern and not (roles and not rest):
                    best.append((cost, audit))
    return min(best)


def test_cells_hold_the_cheapest_edits():
    for length in range(1, 5):
        kinds = ["".join(k) for k in itertools.product("suaxUAbd", repeat=length)]
        for kind in random.Random(length).sample(kinds, min(len(kinds), 60)):
            assert conversations.best_repair(conversations.span_cells(kind)) == cheapest(kind), kind


def test_long_conversations_are_parsed_in_parts(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(rng.choice([1, 1, 1, 2]), rng.choice([None, *range(90)]), rng.choice(["user", "assistant", "system", None]), rng.choice(["Yes.", "No", "", f"{i}!"]), 3) for i in range(400)]
    turns = spark.createDataFrame(rows, TURNS)
    whole = {r.conv_id: r for r in conversations.assess(turns).collect()}
    monkeypatch.setattr(conversations, "PART_TURNS", 7)
    assert {r.conv_id: r for r in conversations.assess(turns.repartition(5)).collect()} == whole
    repaired = conversations.repaired_turns(turns, conversations.assess(turns)).collect()
    for conv_id, found in whole.items():
        own = [r for r in repaired if r.conv_id == conv_id]
        initials = "".join(r.role[0] for r in own).removeprefix("s")
        assert [r.place for r in own] == list(range(len(own))) and initials == "ua" * (len(initials) // 2)
        assert len(own) == len(found.audit) - found.audit.count("D")
        numbers = [r[1] for r in rows if r[0] == conv_id and r[1] is not None]
        assert found.gaps == max(numbers) - min(numbers) + 1 - len(set(numbers))


def test_faults_of_a_conversation(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 3, "assistant", " \n"), (1, 4, "assistant", "It is"), (2, None, None, None)]
    found = {r.conv_id: r for r in conversations.assess(spark.createDataFrame([(*r, 0) for r in rows], TURNS)).collect()}
    assert tuple(found[1]) == (1, 1, 1, 1, 1, 2, 8, "RRDDD")
    assert tuple(found[2]) == (2, 0, 1, 0, 0, 0, 2, "D")
    assert conversations.assess(spark.createDataFrame([], TURNS)).collect() == []


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, trying every period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for at, equal in enumerate(same):
            if not equal:
                if at + period - start >= max(12, 2 * period):
                    found.setdefault((start, at + period), period)
                start = at + 1
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def looping(rng: random.Random) -> str:
    """Words of a small vocabulary with stretches that repeat."""
    words = []
    for _ in range(rng.randint(0, 4)):
        part = [rng.choice("ab") for _ in range(rng.randint(1, 14))]
        words += (part * 9)[: rng.randint(1, 5 * len(part))] + [rng.choice("abcde") for _ in range(rng.randint(0, 6))]
    return rng.choice([" ", "\n "]).join(words)


def test_runs_are_those_of_every_period(spark):
    rng = random.Random(2)
    texts = [looping(rng) for _ in range(300)] + [None, "", " \t", "a", "la " * 3000, "A a " * 5, "é è " * 12]
    docs = spark.createDataFrame([(i % 290, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int").repartition(2)
    expected = []
    for number, content in enumerate(texts):
        words = [w for w in (content or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        runs = all_runs(words[:200]) if len(words) < 200 else [(0, len(words), 1)]
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        expected.append((number % 290, runs, " ".join(w for i, w in enumerate(words) if i not in dropped)))
    found = [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in periodic.collapse_runs(docs).collect()]
    assert sorted(found) == sorted(expected)
    assert periodic.collapse_runs(docs.where("false")).collect() == []


def test_wavelet_tree_answers_order_queries():
    rng = np.random.default_rng(4)
    values = rng.permutation(100)
    tree = periodic.WaveletTree(values)
    low = rng.integers(0, 99, 500)
    high, limit = rng.integers(low + 1, 101), rng.integers(0, 200, 500)
    rank = rng.integers(0, high - low)
    assert tree.below(low, high, limit).tolist() == [(values[a:b] < x).sum() for a, b, x in zip(low, high, limit)]
    assert tree.ranked(low, high, rank).tolist() == [sorted(values[a:b])[r] for a, b, r in zip(low, high, rank)]


def test_copies_share_the_greatest_id(spark):
    texts = ["one", "two", "one", "One", None, "", "six", "one", "long " * 40_000, "long " * 40_000, "ten"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "two", "x"), (None, "none", "x"), (6, "six", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(3)
    expected = []
    for doc_id, content, _ in rows:
        same = [r[0] for r in rows if (r[1] or "") == (content or "")]
        keep = max((i for i in same if i is not None), default=None)
        expected.append((doc_id, keep, len(same), doc_id == keep, hashlib.sha256((content or "").encode()).hexdigest()))
    order = lambda row: (row[0] is not None, row[0] or 0, row[4])
    assert sorted(map(tuple, exact_copies.copies(docs).collect()), key=order) == sorted(expected, key=order)
    # Keys that many different texts share lead to chains, which the bytes tell apart.
    weak = exact_copies.copies(docs, key=F.length("text").cast("long"), capacity=2)
    assert sorted(map(tuple, weak.collect()), key=order) == sorted(expected, key=order)
    assert exact_copies.copies(docs.where("false")).collect() == []


def test_overfull_buckets_split(spark):
    keys = spark.range(3000).select(F.xxhash64("id").alias("key"))
    found = exact_copies.directory(keys, capacity=500)
    sizes = keys.withColumn("slot", F.shiftrightunsigned("key", 64 - exact_copies.MOST_DOUBLINGS)).join(found, "slot").groupBy("bucket").count().collect()
    assert sum(r["count"] for r in sizes) == 3000 and max(r["count"] for r in sizes) <= 500 and 6 <= len(sizes) <= 16
    assert exact_copies.directory(keys.select(F.lit(1).cast("long").alias("key")), capacity=500).count() == 1
