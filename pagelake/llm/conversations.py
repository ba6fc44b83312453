"""Repairing the turn structure of conversations with the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by user
and assistant turns in pairs. Keeping a turn costs 0, changing its role 1,
deleting it 2 and inserting an empty one 5; a truncated turn that stays costs 5
more. Blank turns and repeats of an earlier turn must go.

The repair is a weighted CYK parse. Progress through the pattern has four
states, and the grammar has one nonterminal ``[p, q]`` for every pair of them:
the edits of a span of turns that lead from state p to state q. Its rules
``[p, r] -> [p, q] [q, r]`` are in Chomsky normal form, and its cells hold the
least (cost, audit), where the audit lists the edits by their initials. Cells
are closed under insertions before and after every turn. As any split of a span
gives the same best cells, each span is combined once, from two halves, and
spans double in length. Long conversations can so be parsed in parts, by many
tasks, which are combined in the same way.

Audits of a span that cost the same never begin with one another, as the letters
determine the cost. The least audit of a span therefore consists of the least
audits of its parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from pagelake.llm.tables import stored

START, SYSTEM, USER, ASSISTANT = range(4)
#: The state a turn leads to, by the state before it and its role's initial.
STEPS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
LEGAL_PAIRS = {"su", "ua", "au"}
INSERT, DELETE, RENAME, TRUNCATED = 5, 2, 1, 5
PART_TURNS = 1 << 16
ROWS_PER_BATCH = 1 << 12
_WHITE = " \t\n\x0b\x0c\r"

#: Best (cost, audit) by the states before and after a span of turns.
Cells = dict[tuple[int, int], tuple[int, str]]


def combined(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans taken as one."""
    best: Cells = {}
    for ((p, q), (cost, audit)), r in product(left.items(), range(4)):
        if (q, r) in right:
            more, rest = right[q, r]
            found = (cost + more, audit + rest)
            if (p, r) not in best or found < best[p, r]:
                best[p, r] = found
    return best


def _insertions() -> Cells:
    """Cells of the empty span: what insertions alone can do."""
    one = {(state, state): (0, "") for state in range(4)}
    one |= {(p, q): (INSERT, "I") for (p, role), q in STEPS.items() if role != "s"}
    return combined(one, one)


INSERTIONS = _insertions()


@lru_cache(maxsize=64)
def turn_cells(kind: str) -> Cells:
    """Cells of one turn: ``b`` or ``d`` must go; else the role's initial, upper case if truncated."""
    cells = {(state, state): (DELETE, "D") for state in range(4)}
    if kind not in "bd":
        extra = TRUNCATED * kind.isupper()
        cells |= {(p, q): (RENAME + extra, "R") for (p, role), q in STEPS.items() if role != "s"}
        cells |= {(p, q): (extra, "K") for (p, role), q in STEPS.items() if role == kind.lower()}
    return combined(combined(INSERTIONS, cells), INSERTIONS)


def joined(spans: list[Cells]) -> Cells:
    """The cells of neighbouring spans as one, combined pair by pair, bottom up."""
    while len(spans) > 1:
        spans = [combined(*pair) if len(pair) == 2 else pair[0] for pair in (spans[i : i + 2] for i in range(0, len(spans), 2))]
    return spans[0] if spans else INSERTIONS


_known = lru_cache(maxsize=1 << 14)(lambda kinds: joined([turn_cells(kind) for kind in kinds]))


def span_cells(kinds: str) -> Cells:
    """The cells of a span of turns; those of short ones are remembered, as they recur."""
    return _known(kinds) if len(kinds) <= 16 else joined([_known(kinds[i : i + 16]) for i in range(0, len(kinds), 16)])


def best_repair(cells: Cells) -> tuple[int, str]:
    """Cost and audit of the cheapest edits that give a whole conversation; ties go to the least audit."""
    return min(cells[START, end] for end in (START, ASSISTANT) if (START, end) in cells)


def _turns(conversations: DataFrame) -> DataFrame:
    """The columns in use, nulls in role and text as empty, with a digest of the text."""
    role, text = (F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text"))
    return conversations.select("conv_id", "turn", role, text).withColumn("digest", F.unhex(F.md5("text")))


def _after(turn: Column) -> Column:
    """Sorts turns by number, those without one first."""
    return F.struct(turn.isNotNull().alias("numbered"), turn.alias("turn"))


_CELLS = pa.list_(pa.struct([("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
_COUNTS = ("part", "blank", "duplicate", "truncated", "illegal", "least", "most", "turns")
_PART = pa.schema([*((name, pa.int64()) for name in _COUNTS), ("first", pa.string()), ("last", pa.string()), ("cells", _CELLS)])


def _parts(facts: DataFrame) -> DataFrame:
    """Parse stretches of conversations where they lie; long conversations span tasks."""
    schema = T.StructType([facts.schema["conv_id"], *from_arrow_schema(_PART).fields])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, rows, own, kinds, roles, turns = TaskContext.get().partitionId() << 32, [], None, [], [], []

        def finished() -> dict:
            text, initials, numbers = "".join(kinds), "".join(roles), [t for t in turns if t is not None]
            pairs = map("".join, zip(initials, initials[1:]))
            cells = [{"before": p, "after": q, "cost": cost, "audit": audit} for (p, q), (cost, audit) in span_cells(text).items()]
            return {
                "conv_id": own, "part": part, "blank": text.count("b"), "duplicate": text.count("d"),
                "truncated": sum(map(str.isupper, text)), "illegal": sum(pair not in LEGAL_PAIRS for pair in pairs),
                "first": initials[0], "last": initials[-1], "least": numbers[0] if numbers else None,
                "most": numbers[-1] if numbers else None, "turns": len(set(numbers)), "cells": cells,
            }

        arrow = None
        for batch in batches:
            arrow = arrow or pa.schema([batch.schema.field(0), *_PART])
            for conversation, turn, initial, kind, copies in zip(*(c.to_pylist() for c in batch.columns)):
                if kinds and (conversation != own or len(kinds) >= PART_TURNS):
                    rows.append(finished())
                    part, kinds, roles, turns = part + 1, [], [], []
                    if len(rows) == ROWS_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows = []
                own = conversation
                kinds += [kind, *(kind if kind == "b" else "d") * (copies - 1)]
                roles += [initial] * copies
                turns.append(turn)
        if kinds:
            yield pa.RecordBatch.from_pylist([*rows, finished()], arrow)

    return facts.mapInArrow(parse, schema)


def assess(conversations: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of every conversation.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are not used. The result has one row per ``conv_id`` (null is one
    conversation): ``gaps`` (turn numbers missing between the least and the
    greatest), ``blank``, ``duplicate`` and ``truncated`` turns (each counts for
    its first fault), ``illegal`` (neighbours whose roles may not follow each
    other), ``cost`` and ``audit`` (the edits' initials in order: Keep, Rerole,
    Delete, Insert).

    Turns go by number, those without one first; of the same number by role,
    then by a digest of the text. Null roles and texts count as empty. An empty
    table gives an empty result.
    """
    turns = _turns(conversations)
    trimmed = F.rtrim("text", F.lit(_WHITE))
    state = F.when(trimmed == "", "blank").when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("whole")
    facts = stored(turns.groupBy("conv_id", "turn", "role", "digest", state.alias("state")).agg(F.count("*").alias("copies")), "turns")
    seen = facts.groupBy("conv_id", "role", "digest").agg(F.min(_after(F.col("turn"))).alias("earliest"), F.count("*").alias("times")).where("times > 1")
    seen = seen.select(*(F.col(name).alias(f"seen_{name}") for name in ("conv_id", "role", "digest")), "earliest")
    same = [facts[name].eqNullSafe(seen[f"seen_{name}"]) for name in ("conv_id", "role", "digest")]
    initial = F.left("role", F.lit(1))
    named = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    kind = (
        F.when(F.col("state") == "blank", "b").when(F.col("earliest") < _after(F.col("turn")), "d")
        .when(F.col("state") == "truncated", F.upper(named)).otherwise(named)
    )
    order = ["conv_id", "turn", "role", "digest"]
    marked = facts.join(seen, same, "left").select(*order, named.alias("initial"), kind.alias("kind"), "copies")
    sorted_turns = marked.repartitionByRange(*order).sortWithinPartitions(*order)
    parts = _parts(sorted_turns.select("conv_id", "turn", "initial", "kind", "copies"))
    return _whole(parts)


def _whole(parts: DataFrame) -> DataFrame:
    """Bring the parts of each conversation together."""
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    schema = T.StructType([parts.schema["conv_id"], *(T.StructField(n, T.LongType()) for n in names[1:-1]), T.StructField("audit", T.StringType())])

    def result(own: list[dict]) -> dict:
        row = {"conv_id": own[0]["conv_id"]} | {n: sum(part[n] for part in own) for n in ("blank", "duplicate", "truncated", "illegal")}
        row["illegal"] += sum(a["last"] + b["first"] not in LEGAL_PAIRS for a, b in zip(own, own[1:]))
        numbered = [part for part in own if part["turns"]]
        distinct = sum(part["turns"] for part in numbered) - sum(a["most"] == b["least"] for a, b in zip(numbered, numbered[1:]))
        row["gaps"] = numbered[-1]["most"] - numbered[0]["least"] + 1 - distinct if numbered else 0
        cells = [{(c["before"], c["after"]): (c["cost"], c["audit"]) for c in part["cells"]} for part in own]
        row["cost"], row["audit"] = best_repair(joined(cells))
        return row

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: list[dict] = []
        for batch in batches:
            arrow = pa.schema([batch.schema.field(0), *((n, pa.int64()) for n in names[1:-1]), ("audit", pa.string())])
            rows = []
            for part in batch.to_pylist():
                if own and part["conv_id"] != own[0]["conv_id"]:
                    rows.append(result(own))
                    own = []
                own.append(part)
            yield pa.RecordBatch.from_pylist(rows, arrow)
        if own:
            yield pa.RecordBatch.from_pylist([result(own)], arrow)

    return parts.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(merge, schema)


def repaired_turns(conversations: DataFrame, assessed: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``place`` (from 0), ``role``, ``text``.

    ``assessed`` is the result of ``assess`` for the same rows. The turns of a
    conversation lie in one partition, in order. They pass through their task
    one batch at a time; only the audit is held as a whole. Conversations
    without any turn left have no rows.
    """
    turns = _turns(conversations).withColumn("audit", F.lit(None).cast("string"))
    audits = assessed.select("conv_id", "audit")
    both = turns.unionByName(audits, allowMissingColumns=True).repartition("conv_id")
    both = both.sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "digest").select("conv_id", "role", "text", "audit")
    schema = T.StructType([conversations.schema["conv_id"], *T.StructType.fromDDL("place long, role string, text string").fields])

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, audit, at, place, state = None, "", 0, 0, START
        for batch in batches:
            out: list[tuple] = []

            def add(role: str, text: str) -> None:
                nonlocal place, state
                out.append((own, place, role, text))
                place, state = place + 1, STEPS[state, role[:1]]

            def insert() -> None:
                nonlocal at
                while audit[at : at + 1] == "I":
                    add("assistant" if state == USER else "user", "")
                    at += 1

            for conversation, role, text, edits in zip(*(c.to_pylist() for c in batch.columns)):
                if edits is not None:
                    own, audit, at, place, state = conversation, edits, 0, 0, START
                    insert()
                    continue
                if audit[at] != "D":
                    add(role if audit[at] == "K" else "assistant" if state == USER else "user", text)
                at += 1
                insert()
            columns = list(zip(*out)) or [()] * 4
            types = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=schema.names)

    return both.mapInArrow(edit, schema)
