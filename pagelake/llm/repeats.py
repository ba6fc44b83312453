"""Removing passages that occur more than once, with suffix arrays.

A passage of fixed length in bytes is removed wherever it starts a second time
in the corpus. Winnowing first finds the stretches that can hold one: a window
shares its smallest run hash with every copy of itself, so a window whose hash
occurs once is unique. Equal stretches are kept once. What remains is cut into
shards; each gets a suffix array by Larsson-Sadakane refinement and common
prefix lengths in Kasai's manner, which show the repeats within the shard. One
fingerprint per different window then meets those of the other shards, sorted,
and binary search finds the repeats across shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.llm.tables import runs, small, stored
from pagelake.llm.text import blocks, prefix_codes, ranges_to_index, span_hashes
from pagelake.sources.tables import table

PASSAGE_BYTES = 200
RUN_BYTES = 64
SHARD_BYTES = 2 << 20
LIST_WINDOWS = 1 << 20
#: Most tasks that merge lists; each takes its lists one after the other.
MERGE_TASKS = 1 << 14
_STEP = 64


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    covered, least = 1, values
    while covered * 2 <= width:
        least = np.minimum(least[:-covered], least[covered:])
        covered *= 2
    rest = width - covered
    return np.minimum(least[: len(least) - rest], least[rest:]) if rest else least


def window_stretches(data: np.ndarray, offsets: np.ndarray, length: int, run: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same fingerprint: document, first window's start, number of windows, fingerprint.

    A run is listed twice if it holds two places with its hash: its windows may
    then repeat each other.
    """
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64))
    starts = np.arange(len(data) - run + 1)
    width = length - run + 1
    hashes = span_hashes(prefix_codes(data), starts, starts + run)
    least = _sliding_minimum(hashes, width)
    counts = np.maximum(0, np.diff(offsets) - length + 1)
    own, at = np.repeat(np.arange(len(counts)), counts), ranges_to_index(offsets[:-1], counts)
    prints = least[at]
    first = np.flatnonzero(np.concatenate(([True], (prints[1:] != prints[:-1]) | (own[1:] != own[:-1])))) if len(at) else np.zeros(0, np.int64)
    if not len(first):
        return own, at, own, prints
    counts = np.diff(np.append(first, len(at)))
    edge = np.full(width - 1, ~np.uint64(0))
    chosen = np.flatnonzero(hashes == ~_sliding_minimum(np.concatenate([edge, ~least, edge]), width))
    low, high = np.searchsorted(chosen, at[first]), np.searchsorted(chosen, at[first] + counts + width - 1)
    same = hashes[chosen[ranges_to_index(low, high - low)]] == np.repeat(prints[first], high - low)
    again = np.add.reduceat(same.astype(np.int64), np.cumsum(high - low) - (high - low)) > 1
    listed = np.repeat(np.arange(len(first)), 1 + again)
    first, counts = first[listed], counts[listed]
    return own[first], at[first] - offsets[own[first]], counts, prints[first]


def _words(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from every position on, as numbers that sort like the bytes."""
    padded = np.concatenate([data, np.zeros(16, dtype=np.uint8)])
    words = np.empty(len(data) + 8, dtype=np.uint64)
    for shift in range(8):
        part = padded[shift : shift + (len(padded) - shift) // 8 * 8].view(">u8")
        words[shift::8] = part[: len(words[shift::8])]
    return words


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in order of at least their first ``depth`` bytes, by Larsson-Sadakane refinement.

    Suffixes start sorted by 8 bytes. Each step sorts the groups that are still
    equal by the group of the suffix behind the bytes compared so far, which
    doubles these; suffixes alone in their group are done.
    """
    words = _words(data)[: len(data)]
    order = np.argsort(words, kind="stable")
    new = np.concatenate(([True], words[order[1:]] != words[order[:-1]]))
    rank = np.zeros(len(data) + 1, dtype=np.int64)  # of the group; the empty suffix has 0
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(1, len(data) + 1), 0))
    open_ones = np.flatnonzero(~(new & np.append(new[1:], True)))
    known = 8
    while known < depth and len(open_ones):
        rows = order[open_ones]
        keys = (rank[rows] << 32) | rank[np.minimum(rows + known, len(data))]
        turn = np.argsort(keys, kind="stable")
        rows, keys = rows[turn], keys[turn]
        order[open_ones] = rows
        new = np.concatenate(([True], keys[1:] != keys[:-1]))
        rank[rows] = np.maximum.accumulate(np.where(new, open_ones + 1, 0))
        open_ones = open_ones[~(new & np.append(new[1:], True))]
        known *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix shares ``length`` bytes with the one before it in order.

    As Kasai's method has it, a suffix shares one byte less than the suffix one
    position earlier did, if both their neighbours moved along. Only where they
    did not, and at every 64th position, are bytes compared.
    """
    words = np.concatenate([_words(data), np.zeros(length + 2 * _STEP, dtype=np.uint64)])
    before = np.full(len(data), -1)
    before[order[1:]] = order[:-1]
    direct = np.ones(len(data), dtype=bool)
    direct[1:] = (before[1:] != before[:-1] + 1) | (before[:-1] < 0)
    direct[::_STEP] = True
    at = np.flatnonzero(direct)
    other = before[at]
    shared = np.zeros(len(at), dtype=np.int64)
    left = np.flatnonzero(other >= 0)
    most = length + _STEP
    for done in range(0, most, 8):
        differ = words[at[left] + done] ^ words[other[left] + done]
        equal = differ == 0
        ends = left[~equal]
        shared[ends] = done + sum((differ[~equal] < np.uint64(1 << bits)).astype(np.int64) for bits in range(8, 64, 8))
        left = left[equal]
    shared[left] = most
    lasting = np.repeat(np.arange(len(at)), np.diff(np.append(at, len(data))))
    return (shared[lasting] - (np.arange(len(data)) - at[lasting]) >= length)[order]


def repeated_windows(data: np.ndarray, edges: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start positions of windows that repeat within a shard, and one start of every different window.

    ``edges`` are the borders of the pieces of text; windows never cross them.
    The second array holds the repeated windows' representatives last.
    """
    order = suffix_array(data, length)
    group = np.cumsum(~common_prefixes(data, order, length)) - 1
    whole = np.zeros(len(data), dtype=bool)
    whole[ranges_to_index(edges[:-1], np.maximum(0, np.diff(edges) - length + 1))] = True
    good = whole[order]
    order, group = order[good], group[good]
    if not len(order):
        return order, order
    first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
    sizes = np.diff(np.append(first, len(order)))
    return order[np.repeat(sizes > 1, sizes)], np.concatenate([order[first[sizes == 1]], order[first[sizes > 1]]])


def _spans(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.view(np.int8), [0]))))
    return edges[::2], edges[1::2]


def _stretches(texts: DataFrame, length: int, run: int) -> DataFrame:
    """Where texts may hold repeats: ``key``, ``start`` and ``end`` of merged stretches."""

    def winnow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in blocks(batches, "text"):
            own, start, count, prints = window_stretches(data, offsets, length, run)
            columns = [pa.array(prints.view(np.int64)), batch.column(0).take(pa.array(own)), pa.array(start, pa.int32()), pa.array(start + count - 1 + length, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=["fingerprint", "key", "start", "end"])

    found = stored(texts.mapInArrow(winnow, "fingerprint long, key long, start int, end int"), "fingerprints")
    often = found.groupBy("fingerprint").count().where("count > 1").select("fingerprint")
    gathered = found.join(often, "fingerprint", "left_semi").groupBy("key").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("stretches"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            starts, ends = (column.flatten().field(i).to_numpy() for i in (0, 1))
            keys, rows, at = [], [], 0
            for key, size in zip(batch.column(0).to_pylist(), column.value_lengths().to_pylist()):
                start, reach = starts[at : at + size], np.maximum.accumulate(ends[at : at + size])
                first = np.flatnonzero(np.concatenate(([True], start[1:] > reach[:-1])))
                rows.append([{"start": x, "end": y} for x, y in zip(start[first].tolist(), reach[np.append(first[1:], size) - 1].tolist())])
                keys.append(key)
                at += size
            yield pa.record_batch({"key": pa.array(keys, pa.int64()), "stretches": pa.array(rows, _SPANS)})

    return gathered.mapInArrow(merge, "key long, stretches array<struct<start:int,end:int>>")


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_LISTS = "list int, shard long, hashes binary, places binary, codes binary, sizes binary, copies binary, repeated binary"


def _seven_bytes(hashes: np.ndarray) -> bytes:
    """Hashes without their first byte, which all hashes of a list share."""
    return hashes.view(np.uint8).reshape(-1, 8)[:, :7].tobytes()


def _from_seven_bytes(data: bytes) -> np.ndarray:
    whole = np.zeros((len(data) // 7, 8), dtype=np.uint8)
    whole[:, :7] = np.frombuffer(data, np.uint8).reshape(-1, 7)
    return whole.view(np.uint64)[:, 0]


def _shards(pieces: DataFrame, length: int, bits: int) -> DataFrame:
    """Suffix arrays over shards of pieces; per list the fingerprints of a shard's different windows, and one row on the shard."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, waiting, size = TaskContext.get().partitionId() << 32, [], 0

        def solve() -> pa.RecordBatch:
            codes, copies, texts = zip(*waiting)
            data = np.frombuffer(b"".join(texts), dtype=np.uint8)
            sizes = np.array([len(t) for t in texts])
            repeated, windows = repeated_windows(data, np.concatenate(([0], np.cumsum(sizes))), length)
            hashes = span_hashes(prefix_codes(data), windows, windows + length)
            turn = np.argsort(hashes)
            hashes, windows = hashes[turn], windows[turn].astype(np.uint32)
            cuts = np.searchsorted(hashes, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)).tolist() + [len(hashes)]
            many, flags = 1 << bits, np.zeros(len(data), dtype=bool)
            flags[repeated] = True
            about = [np.array(codes, np.int64).tobytes(), sizes.tobytes(), np.array(copies, np.int64).tobytes(), np.packbits(flags).tobytes()]
            filled = [(number, a, b) for number, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            columns = [pa.array([*(f[0] for f in filled), shard % many], pa.int32()), pa.array([shard] * (len(filled) + 1))]
            columns += [pa.array([f(values[a:b]) for _, a, b in filled] + [None], pa.binary()) for f, values in ((_seven_bytes, hashes), (np.ndarray.tobytes, windows))]
            columns += [pa.array([None] * len(filled) + [value], pa.binary()) for value in about]
            return pa.RecordBatch.from_arrays(columns, names=["list", "shard", "hashes", "places", "codes", "sizes", "copies", "repeated"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if waiting and size + len(row[2]) > SHARD_BYTES:
                    yield solve()
                    shard, waiting, size = shard + 1, [], 0
                waiting.append(row)
                size += len(row[2])
        if waiting:
            yield solve()

    return pieces.mapInArrow(build, _LISTS)


def _merge(lists: DataFrame, length: int) -> DataFrame:
    """Repeats across shards, then all removed spans of every piece: ``code`` and ``spans``."""

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches):
            shards = pc.is_null(rows["hashes"])
            yield from rows.filter(shards).select(names).to_batches()
            parts = rows.filter(pc.invert(shards)).select(["shard", "hashes", "places"]).to_pylist()
            if not parts:
                continue
            ordered = np.concatenate([_from_seven_bytes(p["hashes"]) for p in parts])
            ordered.sort()
            shared = ordered[1:][ordered[1:] == ordered[:-1]]
            if not len(shared):
                continue
            for part in parts:
                hashes = _from_seven_bytes(part["hashes"])
                at = np.minimum(np.searchsorted(shared, hashes), len(shared) - 1)
                found = np.frombuffer(part["places"], np.uint32)[shared[at] == hashes]
                if len(found):
                    yield pa.RecordBatch.from_arrays([pa.array([part["shard"]]), pa.array([found.tobytes()], pa.binary()), *[pa.nulls(1, pa.binary())] * 4], names=names)

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["shard"] != shard and parts:
                    yield solve(parts)
                    parts = []
                shard = row["shard"]
                parts.append(row)
        if parts:
            yield solve(parts)

    def solve(parts: list[dict]) -> pa.RecordBatch:
        about = next(p for p in parts if p["codes"] is not None)
        codes, sizes, copies = (np.frombuffer(about[n], np.int64) for n in ("codes", "sizes", "copies"))
        flags = np.unpackbits(np.frombuffer(about["repeated"], np.uint8))[: sizes.sum()].astype(np.int8)
        for part in parts:
            if part["codes"] is None:
                flags[np.frombuffer(part["places"], np.uint32)] = 1
        ends = np.zeros(len(flags) + length, dtype=np.int64)
        at = np.flatnonzero(flags)
        ends[at] += 1
        ends[at + length] -= 1
        removed = np.cumsum(ends)[: len(flags)] > 0
        rows = []
        for start, size, many in zip(np.cumsum(sizes) - sizes, sizes, copies):
            a, b = (np.array([0]), np.array([size])) if many > 1 else _spans(removed[start : start + size])
            rows.append([{"start": int(x), "end": int(y)} for x, y in zip(a, b)])
        return pa.record_batch({"code": pa.array(codes), "spans": pa.array(rows, _SPANS)})

    names = ["shard", "places", "codes", "sizes", "copies", "repeated"]
    merged = lists.mapInArrow(across, "shard long, places binary, codes binary, sizes binary, copies binary, repeated binary")
    return merged.repartition("shard").sortWithinPartitions("shard").mapInArrow(unite, "code long, spans array<struct<start:int,end:int>>")


def repeated_spans(docs: DataFrame, length: int = PASSAGE_BYTES, run: int = RUN_BYTES) -> DataFrame:
    """Byte spans to remove: ``key`` (hash of ``doc_id`` and text) and ``start``, ``end``; spans may touch or overlap."""
    texts = docs.select(F.xxhash64("doc_id", "text").alias("key"), "text")
    stretches = stored(_stretches(texts, length, run), "stretches")
    placed = texts.join(small(stretches), "key")
    whole = F.col("text").cast("binary")
    content = F.substring(whole, F.col("s.start") + 1, F.col("s.end") - F.col("s.start"))
    cut = placed.select("key", "text", F.explode("stretches").alias("s"))
    found = stored(cut.select("key", F.col("s.start").alias("start"), F.xxhash64(content).alias("code"), F.length(content).alias("size")), "pieces")
    chosen = found.groupBy("code").agg(F.min(F.struct("key", "start")).alias("first"), F.count("*").alias("copies"), F.max("size").alias("size"))
    chosen = stored(chosen.select("first.*", "code", "copies", "size"), "chosen")
    total = chosen.agg(F.sum("size")).first()[0] or 0
    bits = min(20, max(8, int(total / LIST_WINDOWS).bit_length()))
    tasks = min(MERGE_TASKS, max(4, 2 * total // LIST_WINDOWS))
    wanted = stored(chosen.groupBy("key").agg(F.collect_list(F.struct("start", "code", "copies", "size")).alias("wanted")), "wanted")
    one_each = F.explode("wanted").alias("w")
    pieces = texts.dropDuplicates(["key"]) if _repeats(found) else texts
    pieces = pieces.join(small(wanted), "key").select("text", one_each).select("w.code", "w.copies", F.substring(whole, F.col("w.start") + 1, F.col("w.size")).alias("content"))
    lists = _shards(pieces, length, bits).repartition(tasks, "list").sortWithinPartitions("list")
    spans = stored(_merge(lists, length).where(F.size("spans") > 0), "spans")
    placed = found.select("key", F.col("start").alias("at"), "code").distinct().join(small(spans), "code").select("key", "at", F.explode("spans").alias("s"))
    return placed.select("key", (F.col("at") + F.col("s.start")).alias("start"), (F.col("at") + F.col("s.end")).alias("end"))


def _repeats(found: DataFrame) -> bool:
    """Whether rows equal in id and text occur, whose text must enter a shard once."""
    return not found.groupBy("key", "start").count().where("count > 1").isEmpty()


def without_repeats(docs: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the remaining bytes (``kept``) of every row.

    Bytes covered by any passage of ``length`` bytes that also starts elsewhere
    are removed, all copies alike. Null texts are empty. Repeated rows are
    copies of each other. Other columns are not used.
    """
    spans = repeated_spans(docs, length).groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key")).join(small(stored(spans, "removed")), "key", "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in blocks(batches, "text"):
            keep = np.ones(len(data) + 1, dtype=bool)
            for start, spans in zip(offsets.tolist(), batch.column(2).to_pylist()):
                for span in spans or ():
                    keep[start + span["start"] : start + span["end"]] = False
            kept, counts = [], []
            for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                own = keep[start:end]
                kept.append(data[start:end][own].tobytes())
                counts.append(len(_spans(~own)[0]))
            sizes = np.diff(offsets)
            removed = sizes - np.array([len(k) for k in kept])
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (sizes, removed, counts)), pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary"
    return keyed.select("doc_id", "text", "spans").mapInArrow(remove, schema)


def unrepeated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur again."""
    found = without_repeats(table(spark, tables, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
