"""Scoring documents with a bigram model kept in a log-frequency Bloom filter.

The filter holds each learned word and word pair once per level of its
quantised count (a count c has the level 1 + floor(log2 c)). Asking for level
after level until one is missing gives the count back to within a factor of two,
without storing any word; what was never seen has level 0. A word's probability mixes that of the pair with that
of the word alone. The filter grows with the number of its entries. It is cut
into segments of bounded size, which are asked one after the other.

Counts come from all learning documents. Tokens are counted per chunk of
documents, and the chunks meet in lists by leading hash bits, each small enough
for one task. The lists also know every document's words, so they return the
exact part of each document's score under plain word frequencies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagelake.llm.tables import by_chunk, runs, stored, texts_of
from pagelake.llm.text import BLOCK_BYTES, SPACE_WORDS, blocks, gram_hashes, mix, word_hashes
from pagelake.sources.tables import table

END = mix(np.array([7], dtype=np.uint64))[0]
CHUNK_TOKENS = 1 << 21
CHUNK_DOCS = 1 << 15
LIST_ENTRIES = 1 << 21
#: 64-bit cells of a filter segment (16 MB); an entry sets 4 bits of one cell.
SEGMENT_CELLS = 1 << 21
#: Tokens that are scored together; every segment is loaded once for them.
GROUP_TOKENS = 1 << 19
#: Entries looked up at once, which bounds the memory for intermediate results.
LOOKUPS = 1 << 17
PAIR_WEIGHT = 0.7
_LOW = np.uint64(16)


@dataclass(frozen=True)
class FrequencyFilter:
    """Levels of quantised counts: each (entry, level) is a few bits of one cell."""

    cells: np.ndarray

    @staticmethod
    def bits(codes: np.ndarray, level: int, cells: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cell and bit mask of each entry at a level, among so many cells."""
        spread = mix(codes + np.uint64(level))
        mask = np.zeros(len(codes), dtype=np.uint64)
        for shift in range(0, 24, 6):
            mask |= np.uint64(1) << ((spread >> np.uint64(shift)) & np.uint64(63))
        return (spread >> np.uint64(24)).astype(np.int64) % cells, mask

    @classmethod
    def of(cls, codes: np.ndarray, levels: np.ndarray) -> FrequencyFilter:
        """A filter of entries with their levels; about a third of its bits are set, whatever their number."""
        cells = np.zeros(16 + int(levels.sum(dtype=np.int64) * 4 / 64 / 0.35), dtype=np.uint64)
        for level in range(1, int(levels.max(initial=0)) + 1):
            cell, mask = cls.bits(codes[levels >= level], level, len(cells))
            np.bitwise_or.at(cells, cell, mask)
        return cls(cells)

    def levels(self, codes: np.ndarray, starts: np.ndarray | None = None, sizes: np.ndarray | None = None) -> np.ndarray:
        """The highest level up to which an entry is present without a gap; 0 if unknown.

        If the cells are those of several filters, ``starts`` and ``sizes`` give each entry's own.
        """
        if starts is None:
            starts, sizes = np.zeros(len(codes), dtype=np.int64), np.full(len(codes), len(self.cells))
        found = np.zeros(len(codes), dtype=np.int64)
        left, level = np.arange(len(codes)), 1
        while len(left):
            cell, mask = self.bits(codes[left], level, sizes[left])
            left = left[(self.cells[starts[left] + cell] & mask) == mask]
            found[left] = level
            level += 1
            if level > 48:
                break
        return found


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens with an end after each document, the code of each with the one before, and document ranges."""
    words, ranges = word_hashes(data, offsets, SPACE_WORDS)
    tokens = np.insert(words, ranges[1:], END)
    ranges = ranges + np.arange(len(ranges))
    # The end of one document stands before the first word of the next.
    return tokens, gram_hashes(np.concatenate(([END], tokens)), 2), ranges


def _counted(docs: DataFrame, learning: Column, bits: int) -> DataFrame:
    """Per list and chunk the distinct words and pairs with counts, and one row per document.

    The first ``bits`` bits of a hash are the number of its list.
    """
    schema = T.StructType([
        T.StructField("list", T.IntegerType()),
        T.StructField("kind", T.IntegerType()),
        T.StructField("chunk", T.LongType()),
        T.StructField("high", T.BinaryType()),
        T.StructField("low", T.BinaryType()),
        T.StructField("places", T.BinaryType()),
        T.StructField("counts", T.BinaryType()),
        T.StructField("place", T.IntegerType()),
        docs.schema["doc_id"],
        T.StructField("held_out", T.BooleanType()),
        T.StructField("n_tokens", T.LongType()),
    ])
    names, edges = schema.names, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)

    def lists(kind: int, chunk: int, entries: list[np.ndarray], id_type: pa.DataType) -> pa.RecordBatch:
        packed = np.concatenate(entries)
        entries.clear()  # the next kind needs the memory
        packed.sort()
        first = np.flatnonzero(np.concatenate(([True], packed[1:] != packed[:-1]))) if len(packed) else np.zeros(0, np.int64)
        counts, packed = np.diff(np.append(first, len(packed))).astype(np.uint32), packed[first]
        cuts = np.searchsorted(packed, edges).tolist() + [len(packed)]
        planes = [(packed >> np.uint64(48)).astype(np.uint16), (packed >> _LOW).astype(np.uint32), packed.astype(np.uint16), counts]
        many = 1 << bits
        columns = [pa.array(np.arange(many, dtype=np.int32)), pa.array(np.full(many, kind, np.int32)), pa.array(np.full(many, chunk))]
        columns += [pa.array([p[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()) for p in planes]
        columns += [pa.nulls(many, t) for t in (pa.int32(), id_type, pa.bool_(), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, words, pairs, docs_in, filled, id_type = TaskContext.get().partitionId() << 32, [], [], 0, 0, None
        for batch, data, offsets in blocks(batches, "text"):
            id_type = batch.column(0).type
            if docs_in and (filled >= CHUNK_TOKENS or docs_in + batch.num_rows > CHUNK_DOCS):
                yield lists(1, chunk, words, id_type)
                yield lists(2, chunk, pairs, id_type)
                chunk, words, pairs, docs_in, filled = chunk + 1, [], [], 0, 0
            tokens, codes, ranges = _tokens(data, offsets)
            sizes = np.diff(ranges)
            learn = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            places = np.arange(docs_in, docs_in + batch.num_rows)
            words.append((tokens & ~np.uint64(0xFFFF)) | np.repeat(places * 2 + learn, sizes).astype(np.uint64))
            pairs.append(codes[np.repeat(learn, sizes)] & ~np.uint64(0xFFFF))
            docs_in, filled = docs_in + batch.num_rows, filled + len(tokens)
            none = [pa.nulls(len(places), pa.binary())] * 4
            columns = [pa.array((places % (1 << bits)).astype(np.int32)), pa.array(np.zeros(len(places), np.int32)), pa.array(np.full(len(places), chunk)), *none]
            columns += [pa.array(places.astype(np.int32)), batch.column(0), pa.array(~learn), pa.array(sizes)]
            yield pa.RecordBatch.from_arrays(columns, names=names)
        if docs_in:
            yield lists(1, chunk, words, id_type)
            yield lists(2, chunk, pairs, id_type)

    texts = texts_of(docs.withColumn("learning", F.coalesce(learning, F.lit(False))), "doc_id", "text", "learning")
    return texts.mapInArrow(count, schema).repartition(1 << bits, "list")


def _summed(counted: DataFrame) -> DataFrame:
    """Add up the lists: their filters (``kind`` 1, ``place`` is the list), document parts (``kind`` 0), and totals (``kind`` 2)."""
    schema = T.StructType([
        T.StructField("kind", T.IntegerType()),
        *(T.StructField(n, T.LongType()) for n in ("chunk", "place")),
        counted.schema["doc_id"],
        T.StructField("held_out", T.BooleanType()),
        *(T.StructField(n, T.LongType()) for n in ("n_tokens", "n_known")),
        *(T.StructField(n, T.BinaryType()) for n in ("found", "known", "logs", "cells")),
    ])

    def rows(**values) -> pa.RecordBatch:
        size = len(next(iter(values.values())))
        arrow = {"kind": pa.int32(), "held_out": pa.bool_(), "doc_id": id_type[0]} | dict.fromkeys(("found", "known", "logs", "cells"), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(values[n], arrow.get(n, pa.int64())) if n in values else pa.nulls(size, arrow.get(n, pa.int64())) for n in schema.names], names=schema.names)

    id_type: list = [None]

    def add(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[int, list] = {1: [], 2: []}
        number_of_list, entries = batches[0].column(0)[0].as_py(), []
        for batch in batches:
            id_type[0] = batch.column(8).type
            own = batch.filter(batch.column(7).is_valid())
            if own.num_rows:
                zeros = np.zeros(own.num_rows, dtype=np.int64)
                yield rows(kind=zeros, chunk=own.column(2), place=own.column(7).cast(pa.int64()), doc_id=own.column(8), held_out=own.column(9), n_tokens=own.column(10))
            for row in batch.filter(batch.column(7).is_null()).select(["kind", "chunk", "high", "low", "places", "counts"]).to_pylist():
                high, low = np.frombuffer(row["high"], np.uint16), np.frombuffer(row["low"], np.uint32)
                codes = (high.astype(np.uint64) << np.uint64(32)) | low
                kept[row["kind"]].append((row["chunk"], codes, np.frombuffer(row["places"], np.uint16), np.frombuffer(row["counts"], np.uint32)))
        for kind, parts in kept.items():
            if not sum(len(p[1]) for p in parts):
                continue
            codes, counts = np.concatenate([p[1] for p in parts]), np.concatenate([p[3] for p in parts])
            if kind == 1:
                counts = counts * (np.concatenate([p[2] for p in parts]) & 1)
            distinct, number = np.unique(codes, return_inverse=True)
            totals = np.bincount(number, weights=counts).astype(np.int64)
            del codes, counts
            levels = np.zeros(len(totals), dtype=np.uint8)
            levels[totals > 0] = 1 + np.log2(totals[totals > 0]).astype(np.uint8)
            # Words and pairs share the filter; their hashes never meet in practice.
            entries.append((distinct[levels > 0] << _LOW, levels[levels > 0]))
            if kind == 2:
                continue
            yield rows(kind=[2], n_tokens=[int(totals.sum())], n_known=[int((totals > 0).sum())])
            logs, at = np.log10(totals + 1), 0
            for chunk, own, places, counts in parts:
                mine = number[at : at + len(own)]
                at += len(own)
                places = places >> 1
                known = np.bincount(places, weights=counts * (totals[mine] > 0)).astype(np.int64)
                summed = np.bincount(places, weights=counts * logs[mine])
                found = np.flatnonzero(summed)
                yield rows(kind=[0], chunk=[chunk], found=[found.astype(np.uint16).tobytes()], known=[known[found].astype(np.uint32).tobytes()], logs=[summed[found].tobytes()])
        if entries:
            cells = FrequencyFilter.of(*(np.concatenate(e) for e in zip(*entries))).cells
            yield rows(kind=[1], place=[number_of_list], cells=[cells.tobytes()])

    def add_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own in runs(batches):
            yield from add(own.to_batches())

    return counted.sortWithinPartitions("list").mapInArrow(add_each, schema)


def _segments(filters: DataFrame, lists: int) -> tuple[list[Broadcast], np.ndarray, np.ndarray, np.ndarray]:
    """Broadcast the lists' filters in segments; also each list's segment (-1: none), first cell and cells there."""
    segments, waiting, filled = [], [], 0
    home, starts, sizes = np.full(lists, -1, dtype=np.int16), np.zeros(lists, dtype=np.int64), np.ones(lists, dtype=np.int64)
    context = filters.sparkSession.sparkContext
    for row in filters.select("place", "cells").toLocalIterator():
        cells = np.frombuffer(row["cells"], np.uint64)
        if waiting and filled + len(cells) > SEGMENT_CELLS:
            segments.append(context.broadcast(np.concatenate(waiting)))
            waiting, filled = [], 0
        home[row["place"]], starts[row["place"]], sizes[row["place"]] = len(segments), filled, len(cells)
        waiting.append(cells)
        filled += len(cells)
    if waiting:
        segments.append(context.broadcast(np.concatenate(waiting)))
    return segments, home, starts, sizes


def _loaded(segment: Broadcast) -> FrequencyFilter:
    """A segment read from the executor's copy; unlike ``value`` it is freed after use."""
    path = getattr(segment, "_path", None)
    return FrequencyFilter(segment.load_from_path(path) if path else segment.value)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, tokens, pairs and first tokens of runs of whole documents with about ``GROUP_TOKENS`` tokens."""

    def joined() -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        ids, words, pairs, sizes = zip(*held)
        held.clear()
        return pa.concat_arrays(ids), np.concatenate(words), np.concatenate(pairs), np.cumsum(np.concatenate([[0], *sizes]))[:-1]

    held, filled = [], 0
    for batch, data, offsets in blocks(batches, "text", BLOCK_BYTES // 2):
        words, pairs, ranges = _tokens(data, offsets)
        held.append((batch.column(0), words, pairs, np.diff(ranges)))
        filled += len(words)
        if filled >= GROUP_TOKENS:
            filled = 0
            yield joined()
    if held:
        yield joined()


def score(docs: DataFrame, learning: Column) -> DataFrame:
    """Log probabilities of every text under a model of the rows for which ``learning`` holds.

    Returns ``doc_id``, ``held_out`` (not learned from), ``n_tokens`` (words and
    one end), ``n_known`` (tokens seen in learning), ``train_tokens``,
    ``base_score`` (word frequencies with one added) and ``score`` (the bigram
    model), both sums of log10. Null and empty texts are a single end. Repeated
    rows stay repeated; if a ``doc_id`` has several texts, each gets the best
    model score of them. Other columns are not used.
    """
    size = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(14, max(2, int(size / 6 / LIST_ENTRIES).bit_length()))
    parts = stored(_summed(_counted(docs, learning, bits)), "counts")
    totals = parts.where("kind = 2").agg(F.sum("n_tokens"), F.sum("n_known")).first()
    tokens, distinct = totals[0] or 0, totals[1] or 0
    segments, home, starts, sizes = _segments(parts.where("kind = 1"), 1 << bits)
    rows = T.StructType([docs.schema["doc_id"], T.StructField("score", T.DoubleType())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = ~np.uint64(0xFFFF)
        for ids, words, pairs, first in _groups(batches):
            distinct_words, number = np.unique(words & cut, return_inverse=True)
            codes = np.concatenate([distinct_words, pairs & cut])
            levels, place = np.zeros(len(codes), dtype=np.uint8), home[codes >> np.uint64(64 - bits)]
            for which, segment in enumerate(segments):
                own = np.flatnonzero(place == which)
                model = _loaded(segment) if len(own) else None
                for at in range(0, len(own), LOOKUPS):
                    some = own[at : at + LOOKUPS]
                    lists = codes[some] >> np.uint64(64 - bits)
                    levels[some] = model.levels(codes[some], starts[lists], sizes[lists])
                del model
            alone = _count(levels[: len(distinct_words)])[number]
            before = np.roll(alone, 1)  # the last token is an end, which also stands before the first
            both = np.minimum(_count(levels[len(distinct_words) :]), before)
            # Nothing is known of what follows an unseen word, so only single words count there.
            weight = np.where(before > 0, PAIR_WEIGHT, 0.0)
            chance = weight * both / np.maximum(before, 1.0) + (1 - weight) * np.minimum(1.0, (alone + 1) / (tokens + distinct + 1))
            sums = np.add.reduceat(np.log10(chance), first)
            yield pa.RecordBatch.from_arrays([ids, pa.array(sums)], names=rows.names)

    judged = texts_of(docs, "doc_id", "text").mapInArrow(judge, rows)
    fields = {f.name: f for f in parts.schema.fields}
    result = T.StructType([*(fields[n] for n in ("doc_id", "held_out", "n_tokens", "n_known")), T.StructField("logs", T.DoubleType())])

    def total(documents: pa.Table, found: pa.Table) -> pa.RecordBatch:
        known, logs = np.zeros(CHUNK_DOCS, dtype=np.int64), np.zeros(CHUNK_DOCS)
        for row in found.to_pylist():
            places = np.frombuffer(row["found"], np.uint16)
            known[places] += np.frombuffer(row["known"], np.uint32)
            logs[places] += np.frombuffer(row["logs"], np.float64)
        places = documents.column(1).to_numpy()
        return pa.record_batch([*(documents.column(i).combine_chunks() for i in (2, 3, 4)), pa.array(known[places]), pa.array(logs[places])], names=result.names)

    summed = by_chunk(parts.where("kind = 0").select("chunk", "place", "doc_id", "held_out", "n_tokens", "found", "known", "logs"), total, result)
    one_each = judged.groupBy("doc_id").agg(F.max("score").alias("score")).withColumnRenamed("doc_id", "judged_id")
    base = F.col("logs") - F.col("n_tokens") * F.log10(F.lit(float(tokens + distinct + 1)))
    return summed.join(one_each, summed["doc_id"].eqNullSafe(one_each["judged_id"])).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score"
    )


def _count(levels: np.ndarray) -> np.ndarray:
    """The count a level stands for: the middle of its range, and 0 for what was never seen."""
    return np.where(levels > 0, 0.75 * 2.0**levels - 0.5, 0.0)


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely every document is under a model of six sevenths of the corpus."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score(table(spark, tables, "documents"), ~held_out)
