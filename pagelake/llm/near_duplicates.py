"""Similarity join of documents on their word shingles, by overlap counts.

Two documents link when their shingle sets reach a Jaccard similarity. Such a
pair shares at least that fraction of either set, which is a T-occurrence
problem: find the documents that occur in at least T of a document's inverted
lists. The join solves it in steps that each leave fewer documents:

1. Shingles are counted over all documents. A document most of whose shingles
   occur nowhere else cannot reach the overlap and is done.
2. Equal sets become one. The others are grouped by minimum hashes, and
   DivideSkip searches each block of a group: the short inverted lists are
   merged by counting, the few long ones are probed by binary search for the
   documents that can still reach the overlap.
3. What these links leave apart is compared exactly. Shingles within one
   component are of no interest any more, so only documents that share enough
   shingles with another component remain; they meet in the lists of their
   rarest shingles, where every link would show, and are searched again.

Groups of any size are cut into blocks, so no task grows with a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from pagelake.llm.components import components
from pagelake.llm.tables import by_chunk, small, stored, texts_of
from pagelake.llm.text import SPACE_WORDS, blocks, gram_hashes, mix, ranges_to_index, word_hashes
from pagelake.sources.tables import table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
CHUNK_SHINGLES = 1 << 21
LIST_SHINGLES = 1 << 20
BLOCK_DOCS = 512


def shingle_sets(data: np.ndarray, offsets: np.ndarray, length: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text, and each text's range in them.

    A text with fewer words than a shingle has its whole word sequence as one.
    """
    words, ranges = word_hashes(data, offsets, SPACE_WORDS)
    counts = np.diff(ranges)
    grams = gram_hashes(words, length)
    kept = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    edges = np.concatenate(([0], np.cumsum(kept)))
    index = ranges_to_index(ranges[:-1], kept)
    found = np.zeros(len(index), dtype=np.uint64)
    full = np.repeat(counts >= length, kept)
    found[full] = grams[index[full]]
    for short in range(1, length):
        own = np.flatnonzero(counts == short)
        if len(own):
            found[edges[own]] = gram_hashes(words, short)[ranges[own]]
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
        found[start:end].sort()
    first = np.ones(len(found), dtype=bool)
    first[1:] = found[1:] != found[:-1]
    first[edges[:-1][kept > 0]] = True
    return found[first], np.concatenate(([0], np.cumsum(first)))[edges]


def _set_codes(sets: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """One number per set; equal sets have equal numbers."""
    sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(sets + np.uint64(1)), dtype=np.uint64)))
    return mix(sums[edges[1:]] - sums[edges[:-1]])


def shared_shingles(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, ``code`` of its set, and how many of its shingles (``shared``) other rows have too.

    ``shared`` may be too high by a few in a million, never too low.
    """
    size = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(16, max(2, int(size / 6 / LIST_SHINGLES).bit_length()))
    rows = T.StructType([
        T.StructField("list", T.IntegerType()),
        T.StructField("chunk", T.LongType()),
        T.StructField("place", T.IntegerType()),
        docs.schema["doc_id"],
        T.StructField("n_shingles", T.LongType()),
        T.StructField("code", T.LongType()),
        T.StructField("shingles", T.BinaryType()),
        T.StructField("places", T.BinaryType()),
    ])

    def lists(entries: list[np.ndarray], chunk: int, id_type: pa.DataType) -> pa.RecordBatch:
        packed = np.concatenate(entries)
        entries.clear()
        packed.sort()
        edges = np.searchsorted(packed, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)).tolist() + [len(packed)]
        shingles = (packed >> np.uint64(32 - bits)).astype(np.uint32)
        places = packed.astype(np.uint16)
        count = 1 << bits
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.arange(count, dtype=np.int32)),
                pa.array(np.full(count, chunk)),
                pa.nulls(count, pa.int32()),
                pa.nulls(count, id_type),
                pa.nulls(count, pa.int64()),
                pa.nulls(count, pa.int64()),
                pa.array([shingles[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()),
                pa.array([places[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()),
            ],
            names=rows.names,
        )

    def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, entries, docs_in, filled = TaskContext.get().partitionId() << 32, [], 0, 0
        id_type = pa.int64()
        for batch, data, offsets in blocks(batches, "text"):
            id_type = batch.column(0).type
            if entries and (filled >= CHUNK_SHINGLES or docs_in + batch.num_rows > 1 << 16):
                yield lists(entries, chunk, id_type)
                chunk, entries, docs_in, filled = chunk + 1, [], 0, 0
            sets, edges = shingle_sets(data, offsets)
            places = np.arange(docs_in, docs_in + batch.num_rows)
            entries.append((sets & ~np.uint64(0xFFFF)) | np.repeat(places, np.diff(edges)).astype(np.uint64))
            docs_in, filled = docs_in + batch.num_rows, filled + len(sets)
            none = pa.nulls(batch.num_rows, pa.binary())
            columns = [
                pa.array((places % (1 << bits)).astype(np.int32)),
                pa.array(np.full(len(places), chunk)),
                pa.array(places.astype(np.int32)),
                batch.column(0),
                pa.array(np.diff(edges)),
                pa.array(_set_codes(sets, edges).view(np.int64)),
                none,
                none,
            ]
            yield pa.RecordBatch.from_arrays(columns, names=rows.names)
        if entries:
            yield lists(entries, chunk, id_type)

    counted = T.StructType([*rows.fields[1:6], T.StructField("found", T.BinaryType()), T.StructField("shared", T.BinaryType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, places, chunks = [], [], []
        for batch in batches:
            own = batch.filter(batch.column(2).is_valid())
            yield pa.RecordBatch.from_arrays([*own.columns[1:6], *[pa.nulls(own.num_rows, pa.binary())] * 2], names=counted.names)
            for row in batch.filter(batch.column(2).is_null()).to_pylist():
                keys.append(np.frombuffer(row["shingles"], dtype=np.uint32) | np.uint64(row["list"] << 32))
                places.append(np.frombuffer(row["places"], dtype=np.uint16))
                chunks.append(row["chunk"])
        if not keys:
            return
        ordered = np.sort(np.concatenate(keys))
        repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if not len(repeated):
            return
        for key, place, chunk in zip(keys, places, chunks):
            at = np.minimum(np.searchsorted(repeated, key), len(repeated) - 1)
            shared = np.bincount(place[repeated[at] == key])
            found = np.flatnonzero(shared)
            none = [pa.nulls(1, t) for t in (pa.int32(), own.schema.field(3).type, pa.int64(), pa.int64())]
            values = [pa.array([a.tobytes()], pa.binary()) for a in (found.astype(np.uint16), shared[found].astype(np.uint32))]
            yield pa.RecordBatch.from_arrays([pa.array([chunk]), *none, *values], names=counted.names)

    def total(documents: pa.Table, parts: pa.Table) -> pa.RecordBatch:
        shared = np.zeros(1 << 16, dtype=np.int64)
        for found, counts in zip(parts.column(5).to_pylist(), parts.column(6).to_pylist()):
            shared[np.frombuffer(found, np.uint16)] += np.frombuffer(counts, np.uint32)
        places = documents.column(1).to_numpy()
        return pa.record_batch([*(documents.column(i).combine_chunks() for i in (2, 3, 4)), pa.array(shared[places])], names=result.names)

    result = T.StructType([*rows.fields[3:6], T.StructField("shared", T.LongType())])
    inverted = texts_of(docs, "doc_id", "text").mapInArrow(invert, rows)
    return by_chunk(inverted.repartition(1 << bits, "list").mapInArrow(count, counted), total, result)


class _Groups:
    """Disjoint sets over the documents of one block."""

    def __init__(self, groups: np.ndarray):
        first: dict[int, int] = {}
        self.parent = [first.setdefault(g, i) for i, g in enumerate(groups.tolist())]

    def find(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def join(self, x: int, y: int) -> None:
        x, y = self.find(x), self.find(y)
        self.parent[max(x, y)] = min(x, y)


def link_block(sets: list[np.ndarray], groups: np.ndarray, percent: int = SIMILAR_PERCENT, weight: float = 0.01) -> np.ndarray:
    """For each set the first one it is connected with inside the block.

    DivideSkip: of a set's inverted lists the longest are set aside. The others
    are merged by counting; a set found in enough of them is looked up in the
    long lists by binary search. Sets whose ``groups`` agree are connected
    already and are not compared.
    """
    sizes = np.array([len(s) for s in sets])
    joined = _Groups(groups)
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    index = np.sort(shingle * len(sets) + owners)
    members = index % len(sets)
    starts = np.searchsorted(index, np.arange(shingle.max() + 2) * len(sets))
    lengths = np.diff(starts)
    edges = np.concatenate(([0], np.cumsum(sizes)))
    for own in range(len(sets)):
        lists = shingle[edges[own] : edges[own + 1]]
        lists = lists[np.argsort(lengths[lists], kind="stable")]
        least = -(-percent * len(lists) // 100)
        longest = int(lengths[lists[-1]])
        if longest < 2:
            continue
        aside = min(least - 1, int(least / (weight * np.log2(longest) + 1)))
        short, long = lists[: len(lists) - aside], lists[len(lists) - aside :]
        overlap = np.bincount(members[ranges_to_index(starts[short], lengths[short])], minlength=len(sets))
        overlap[: own + 1] = 0
        here = joined.find(own)
        open_ones = [y for y in np.flatnonzero(overlap >= least - aside).tolist() if joined.find(y) != here]
        for other in open_ones:
            if joined.find(other) == joined.find(own):
                continue
            wanted = long * len(sets) + other
            at = np.minimum(np.searchsorted(index, wanted), len(index) - 1)
            both = overlap[other] + np.count_nonzero(index[at] == wanted)
            if 100 * both >= percent * (sizes[own] + sizes[other] - both):
                joined.join(own, other)
    return np.array([joined.find(x) for x in range(len(sets))])


def _search(members: DataFrame) -> DataFrame:
    """Links found in blocks of documents; ``members`` has ``block``, ``doc_id``, ``component`` and ``shingles``."""
    ordered = members.repartition("block").sortWithinPartitions("block", "doc_id")
    schema = T.StructType([T.StructField("a", members.schema["doc_id"].dataType), T.StructField("b", members.schema["doc_id"].dataType)])

    def solve(ids: list, groups: list, sets: list[bytes], id_type: pa.DataType) -> pa.RecordBatch:
        _, numbers = np.unique(np.array(groups), return_inverse=True)
        first = link_block([np.frombuffer(s, dtype=np.uint64) for s in sets], numbers)
        ids = pa.array(ids, id_type)
        linked = first != np.arange(len(first))
        return pa.record_batch([ids.filter(pa.array(linked)), ids.take(pa.array(first[linked]))], names=["a", "b"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, rows, id_type = None, [], None
        for batch in batches:
            id_type = batch.column(1).type
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[0] != block and len(rows) > 1:
                    yield solve(*zip(*[r[1:] for r in rows]), id_type)
                if row[0] != block:
                    block, rows = row[0], []
                rows.append(row)
        if len(rows) > 1:
            yield solve(*zip(*[r[1:] for r in rows]), id_type)

    return ordered.select("block", "doc_id", "component", "shingles").mapInArrow(link, schema)


def _by_minimum(sets: DataFrame, seeds: list[int]) -> DataFrame:
    """Links among documents that share a minimum hash, in blocks of bounded size."""
    keys = sets.select("doc_id", F.explode(F.array([F.struct(F.lit(s).alias("seed"), F.element_at("minima", s + 1).alias("minimum")) for s in seeds])).alias("key")).select("doc_id", "key.*")
    sizes = keys.groupBy("seed", "minimum").count().where("count > 1")
    tasks = F.ceil(F.col("count") / BLOCK_DOCS)
    salt = F.pmod(F.xxhash64("doc_id", "seed"), tasks)
    blocked = keys.join(sizes, ["seed", "minimum"]).select("doc_id", F.xxhash64("seed", "minimum", salt).alias("block"))
    return _search(sets.join(small(stored(blocked, "blocks")), "doc_id"))


SEEDS = 4


def _sets_of(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, the sorted ``shingles`` and their ``minima`` under a few orders."""
    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_shingles", T.LongType()), T.StructField("shingles", T.BinaryType()), T.StructField("minima", T.ArrayType(T.LongType()))])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in blocks(batches, "text"):
            sets, edges = shingle_sets(data, offsets)
            batch = batch.filter(pa.array(np.diff(edges) > 0))
            edges = np.unique(edges)
            if len(edges) > 1:
                minima = [np.minimum.reduceat(mix(sets + np.uint64(seed)), edges[:-1]) for seed in range(SEEDS)]
                own = [sets[a:b].tobytes() for a, b in zip(edges, edges[1:])]
                least = np.stack(minima, axis=1).view(np.int64).tolist()
                columns = [batch.column(0), pa.array(np.diff(edges)), pa.array(own, pa.binary()), pa.array(least, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return texts_of(docs, "doc_id", "text").mapInArrow(build, schema)


def _shingle_rows(sets: DataFrame, extra: float) -> DataFrame:
    """One row for each of a set's first shingles in hash order.

    So many are taken that linked sets share at least the fraction ``extra`` of
    the smaller one's size among them; 1 takes all.
    """
    schema = T.StructType([sets.schema["doc_id"], T.StructField("component", sets.schema["component"].dataType), T.StructField("n_shingles", T.LongType()), T.StructField("shingle", T.LongType())])

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                own = [np.frombuffer(s, dtype=np.int64) for s in part.column(3).to_pylist()]
                own = [s[: len(s) - -(-SIMILAR_PERCENT * len(s) // 100) + int(np.ceil(extra * len(s)))] for s in own]
                rows = pa.array(np.repeat(np.arange(len(own)), [len(s) for s in own]))
                yield pa.RecordBatch.from_arrays([*(part.column(i).take(rows) for i in range(3)), pa.array(np.concatenate(own))], names=schema.names)

    return sets.select("doc_id", "component", "n_shingles", "shingles").mapInArrow(unfold, schema)


def _contested(rows: DataFrame) -> DataFrame:
    """The shingles that documents of different components have."""
    return rows.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")


def _labelled(sets: DataFrame, links: DataFrame) -> DataFrame:
    """The sets with their ``component`` under the links."""
    labels = stored(components(links), "labels")
    joined = sets.drop("component").join(small(labels).withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def set_links(sets: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect exactly the similar documents among ``sets``, as ``_sets_of`` makes them."""
    alone = sets.withColumn("component", F.col("doc_id"))
    links = stored(_by_minimum(alone, [0]), "links")
    grouped = _labelled(sets, links)
    heads = stored(grouped.where("doc_id = component"), "heads")
    links = stored(links.unionByName(_by_minimum(heads, [1, 2, 3])), "links")
    grouped = _labelled(sets, links)

    # A linked set in another component has at least three quarters of this one's size.
    rows = _shingle_rows(grouped, extra=0.25)
    common = rows.join(_contested(rows).select("shingle"), "shingle", "left_semi").groupBy("doc_id", "n_shingles").count()
    able = stored(common.where(F.col("count") * 400 >= F.col("n_shingles") * SIMILAR_PERCENT).select("doc_id"), "able")
    if able.isEmpty():
        return links
    left = stored(grouped.join(small(able), "doc_id", "left_semi"), "left")
    rows = _shingle_rows(left, extra=1.0)
    spread = rows.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members"))
    rarest = Window.partitionBy("doc_id").orderBy("members", "shingle")
    first = F.col("n_shingles") - F.ceil(F.col("n_shingles") * SIMILAR_PERCENT / 100) + 1
    elsewhere = F.sum((F.col("low") < F.col("high")).cast("long")).over(Window.partitionBy("doc_id"))
    ranked = rows.join(spread, "shingle").withColumn("place", F.row_number().over(rarest)).withColumn("elsewhere", elsewhere)
    ranked = ranked.where((F.col("place") <= first) & (F.col("low") < F.col("high")) & (F.col("elsewhere") * 100 >= F.col("n_shingles") * SIMILAR_PERCENT))
    meeting = stored(ranked.select("doc_id", "shingle"), "meeting")
    # Documents meet under the smallest one that has their shingle: mostly few for a whole family.
    leaders = meeting.groupBy("shingle").agg(F.min("doc_id").alias("leader"), F.count("*").alias("members")).where("members > 1")
    met = stored(meeting.join(leaders, "shingle").select("doc_id", "leader").distinct(), "met")
    sizes = met.groupBy("leader").agg(F.count("*").alias("members"))
    tasks = F.ceil(F.col("members") / BLOCK_DOCS)
    own = F.pmod(F.xxhash64("doc_id"), tasks)
    pairs = F.explode(F.sequence(F.lit(0).cast("long"), tasks - 1))
    met = met.join(sizes, "leader").select("doc_id", "leader", own.alias("own"), pairs.alias("other"))
    met = met.select("doc_id", F.xxhash64("leader", F.least("own", "other"), F.greatest("own", "other")).alias("block")).distinct()
    return links.unionByName(_search(left.join(small(stored(met, "blocks")), "doc_id")))


def duplicate_components(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the row's
    own included. Null texts and texts without words have no shingles and no
    links. Repeated rows link like any equal texts; a null ``doc_id`` takes no
    part and gets a null component. Other columns are not used.
    """
    counted = stored(shared_shingles(docs), "shared")
    able = counted.where((F.col("n_shingles") > 0) & (F.col("shared") * 100 >= F.col("n_shingles") * SIMILAR_PERCENT))
    classes = stored(able.groupBy("code", "n_shingles").agg(F.min("doc_id").alias("class_id")), "classes")
    chosen = small(classes.where("class_id is not null").select(F.col("class_id").alias("doc_id")).distinct())
    sets = stored(_sets_of(docs.select("doc_id", "text").join(chosen, "doc_id", "left_semi")), "sets")
    labels = stored(components(set_links(sets)), "labels")
    named = classes.join(small(labels).withColumnRenamed("node", "class_id"), "class_id", "left")
    named = small(stored(named.select("code", "n_shingles", F.coalesce("component", "class_id").alias("component")), "classes"))
    return counted.join(named, ["code", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")
    )


def without_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` per component, with all columns: the one with the smallest ``doc_id``."""
    extra = duplicate_components(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(small(stored(extra, "extra")), "doc_id", "left_anti").select(*docs.columns)


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents connected by a shingle similarity of at least 0.75."""
    return duplicate_components(table(spark, tables, "documents"))
