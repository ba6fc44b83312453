"""Exact nearest vectors by inner product, with a KD-tree per shard.

Vectors stay in shards of bounded size. A task builds a tree over each shard by
median splits and gives every node the tight box around its vectors. A query
visits nodes by the largest inner product their box allows, and stops when that
is below its current k-th score. This score is carried from shard to shard, so
later shards are mostly skipped. Queries come in blocks; few blocks are
broadcast, many are joined with the shards block by block.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pagelake.llm.tables import stored
from pagelake.sources.tables import table

SCALE = 1024
SHARD_VECTORS = 4096
QUERY_VECTORS = 512
LEAF_VECTORS = 128
#: Query blocks that are broadcast at most; each holds up to 512 vectors.
BROADCAST_BLOCKS = 128
#: Parts into which shards are dealt when each meets the query blocks in a shuffle.
SHARD_PARTS = 16
_BLOCK = "dims int, block long, ids binary, vectors binary"


def _scaled(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Ids and whole-number vectors of a batch, by number of components; unusable rows are left out."""
    column = batch.column(1)
    rows = np.flatnonzero(column.is_valid().to_numpy(zero_copy_only=False) & batch.column(0).is_valid().to_numpy(zero_copy_only=False))
    column, ids = column.take(pa.array(rows)), batch.column(0).take(pa.array(rows)).cast(pa.int64()).to_numpy()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    starts = np.cumsum(sizes) - sizes
    for dims in np.unique(sizes[sizes > 0]).tolist():
        own = np.flatnonzero(sizes == dims)
        vectors = np.floor(SCALE * values[starts[own][:, None] + np.arange(dims)])
        # False for missing and infinite components, and where products could exceed 64 bits.
        good = (np.abs(vectors) <= np.floor(np.sqrt(2**62 / dims))).all(axis=1)
        yield dims, ids[own[good]], vectors[good].astype(np.int64)


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Pack vectors of equal length into blocks of at most ``size``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}

        def block(dims: int, ids: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch({"dims": pa.array([dims], pa.int32()), "block": pa.array([int(ids[0])]), "ids": [ids.tobytes()], "vectors": [rows.tobytes()]})

        for batch in batches:
            for dims, ids, rows in _scaled(batch):
                if dims in waiting:
                    ids, rows = np.concatenate([waiting[dims][0], ids]), np.concatenate([waiting[dims][1], rows])
                while len(ids) >= size:
                    yield block(dims, ids[:size], rows[:size])
                    ids, rows = ids[size:], rows[size:]
                waiting[dims] = [ids, rows]
        for dims, (ids, rows) in waiting.items():
            if len(ids):
                yield block(dims, ids, rows)

    return vectors.select("vec_id", "embedding").mapInArrow(pack, _BLOCK)


class Tree:
    """KD-tree over one shard; nodes are numbered so that node i has the children 2i+1 and 2i+2."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int = LEAF_VECTORS):
        self.levels = max(0, int(np.ceil(np.log2(max(1, len(ids) / leaf)))))
        order = np.arange(len(ids))
        edges, boxes = [(0, len(ids))], []
        self.spans: list[tuple[int, int]] = []
        for level in range(self.levels + 1):
            following = []
            for start, end in edges:
                rows = vectors[order[start:end]]
                low, high = (rows.min(axis=0), rows.max(axis=0)) if len(rows) else (np.zeros(vectors.shape[1], np.int64),) * 2
                boxes.append((low, high))
                self.spans.append((start, end))
                if level < self.levels and end > start:
                    middle = (end - start) // 2
                    order[start:end] = order[start:end][np.argpartition(rows[:, (high - low).argmax()], middle)]
                middle = start + (end - start) // 2
                following += [(start, middle), (middle, end)]
            edges = following
        self.low, self.high = np.array([b[0] for b in boxes]), np.array([b[1] for b in boxes])
        self.ids, self.vectors = ids[order], vectors[order]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The largest inner product each query can have in each node's box."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query: np.ndarray, own: int, bounds: np.ndarray, k: int, least: int | None) -> tuple[np.ndarray, np.ndarray]:
        """The best ``k`` (score, id) but ``own``; those below ``least`` may be missing."""
        scores, ids = np.zeros(0, np.int64), np.zeros(0, np.int64)
        waiting, leaves = [(-int(bounds[0]), 0)], len(self.spans) // 2
        while waiting:
            bound, node = heapq.heappop(waiting)
            if least is not None and -bound < least:
                break
            start, end = self.spans[node]
            if node < leaves:
                heapq.heappush(waiting, (-int(bounds[2 * node + 1]), 2 * node + 1))
                heapq.heappush(waiting, (-int(bounds[2 * node + 2]), 2 * node + 2))
            elif end > start:
                found = self.vectors[start:end] @ query
                good = self.ids[start:end] != own
                if least is not None:
                    good &= found >= least
                if good.any():
                    scores, ids = np.concatenate([scores, found[good]]), np.concatenate([ids, self.ids[start:end][good]])
                    best = np.lexsort((ids, -scores))[:k]
                    scores, ids = scores[best], ids[best]
                    if len(best) == k:
                        least = int(scores[-1]) if least is None else max(least, int(scores[-1]))
        return scores, ids


def _met(shards: DataFrame, asked: DataFrame, most: int) -> DataFrame:
    """Every shard with every query block of its vector length.

    More than ``most`` query blocks are not broadcast. Then each query block and
    part of the shards has a key of its own, so that no task gets all shards.
    """
    count = asked.count()
    if count <= most:
        return shards.join(F.broadcast(asked), "dims")
    group, part = F.pmod(F.xxhash64("asked"), F.lit(count)), F.pmod(F.xxhash64("block"), F.lit(SHARD_PARTS))
    shards = shards.select("*", part.alias("part"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))).alias("group"))
    asked = asked.select("*", group.alias("group"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SHARD_PARTS - 1).cast("long"))).alias("part"))
    return shards.join(asked, ["dims", "group", "part"])


def nearest(vectors: DataFrame, wanted: Column, k: int = 10, broadcast_blocks: int = BROADCAST_BLOCKS) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row for which ``wanted`` holds.

    Components count as floor(1024 x). Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; of equal scores the smaller ``vec_id`` comes
    first. Rows with the query's ``vec_id`` are no candidates; other repeated
    rows each take a rank. Rows with a null id or vector, or a component that
    is null, not finite or so large that a score could exceed 64 bits (for 64
    components beyond 262,144), take no part, and vectors only meet those of their
    own length. Other columns are not used.
    """
    queries = stored(_blocks(vectors.where(wanted).select("vec_id", "embedding").dropDuplicates(["vec_id"]), QUERY_VECTORS), "queries")
    asked = queries.select("dims", F.col("block").alias("asked"), F.col("ids").alias("asked_ids"), F.col("vectors").alias("asked_vectors"))
    pairs = _met(_blocks(vectors, SHARD_VECTORS), asked, broadcast_blocks)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least: dict[int, list] = {}
        at, tree = None, None
        for batch in batches:
            for dims, block, ids, rows, asked, asked_ids, asked_rows in zip(*batch.columns):
                if (dims, block) != at:
                    at = dims, block
                    tree = Tree(np.frombuffer(ids.as_buffer(), np.int64), np.frombuffer(rows.as_buffer(), np.int64).reshape(-1, dims.as_py()))
                own = np.frombuffer(asked_ids.as_buffer(), np.int64)
                questions = np.frombuffer(asked_rows.as_buffer(), np.int64).reshape(len(own), -1)
                bounds = tree.bounds(questions)
                if len(least) > 256:  # the scores only save work
                    least.clear()
                known = least.setdefault(asked.as_py(), [None] * len(own))
                found = []
                for number, query_id in enumerate(own.tolist()):
                    scores, near = tree.search(questions[number], query_id, bounds[number], k, known[number])
                    if len(scores) == k:
                        known[number] = int(scores[-1])
                    found.append((np.full(len(scores), query_id), near, scores))
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*found)], names=["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = pairs.select("dims", "block", "ids", "vectors", "asked", "asked_ids", "asked_vectors").mapInArrow(search, "query_id long, vec_id long, score long")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return nearest(table(spark, tables, "embeddings"), F.col("vec_id") % 100 == 0)
