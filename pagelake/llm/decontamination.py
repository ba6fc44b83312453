"""Finding benchmark passages in training documents by winnowing.

A text's fingerprint for each window of consecutive words is the smallest hash
of the shorter word runs inside it. Neighbouring windows mostly share their
minimum, and two texts that share a window share its fingerprint, so comparing
fingerprints misses no common span as long as a window. Documents drop all
fingerprints that no benchmark item has while they are tokenised; what is left
is extended to the full window, joined with the benchmark's windows, and merged
into spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagelake.llm.tables import small, stored
from pagelake.llm.text import ALNUM_WORDS, blocks, gram_hashes, prefix_codes, ranges_to_index, span_hashes, word_hashes
from pagelake.sources.tables import table

WINDOW_WORDS = 10
RUN_WORDS = 5
#: Fingerprints are looked up by their leading bits in a table of this fixed size.
SLOT_BITS = 24
_SHIFT = np.uint64(64 - SLOT_BITS)


def _fingerprints(words: np.ndarray, window: int, run: int) -> np.ndarray:
    """The smallest run hash of every window, also of windows across documents."""
    runs = gram_hashes(words, run)
    count = max(0, len(words) - window + 1)
    least = runs[:count].copy()
    for shift in range(1, window - run + 1):
        np.minimum(least, runs[shift : shift + count], out=least)
    return least


def _whole_windows(ranges: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Document number and first word of all windows that lie inside one document."""
    counts = np.maximum(0, np.diff(ranges) - window + 1)
    return np.repeat(np.arange(len(counts)), counts), ranges_to_index(ranges[:-1], counts)


def benchmark_windows(items: DataFrame, window: int = WINDOW_WORDS, run: int = RUN_WORDS) -> DataFrame:
    """Every window of every item: ``item``, ``words`` in it, ``code`` of its text, ``fingerprint``.

    An item shorter than a window is one window of its own length, whose
    fingerprint is its code. Items without words have no row.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in blocks(batches, "text"):
            words, ranges = word_hashes(data, offsets, ALNUM_WORDS)
            lengths = np.diff(ranges)
            for length in np.unique(np.minimum(lengths, window)).tolist():
                if not length:
                    continue
                own, first = _whole_windows(ranges, length)
                chosen = np.minimum(lengths, window)[own] == length
                own, first = own[chosen], first[chosen]
                codes = gram_hashes(words, length)[first]
                prints = _fingerprints(words, window, run)[first] if length == window else codes
                yield pa.record_batch({
                    "item": batch.column(0).take(pa.array(own)),
                    "words": pa.array(np.full(len(own), length, dtype=np.int32)),
                    "code": pa.array(codes.view(np.int64)),
                    "fingerprint": pa.array(prints.view(np.int64)),
                })

    texts = items.where(F.col("item_id").isNotNull()).select(F.col("item_id").cast("string").alias("item"), "text")
    return texts.mapInArrow(cut, "item string, words int, code long, fingerprint long").distinct()


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, run: int = RUN_WORDS) -> DataFrame:
    """Per document its words, those inside a benchmark window, and the items found.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``items`` (sorted texts of the
    item ids; empty if clean). Null texts have no words. Rows equal in
    ``doc_id`` and text count as one document. Other columns are not used.
    """
    known = stored(benchmark_windows(items, window, run), "benchmark")
    slots = known.select(F.shiftrightunsigned("fingerprint", 64 - SLOT_BITS).alias("slot")).distinct().toArrow()
    seen = np.zeros(1 << SLOT_BITS, dtype=bool)
    seen[slots.column(0).to_numpy()] = True
    lengths = sorted(r["words"] for r in known.select("words").distinct().collect())
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(seen))
    hit = T.StructType([T.StructField("first", T.IntegerType()), T.StructField("words", T.IntegerType()), T.StructField("code", T.LongType())])
    schema = T.StructType([docs.schema["doc_id"], T.StructField("text_code", T.LongType()), T.StructField("n_words", T.LongType()), T.StructField("hits", T.ArrayType(hit))])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.unpackbits(shared.value).view(bool)
        for batch, data, offsets in blocks(batches, "text"):
            words, ranges = word_hashes(data, offsets, ALNUM_WORDS)
            found = []
            for length in lengths:
                codes = _fingerprints(words, window, run) if length == window else gram_hashes(words, length)
                first = np.flatnonzero(seen[codes >> _SHIFT])
                own = np.searchsorted(ranges, first, side="right") - 1
                inside = first + length <= ranges[own + 1]
                first, own = first[inside], own[inside]
                window_words = words[first[:, None] + np.arange(length)]
                exact = gram_hashes_of_rows(window_words)
                found.append((own, first - ranges[own], np.full(len(own), length), exact))
            own, first, size, code = (np.concatenate(c) for c in zip(*found)) if found else [np.zeros(0, np.int64)] * 4
            order = np.argsort(own, kind="stable")
            hits = pa.StructArray.from_arrays(
                [pa.array(first[order], pa.int32()), pa.array(size[order], pa.int32()), pa.array(code[order].view(np.int64))], ["first", "words", "code"]
            )
            edges = np.searchsorted(own[order], np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(span_hashes(prefix_codes(data), offsets[:-1], offsets[1:]).view(np.int64)),
                    pa.array(np.diff(ranges)),
                    pa.ListArray.from_arrays(pa.array(edges, pa.int32()), hits),
                ],
                names=schema.names,
            )

    looked = docs.select("doc_id", "text").mapInArrow(look_up, schema)
    hits = looked.select("doc_id", "text_code", "n_words", F.explode_outer("hits").alias("hit")).select("doc_id", "text_code", "n_words", "hit.*")
    joined = hits.join(small(known.select("item", "words", "code")), ["words", "code"], "left")
    span = F.when(F.col("item").isNotNull(), F.struct("first", (F.col("first") + F.col("words")).alias("end")))
    grouped = joined.groupBy("doc_id", "text_code", "n_words").agg(F.collect_set(span).alias("spans"), F.sort_array(F.collect_set("item")).alias("items"))
    covered = F.aggregate(
        F.sort_array("spans"),
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("total")),
        lambda done, s: F.struct(
            F.greatest(done["end"], s["end"]).alias("end"),
            (done["total"] + F.greatest(F.lit(0), s["end"] - F.greatest(done["end"], s["first"]))).alias("total"),
        ),
        lambda done: done["total"],
    )
    return grouped.select("doc_id", "n_words", covered.alias("n_hit"), "items")


def gram_hashes_of_rows(rows: np.ndarray) -> np.ndarray:
    """The run hash of each row of word hashes, as ``gram_hashes`` gives it."""
    return gram_hashes(rows.reshape(-1), rows.shape[1])[:: rows.shape[1]] if len(rows) else np.zeros(0, dtype=np.uint64)


def clean_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark window, with all their columns."""
    dirty = contamination(docs, items).where("n_hit > 0").select(F.col("doc_id").alias("dirty_id")).distinct()
    dirty = small(stored(dirty, "contaminated"))
    return docs.join(dirty, docs["doc_id"].eqNullSafe(dirty["dirty_id"]), "left_anti")


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents repeat ten consecutive words of a benchmark item, and which items."""
    found = contamination(table(spark, tables, "documents"), table(spark, tables, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
