"""Text quality by co-training two classifiers on different views of a document.

One classifier sees only the content: how often short runs of character kinds
occur, and how varied the words are. The other sees only what is known about
the page: source, language and length. Starting from a sample of the labelled
documents, each round lets both score the whole corpus, and either labels the
documents it is surest of for the other. Both are then calibrated on labelled
rows that neither learned from, and their log-odds are combined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagelake.llm.tables import texts_of
from pagelake.llm.text import SPACE_WORDS, blocks, mix, word_hashes
from pagelake.sources.tables import table

CONTENT_SLOTS = 512
PAGE_SLOTS = 128
#: Log-odds from which a view may label a document for the other.
SURE = 2.0

#: Kinds of bytes: white space, small and capital letters, digits, beyond ASCII, and each mark by itself.
_KINDS = np.arange(256, dtype=np.uint32)
_KINDS[:33] = 0
_KINDS[ord("0") : ord("9") + 1] = 1
_KINDS[ord("A") : ord("Z") + 1] = 2
_KINDS[ord("a") : ord("z") + 1] = 3
_KINDS[0x80:] = 4


def content_view(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of features per text, from all of its bytes."""
    kinds = _KINDS[data]
    runs = np.zeros(len(data), dtype=np.uint32)
    if len(data) > 2:
        runs[:-2] = ((kinds[:-2] * 66049 + kinds[1:-1] * 257 + kinds[2:] + 1) * np.uint32(2654435761)) >> np.uint32(23)
    words, ranges = word_hashes(data, offsets, SPACE_WORDS)
    rows = np.zeros((len(offsets) - 1, CONTENT_SLOTS + 2), dtype=np.float32)
    for row, start, end, a, b in zip(rows, offsets[:-1].tolist(), offsets[1:].tolist(), ranges[:-1].tolist(), ranges[1:].tolist()):
        if end - start > 2:
            row[:CONTENT_SLOTS] = np.sqrt(np.bincount(runs[start : end - 2], minlength=CONTENT_SLOTS) / (end - start - 2))
        if b > a:
            own = np.sort(words[a:b])
            row[-2] = np.log((1 + np.count_nonzero(own[1:] != own[:-1])) / (b - a)) / 4
        row[-1] = 1
    return rows


def page_view(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Features from hashes of source and language (two columns) and the length of the text."""
    rows = np.zeros((len(codes), PAGE_SLOTS + 1), dtype=np.float32)
    at = np.arange(len(codes))
    for column in codes.T:
        rows[at, (mix(column.view(np.uint64)) % np.uint64(PAGE_SLOTS - 16)).astype(int)] = 1
    rows[at, PAGE_SLOTS - 16 + np.minimum(15, np.log2(lengths + 1)).astype(int)] = 1
    rows[:, -1] = 1
    return rows


def logistic(rows: np.ndarray, labels: np.ndarray, ridge: float) -> np.ndarray:
    """Weights of a logistic regression with both labels counting equally, by Newton's method."""
    rows = rows.astype(np.float64)
    share = np.where(labels, 0.5 / max(1, labels.sum()), 0.5 / max(1, (~labels).sum())) * len(labels)
    weights = np.zeros(rows.shape[1])
    for _ in range(12):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (share * (chance - labels)) + ridge * weights
        bend = (rows * (share * chance * (1 - chance) + 1e-9)[:, None]).T @ rows + ridge * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


@dataclass(frozen=True)
class QualityModel:
    content: np.ndarray
    page: np.ndarray
    combine: np.ndarray  # weights of the two log-odds and a constant

    def score(self, content: np.ndarray, page: np.ndarray) -> np.ndarray:
        odds = np.stack([np.clip(content @ self.content, -30, 30), np.clip(page @ self.page, -30, 30), np.ones(len(content))], axis=1)
        return 1 / (1 + np.exp(-np.clip(odds @ self.combine, -30, 30)))


def _rows(docs: DataFrame) -> DataFrame:
    """What both views are made from; ``text_key`` is the same for equal texts."""
    return texts_of(docs.withColumns({
        "text_key": F.xxhash64("text"), "source_code": F.xxhash64(F.lit(1), "source"), "lang_code": F.xxhash64(F.lit(2), "lang")
    }), "doc_id", "label", "text", "text_key", "source_code", "lang_code")


def _views(batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes = np.stack([batch.column(i).to_numpy() for i in (4, 5)], axis=1)
    return content_view(data, offsets), page_view(codes, np.diff(offsets))


def _sampled(docs: DataFrame) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Views, labels and text keys of the given few documents."""

    def view(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in blocks(batches, "text"):
            found = [pa.array([row.tobytes() for row in rows], pa.binary()) for rows in _views(batch, data, offsets)]
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(3), *found], names=["label", "text_key", "content", "page"])

    rows = _rows(docs).mapInArrow(view, "label int, text_key long, content binary, page binary").collect()
    rows.sort(key=lambda r: (r["text_key"], r["page"], r["label"]))
    return _unpacked(rows), np.array([r["label"] for r in rows], dtype=int), np.array([r["text_key"] for r in rows], dtype=np.int64)


def _unpacked(rows: list) -> list[np.ndarray]:
    return [np.array([np.frombuffer(r[n], np.float32) for r in rows]).reshape(len(rows), size) for n, size in (("content", CONTENT_SLOTS + 2), ("page", PAGE_SLOTS + 1))]


def surest(docs: DataFrame, weights: list[np.ndarray], taken: list[np.ndarray], wanted: tuple[int, int]) -> DataFrame:
    """The documents of the whole corpus that either view is surest of.

    Gives ``teacher`` (0 content, 1 page), ``label``, ``odds``, ``text_key`` and both
    views; at most ``wanted`` rows for each teacher and label (poor, good). Equal
    texts count once, and those in ``taken`` (one array per teacher) not at all.
    Each task passes on its own surest rows only.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple[int, int], list[tuple]] = {(t, y): [] for t in (0, 1) for y in (0, 1)}
        for batch, data, offsets in blocks(batches, "text"):
            views, keys = _views(batch, data, offsets), batch.column(3).to_numpy()
            for (teacher, label), rows in best.items():
                odds = (views[teacher] @ weights[teacher]) * (1 if label else -1)
                full = len(rows) == wanted[label]
                may = np.flatnonzero((odds > SURE) & (odds >= (rows[-1][0] if full and rows else SURE)) & ~np.isin(keys, taken[teacher]))
                may = may[np.lexsort((keys[may], -odds[may]))]
                may = may[np.sort(np.unique(keys[may], return_index=True)[1])][: wanted[label]]
                rows += [(float(odds[i]), int(keys[i]), views[0][i].tobytes(), views[1][i].tobytes()) for i in may]
                rows.sort(key=lambda r: (-r[0], r[1]))
                seen: set[int] = set()
                rows[:] = [r for r in rows if not (r[1] in seen or seen.add(r[1]))][: wanted[label]]
        found = [(teacher, label, *row) for (teacher, label), rows in best.items() for row in rows]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["teacher", "label", "odds", "text_key", "content", "page"])

    rows = _rows(docs).mapInArrow(choose, "teacher long, label long, odds double, text_key long, content binary, page binary")
    most = F.when(F.col("label") == 1, wanted[1]).otherwise(wanted[0])

    def first(rows: DataFrame, *group, most=most) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("teacher", "label", *group).orderBy(F.desc("odds"), "text_key", "page"))
        return rows.withColumn("place", place).where(F.col("place") <= most).drop("place")

    # Groups of texts come first, so that no task meets the surest rows of all others.
    return first(first(first(rows, "text_key", most=1), F.pmod("text_key", F.lit(64))))


def fit(docs: DataFrame, labels: DataFrame, labelled: int = 4000, rounds: int = 5, taught: int = 40) -> QualityModel:
    """Co-train from at most ``labelled`` documents with a ``quality`` label, picked by a hash of ``doc_id``.

    Every fourth of them is kept for calibration. All other documents count as
    unlabelled. Per round each view hands its ``taught`` surest documents of the
    whole corpus to the other, in the classes' proportion. With too few labels
    of a class, every document scores one half.
    """
    docs = docs.select("doc_id", "text", "source", "lang")
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled)
    views, label, keys = _sampled(docs.join(F.broadcast(chosen), "doc_id"))
    kept = np.arange(len(label)) % 4 == 3
    if min(np.count_nonzero(label[rows] == y) for rows in (kept, ~kept) for y in (0, 1)) < 1:
        return QualityModel(np.zeros(CONTENT_SLOTS + 2), np.zeros(PAGE_SLOTS + 1), np.zeros(3))
    good = round(taught * float(label[~kept].mean()))
    learned = [(view[~kept], label[~kept] == 1) for view in views]
    taken = [keys, keys]
    for turn in range(rounds + 1):
        weights = [logistic(rows, good_ones, ridge) for (rows, good_ones), ridge in zip(learned, (0.5, 5.0))]
        if turn == rounds:
            break
        found = surest(docs.withColumn("label", F.lit(0)), weights, taken, (taught - good, good)).collect()
        for teacher in (0, 1):
            own = sorted((r for r in found if r["teacher"] == teacher), key=lambda r: (r["label"], r["text_key"]))
            if own:
                rows, good_ones = learned[1 - teacher]
                learned[1 - teacher] = np.concatenate([rows, _unpacked(own)[1 - teacher]]), np.append(good_ones, [r["label"] == 1 for r in own])
                taken[teacher] = np.append(taken[teacher], [r["text_key"] for r in own])
    odds = np.stack([np.clip(v[kept] @ w, -30, 30) for v, w in zip(views, weights)] + [np.ones(kept.sum())], axis=1)
    return QualityModel(*weights, logistic(odds, label[kept] == 1, 0.1))


def quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 poor to 1 good) of every row, from its whole text.

    Null texts count as empty, null sources and languages as values of their
    own. Repeated rows stay repeated; other columns are not used.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in blocks(batches, "text"):
            scores = pa.array(shared.value.score(*_views(batch, data, offsets)), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], names=["doc_id", "score"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("score", T.DoubleType())])
    return _rows(docs.select("doc_id", "text", "source", "lang").withColumn("label", F.lit(0))).mapInArrow(score, schema)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document; labels of held-out documents (``held_out``) are not learned from."""
    docs = table(spark, tables, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit(docs, table(spark, tables, "labels").where(~held_out))
    return quality(docs, model).select("doc_id", held_out.alias("held_out"), F.col("score").alias("quality_score"), (F.col("score") >= 0.5).alias("keep"))
