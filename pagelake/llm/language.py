"""Language identification with a string kernel.

Two texts are similar when they contain the same character n-grams (a blended
spectrum kernel on presence, normalised to 1 for equal sets). The kernel is
approximated from a few landmark texts (Nyström), and one ridge regression per
language is solved in that space. Both steps are linear in a text's n-gram
presence vector, so the landmark and regression matrices are multiplied once
into one weight row per n-gram; scoring a batch is its presence matrix times
these weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from pagelake.llm.tables import texts_of
from pagelake.llm.text import blocks
from pagelake.sources.tables import table

UNDETERMINED = "und"
ORDERS = (2, 3, 4)
SLOT_BITS = 18
_SLOTS = 1 << SLOT_BITS
_FOLD = np.full(256, ord(" "), dtype=np.uint8)
_FOLD[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[0x80:] = np.arange(0x80, 0x100)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # one row per n-gram slot, one column per language
    known: np.ndarray  # whether a landmark has the slot's n-grams
    least_known: float  # texts with a smaller share of known n-grams are in none of the languages


def _presence(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """The slots of the n-grams each text contains; everything but letters is one space."""
    folded = _FOLD[data]
    space = folded == ord(" ")
    keep = ~space
    keep[1:] |= ~space[:-1]
    folded = folded[keep].astype(np.uint32)
    edges = np.concatenate(([0], np.cumsum(keep)))[offsets]
    codes, rows = folded.copy(), []
    for order in range(2, max(ORDERS) + 1):
        codes = codes[:-1] | (folded[order - 1 :] << np.uint32(8 * (order - 1)))
        if order in ORDERS:
            rows.append(((codes + np.uint32(order)) * np.uint32(2654435761)) >> np.uint32(32 - SLOT_BITS))
    present = np.zeros(_SLOTS, dtype=bool)
    for start, end in zip(edges[:-1], edges[1:]):
        for order, slots in zip(ORDERS, rows):
            present[slots[start : max(start, end - order + 1)]] = True
        found = np.flatnonzero(present)
        present[found] = False
        yield found


def _text_slots(column: pa.Array) -> Iterator[np.ndarray]:
    """The slots of every text of a column, in lower case."""
    lowered = pa.record_batch({"text": pc.utf8_lower(column.cast(pa.large_string()))})
    return (slots for _, data, offsets in blocks([lowered], "text") for slots in _presence(data, offsets))


def train(found: list[np.ndarray], languages: list[str], landmarks: int = 256, ridge: float = 0.1) -> LanguageModel:
    """Fit on the n-gram slots of labelled texts; every k-th text is a landmark, so all languages have some."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((_SLOTS, 0), dtype=np.float32), np.zeros(_SLOTS, dtype=bool), 0.0)
    order = np.argsort(languages, kind="stable")
    found = [found[i] for i in order]
    places = np.linspace(0, len(found) - 1, min(landmarks, len(found))).astype(int)
    holders = np.bincount(np.concatenate([found[i] for i in places]), minlength=_SLOTS)
    known = np.flatnonzero(holders)
    column = np.full(_SLOTS, len(known))
    column[known] = np.arange(len(known))
    chosen = np.zeros((len(known) + 1, len(places)))
    for number, place in enumerate(places):
        chosen[column[found[place]], number] = 1 / np.sqrt(max(1, len(found[place])))
    kernel = np.array([chosen[column[slots]].sum(axis=0) / np.sqrt(max(1, len(slots))) for slots in found])
    values, vectors = np.linalg.eigh(kernel[places])
    good = values > 1e-6 * max(values.max(), 1e-12)
    whiten = vectors[:, good] / np.sqrt(values[good])
    space = kernel @ whiten
    wanted = np.where(np.array(languages)[order][:, None] == np.array(names)[None, :], 1.0, -1.0)
    balance = 1 / (wanted > 0).sum(axis=0)[np.argmax(wanted, axis=1)]
    balance *= len(found) / balance.sum()
    normal = space.T @ (space * balance[:, None]) + ridge * np.eye(space.shape[1])
    solved = np.linalg.solve(normal, space.T @ (wanted * balance[:, None]))
    weights = np.zeros((_SLOTS, len(names)), dtype=np.float32)
    weights[known] = (chosen @ (whiten @ solved))[:-1]
    return LanguageModel(names, weights, holders > 0, _least_known(found, set(places.tolist()), holders))


def _least_known(found: list[np.ndarray], landmarks: set[int], holders: np.ndarray) -> float:
    """The share of known n-grams halfway between foreign texts and nearly all labelled ones.

    Each text is held against the landmarks other than itself. A foreign text
    knows a slot only by chance.
    """
    shares = [np.mean(holders[slots] > (number in landmarks)) for number, slots in enumerate(found) if len(slots)]
    return float(np.mean(holders > 0) + np.quantile(shares, 0.01)) / 2 if shares else 0.0


def fit(docs: DataFrame, usable: Column, per_language: int = 400, most: int = 20_000) -> LanguageModel:
    """Train on a bounded sample of the labelled rows for which ``usable`` holds.

    The sample has up to ``per_language`` rows of each ``lang`` value and
    ``most`` rows in all, picked by a hash of ``doc_id``. Their whole texts are
    reduced to n-gram slots where they lie, at most a quarter million numbers
    each. Rows without text or label are not used; ties between rows with the same
    ``doc_id`` go by label, then by slots.
    """
    place = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    labelled = docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull())
    picked = labelled.select("doc_id", "lang").withColumn("place", F.row_number().over(place)).where(F.col("place") <= per_language)
    picked = picked.orderBy("place", "lang").limit(most).select("doc_id").distinct()
    chosen = labelled.select("doc_id", "lang", "text").join(F.broadcast(picked), "doc_id")

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, _ in blocks(batches, "text"):
            slots = [found.astype(np.int32).tobytes() for found in _text_slots(batch.column(2))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(slots, pa.binary())], names=["doc_id", "lang", "slots"])

    schema = T.StructType([docs.schema["doc_id"], docs.schema["lang"], T.StructField("slots", T.BinaryType())])
    rows = chosen.mapInArrow(reduce, schema).orderBy("doc_id", "lang", "slots").limit(most).collect()
    return train([np.frombuffer(r["slots"], np.int32) for r in rows], [r["lang"] for r in rows])


def detect(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_known`` (0 to 1) to every row, from its whole text.

    ``lang_known`` is the share of the text's n-grams that the model knows.
    A text that is null or has no letter, or any text when the model knows no
    language, gets ``und`` and score 0. Columns of these names are replaced;
    all others are kept, and repeated rows stay repeated.
    """
    docs = docs.drop("lang_pred", "lang_score", "lang_known")
    schema = T.StructType(docs.schema.fields + [T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType()), T.StructField("lang_known", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    lettered = docs.withColumn("lang_pred", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights, in_landmarks = shared.value.languages, shared.value.weights, shared.value.known
        for batch, _, _ in blocks(batches, "text"):
            scores, shares = np.zeros((batch.num_rows, max(1, len(languages)))), np.zeros(batch.num_rows)
            for row, slots in enumerate(_text_slots(batch.column(batch.schema.get_field_index("text")))):
                if languages and len(slots):
                    scores[row] = weights[slots].sum(axis=0) / np.sqrt(len(slots))
                    shares[row] = in_landmarks[slots].mean()
            known = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False) & bool(languages)
            names = np.array(languages or [UNDETERMINED], dtype=object)[scores.argmax(axis=1)]
            names[~known] = UNDETERMINED
            sure = np.where(known, np.clip((scores.max(axis=1) + 1) / 2, 0, 1), 0.0)
            columns = batch.columns[:-1] + [pa.array(names, pa.string()), pa.array(sure), pa.array(shares)]
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in schema.fields])

    return texts_of(lettered, "*").mapInArrow(score, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of the documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that are not held out."""
    docs = table(spark, tables, "documents").select("doc_id", "text", "lang")
    found = detect(docs.select("doc_id", "text"), fit(docs, ~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
