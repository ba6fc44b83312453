"""Packing tokenised documents into training sequences.

Documents are tokenised on the executors; only piece lengths travel on. Each
packing task takes an even share of the pieces, longest first, and places every
piece into the fullest open sequence that still has room (best fit). The open
sequences are found through a bit set with one bit per amount of free space, so
a placement costs a few machine words whatever their number. When more than the
allowed number are open, the fullest one closes.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagelake.llm.tables import stored, texts_of
from pagelake.llm.text import _LOWER, SPACE_WORDS, blocks, prefix_codes, ranges_to_index, span_hashes, word_spans
from pagelake.sources.tables import table

SEQUENCE_TOKENS = 4096
END_ID = 1
OPEN_SEQUENCES = 16_384
PIECES_PER_TASK = 25_000

#: Kinds of bytes between which this tokenizer never joins characters: letters,
#: marks and digits of ASCII. Kind 0 may belong with its neighbours.
_KINDS = np.zeros(256, dtype=np.uint8)
_KINDS[0x21:0x7F] = 2
_KINDS[[ord("'"), ord("|")]] = 0
_KINDS[ord("0") : ord("9") + 1] = 3
_KINDS[ord("A") : ord("Z") + 1] = _KINDS[ord("a") : ord("z") + 1] = 1


class WordTokenizer:
    """Token ids of whole texts, each distinct word being tokenised once.

    For tokenizers that drop white space, lower-case, and keep ASCII letters,
    digits and other marks apart (except after an apostrophe), a text's ids are
    those of its words in order. Words are looked up by a 64-bit hash; the
    table restarts when it holds ``most`` words, which bounds its memory.
    """

    def __init__(self, path: str, most: int = 1_500_000):
        # Tasks already run side by side; threads of their own would only cost memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.most = Tokenizer.from_file(path), most
        self.clear()

    def clear(self) -> None:
        self.words = np.zeros(0, dtype=np.uint64)
        self.starts, self.lengths = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _learn(self, words: np.ndarray, texts: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        starts = len(self.ids) + np.cumsum(lengths) - lengths
        self.ids = np.concatenate([self.ids, np.fromiter((i for ids in found for i in ids), dtype=np.uint32, count=int(lengths.sum()))])
        places = np.searchsorted(self.words, words)
        self.words = np.insert(self.words, places, words)
        self.starts, self.lengths = np.insert(self.starts, places, starts), np.insert(self.lengths, places, lengths)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block, and the offset of each text in them."""
        raw = data.tobytes()
        if b"<|" not in raw:  # only the names of special tokens depend on case
            data = _LOWER[data]
        kinds = _KINDS[data]
        cut = np.zeros(len(data), dtype=bool)
        cut[1:] = (kinds[1:] > 0) & (kinds[:-1] > 0) & ((kinds[1:] != kinds[:-1]) | (kinds[1:] == 3))
        starts, ends, _ = word_spans(data, offsets, SPACE_WORDS)
        cuts = np.flatnonzero(cut)
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
        # A cut at a document boundary is a word's start already.
        keep = starts < ends
        starts, ends = starts[keep], ends[keep]
        hashes = span_hashes(prefix_codes(data), starts, ends)
        distinct, first, number = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.words) + len(distinct) > self.most:
            self.clear()
        at = np.searchsorted(self.words, distinct)
        new = np.ones(len(distinct), dtype=bool)
        inside = at < len(self.words)
        new[inside] = self.words[at[inside]] != distinct[inside]
        if new.any():
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist())
            self._learn(distinct[new], [raw[a:b].decode("utf-8", "replace") for a, b in spans])
            at = np.searchsorted(self.words, distinct)
        lengths = self.lengths[at][number]
        ids = self.ids[ranges_to_index(self.starts[at][number], lengths)]
        return ids, np.concatenate(([0], np.cumsum(lengths)))[np.searchsorted(starts, offsets)]


_PIECES = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("piece", T.IntegerType()),
    T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("ids_crc32", T.LongType()),
])
_IDS = T.StructField("ids", T.ArrayType(T.IntegerType()))


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """The pieces every document is cut into: its ids, then ``end_id``, ``size`` at a time.

    A null text counts as empty and gives one piece holding ``end_id``. Rows
    with the same ``doc_id`` are separate documents. ``with_ids`` adds the ids.
    """
    schema = T.StructType(_PIECES.fields + [_IDS] * with_ids)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer(tokenizer)
        for batch, data, offsets in blocks(batches, "text"):
            ids, edges = words.encode(data, offsets)
            rows: list[list] = [[] for _ in schema.fields]
            for doc_id, a, b in zip(batch.column(0).to_pylist(), edges[:-1].tolist(), edges[1:].tolist()):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                for start in range(0, len(own), size):
                    part = own[start : start + size]
                    row = (doc_id, start // size, start, len(part), zlib.crc32(part), part)
                    for column, value in zip(rows, row):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(r, t) for r, t in zip(rows, _ARROW)], names=schema.names)

    return texts_of(docs, "doc_id", "text").mapInArrow(cut, schema)


_ARROW = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]


class OpenSequences:
    """A bounded number of sequences that still have room, by their free space."""

    def __init__(self, size: int, most: int):
        self.size, self.most = size, most
        self.free, self.by_free, self.count, self.opened = 0, [[] for _ in range(size + 1)], 0, 0

    def place(self, length: int) -> tuple[int, int]:
        """Put a piece into the fullest sequence with room, or a new one: (sequence, offset)."""
        fitting = self.free >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            room, sequence = self.size, self.opened
            self.opened += 1
        left = room - length
        if left:
            self.by_free[left].append(sequence)
            self.free |= 1 << left
            self.count += 1
            if self.count > self.most:
                self._take((self.free & -self.free).bit_length() - 1)
        return sequence, self.size - room

    def _take(self, room: int) -> int:
        sequence = self.by_free[room].pop()
        self.count -= 1
        if not self.by_free[room]:
            self.free &= ~(1 << room)
        return sequence


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES, per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Place pieces (``doc_id``, ``piece``, ``length`` of 1 to ``size``, more) into sequences.

    Adds ``sequence_id`` and ``offset``; the pieces of a sequence fill it from
    0 without gaps. The number of packing tasks follows the number of pieces,
    so no task grows with the corpus; each leaves at most a few sequences with
    room to spare. An empty table gives an empty result.
    """
    tasks = max(1, -(-pieces.count() // per_task))
    schema = T.StructType(pieces.schema.fields + [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    column = pieces.columns.index("length")

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, open_ones = TaskContext.get().partitionId(), OpenSequences(size, open_sequences)
        for batch in batches:
            places = np.array([open_ones.place(n) for n in batch.column(column).to_pylist()], dtype=np.int64).reshape(-1, 2)
            columns = [*batch.columns, pa.array(places[:, 0] + (task << 40)), pa.array(places[:, 1])]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    even = pieces.repartition(tasks, F.xxhash64("doc_id", "piece"))
    return even.sortWithinPartitions(F.desc("length"), "doc_id", "piece").mapInArrow(place, schema)


def packed_documents(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Where each document's pieces lie in sequences of at most 4096 tokens."""
    return pack_documents(table(spark, tables, "documents"), tokenizer)


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenise and pack ``docs``; the tokenizer defaults to the word BPE file in TOKENIZER_DIR."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(stored(token_pieces(docs, path), "pieces"))
