"""Finding and collapsing passages that repeat with a period, such as looping text.

A run is a stretch of words that equal the words one period later, as long as it
can be. It is found by internal pattern matching. Every document is cut into
dyadic blocks: those of 2, 4, 8, ... words at multiples of their length. If a run
is at least two periods long, it holds a block of a suitable length that occurs
again one period later, less than four lengths away. The occurrences of a block
are one interval of the suffix array, and a wavelet tree over this array finds
those in the neighbouring window as successors of the block's own position.
Occurrences that overlap evenly form a progression, whose difference is the only
candidate period; all other distances are candidates of their own. Each candidate
is extended in both directions with the names that prefix doubling gave to all
stretches of 1, 2, 4, ... words, so the runs are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pagelake.llm.tables import texts_of
from pagelake.llm.text import SPACE_WORDS, blocks, mix, prefix_codes, ranges_to_index, span_hashes, word_spans

LEAST_WORDS = 12


class WaveletTree:
    """Answers order queries over any range of a fixed list of non-negative numbers."""

    def __init__(self, values: np.ndarray):
        self.bits = int(values.max(initial=1)).bit_length()
        self.zeros = []  # per bit, from the highest: how many values before each place have a zero there
        for bit in range(self.bits - 1, -1, -1):
            ones = (values >> bit) & 1 == 1
            self.zeros.append(np.concatenate(([0], np.cumsum(~ones))))
            values = np.concatenate([values[~ones], values[ones]])

    def below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values in the places [low, high) are smaller than ``limit``."""
        all_of_them, found = high - low, np.zeros(len(low), dtype=np.int64)
        for bit, zeros in zip(range(self.bits - 1, -1, -1), self.zeros):
            left_low, left_high = zeros[low], zeros[high]
            right = (limit >> bit) & 1 == 1
            found += np.where(right, left_high - left_low, 0)
            low = np.where(right, zeros[-1] + low - left_low, left_low)
            high = np.where(right, zeros[-1] + high - left_high, left_high)
        return np.where(limit >> self.bits > 0, all_of_them, found)

    def ranked(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value with so many smaller ones in the places [low, high)."""
        found = np.zeros(len(low), dtype=np.int64)
        for bit, zeros in zip(range(self.bits - 1, -1, -1), self.zeros):
            left_low, left_high = zeros[low], zeros[high]
            right = rank >= left_high - left_low
            rank = np.where(right, rank - (left_high - left_low), rank)
            found |= right.astype(np.int64) << bit
            low = np.where(right, zeros[-1] + low - left_low, left_low)
            high = np.where(right, zeros[-1] + high - left_high, left_high)
        return found


def _named(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """Sort all suffixes by prefix doubling.

    Returns their order, the names of all stretches of 1, 2, 4, ... symbols
    (equal stretches have equal names), and for each of these lengths the
    positions of stretches that occur again, with the range of the order that
    holds their occurrences.
    """
    size = len(symbols)
    order = np.argsort(symbols)
    again, keys, width = np.arange(size), symbols[order], 1
    names, repeated, rank = [], [], np.zeros(size + 1, dtype=np.int64)
    while True:
        new = np.concatenate(([True], keys[1:] != keys[:-1]))[: len(keys)]
        first = np.flatnonzero(new)
        sizes = np.diff(np.append(first, len(keys)))
        low, counts = np.repeat(again[first], sizes), np.repeat(sizes, sizes)
        rank[order[again]] = low + 1
        names.append(rank[:size].astype(np.int32))
        several = counts > 1
        again, low, counts = again[several], low[several], counts[several]
        rows = order[again]
        repeated.append((rows, low, low + counts))
        if not len(again):
            return order, names, repeated
        keys = (rank[rows] << 32) | rank[np.minimum(rows + width, size)]
        turn = np.argsort(keys)
        order[again], keys, width = rows[turn], keys[turn], 2 * width


def _candidates(tree: WaveletTree, at: np.ndarray, low: np.ndarray, high: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks and the distances at which they occur again in the window behind them."""
    before, upto = tree.below(low, high, at + 1), tree.below(low, high, at + 4 * width - 1)
    found = np.flatnonzero(upto > before)
    at, low, high, before, upto = at[found], low[found], high[found], before[found], upto[found]
    period = tree.ranked(low, high, before) - at
    progression = (2 * period <= width) & (tree.ranked(low, high, upto - 1) == at + (upto - before) * period)
    rest = np.flatnonzero(~progression & (upto - before > 1))
    counts = (upto - before)[rest] - 1
    own = np.repeat(rest, counts)
    others = tree.ranked(low[own], high[own], ranges_to_index(before[rest] + 1, counts)) - at[own]
    return np.concatenate([at, at[own]]), np.concatenate([period, others])


def find_runs(symbols: np.ndarray, starts: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of all runs, in order of start and period.

    ``starts`` are the first symbols of the documents. Each document must end
    with a symbol that occurs only once, and documents must not share symbols.
    Runs have at least ``least`` symbols and two periods; ``least`` is 12 or more.
    """
    order, names, repeated = _named(symbols)
    none = np.zeros(0, dtype=np.int64)
    if len(repeated) < 2 or not len(repeated[1][0]):
        return none, none, none
    places = np.sort(repeated[1][1] + np.arange(len(repeated[1][1])) - np.searchsorted(repeated[1][1], repeated[1][1]))
    tree, found = WaveletTree(order[places]), []
    for level, (rows, low, high) in enumerate(repeated[1:], start=1):
        own_start = starts[np.searchsorted(starts, rows, side="right") - 1]
        block = (rows - own_start) & ((1 << level) - 1) == 0
        low, high = np.searchsorted(places, low[block]), np.searchsorted(places, high[block])
        found.append(_candidates(tree, rows[block], low, high, 1 << level))
    at, period = (np.concatenate(parts) for parts in zip(*found))
    ahead, behind = at.copy(), at.copy()
    for level in range(len(names) - 1, -1, -1):
        name, width = names[level], 1 << level
        ahead += width * (name[ahead] == name[ahead + period])
        back = np.maximum(behind - width, 0)
        behind -= width * ((behind >= width) & (name[back] == name[back + period]))
    start, end = behind, ahead + period
    long = end - start >= np.maximum(least, 2 * period)
    start, end, period = start[long], end[long], period[long]
    # Multiples of a period span the same run.
    turn = np.lexsort((period, end, start))
    start, end, period = start[turn], end[turn], period[turn]
    first = np.concatenate(([True], (start[1:] != start[:-1]) | (end[1:] != end[:-1])))[: len(start)]
    start, end, period = start[first], end[first], period[first]
    turn = np.lexsort((period, start))
    return start[turn], end[turn], period[turn]


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def collapse_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """The periodic runs of every text, and the text with one period of each.

    ``docs`` has ``doc_id`` and ``text``; other columns are not used. Each row
    gives one with ``doc_id``, ``runs`` (``start`` as a word number from 0,
    ``length`` and ``period`` in words, in order of start and period) and
    ``collapsed``: the words that no run contains after its first period, joined
    by single spaces. Words are what white space separates; their case counts.
    Null and empty texts have no runs and collapse to an empty text. Rows with the
    same ``doc_id`` are separate texts.
    """
    runs = T.ArrayType(T.StructType([T.StructField(f.name, T.LongType()) for f in _RUNS.value_type]))
    schema = T.StructType([docs.schema["doc_id"], T.StructField("runs", runs), T.StructField("collapsed", T.StringType())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in blocks(batches, "text"):
            first, last, ranges = word_spans(data, offsets, SPACE_WORDS)
            own = np.repeat(np.arange(batch.num_rows), np.diff(ranges))
            hashes = span_hashes(prefix_codes(data), first, last)
            marks = mix(np.arange(1, batch.num_rows + 1, dtype=np.uint64) << np.uint64(32))
            # One symbol per word and document, and one for the end of each document.
            symbols = np.insert(mix(hashes + marks[own]), ranges[1:], marks)
            starts = ranges[:-1] + np.arange(batch.num_rows)
            start, end, period = find_runs(symbols, starts, least)
            document = np.searchsorted(starts, start, side="right") - 1
            cuts = np.searchsorted(document, np.arange(batch.num_rows + 1))
            dropped = np.zeros(len(symbols) + 1, dtype=np.int64)
            np.add.at(dropped, start + period, 1)
            np.add.at(dropped, end, -1)
            kept = np.delete(np.cumsum(dropped)[:-1] == 0, ranges[1:] + np.arange(batch.num_rows))
            texts = _joined_words(data, first[kept], last[kept], own[kept], batch.num_rows)
            values = pa.StructArray.from_arrays([pa.array(start - starts[document]), pa.array(end - start), pa.array(period)], fields=list(_RUNS.value_type))
            found = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), values).cast(_RUNS)
            yield pa.RecordBatch.from_arrays([batch.column(0), found, texts], names=schema.names)

    return texts_of(docs, "doc_id", "text").mapInArrow(collapse, schema)


def _joined_words(data: np.ndarray, first: np.ndarray, last: np.ndarray, own: np.ndarray, count: int) -> pa.Array:
    """Each document's words [first, last), joined by single spaces."""
    spaced = np.ones(len(own), dtype=np.int64)  # the last word of a document has no space behind it
    spaced[np.flatnonzero(np.append(own[1:] != own[:-1], True)[: len(own)])] = 0
    sizes = last - first + spaced
    out = np.append(data, np.uint8(0x20))[ranges_to_index(first, sizes)]
    ends = np.cumsum(sizes)
    out[ends[spaced == 1] - 1] = 0x20
    offsets = np.concatenate(([0], ends))[np.searchsorted(own, np.arange(count + 1))]
    return pa.Array.from_buffers(pa.large_string(), count, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out)]).cast(pa.string())
