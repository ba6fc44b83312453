"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagelake.session import new_work_dir

#: Rows of a few numbers each that are broadcast at most; about 50 MB in memory.
BROADCAST_ROWS = 1 << 20
#: Most bytes of texts that reach an Arrow task at once; one longer text comes alone.
BATCH_BYTES = 4 << 20


def texts_of(docs: DataFrame, *columns: str) -> DataFrame:
    """The given columns, for a task that reads whole texts.

    Spark would send 10,000 texts at once, however long. The session's limit on
    the bytes of a batch is set to a few MB, and stays so, as the frame runs later.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return docs.select(*columns)


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to the cluster's shared folder and read it back.

    Later steps start from the files, so they neither repeat the work before
    them nor depend on the executors that did it.
    """
    path = new_work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def small(frame: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored frame for broadcasting if it is short; else leave the join to a shuffle."""
    return F.broadcast(frame) if frame.limit(rows + 1).count() <= rows else frame


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """One table for every run of rows with the same value in the first column."""
    value, waiting = None, []
    for batch in batches:
        start = 0
        for end in pc.run_end_encode(batch.column(0)).run_ends.to_pylist() if batch.num_rows else ():
            own = batch.column(0)[start].as_py()
            if own != value and waiting:
                yield pa.Table.from_batches(waiting)
                waiting = []
            value = own
            waiting.append(batch.slice(start, end - start))
            start = end
    if waiting:
        yield pa.Table.from_batches(waiting)


def by_chunk(rows: DataFrame, total: Callable[[pa.Table, pa.Table], pa.RecordBatch], schema: T.StructType) -> DataFrame:
    """Bring back together what a corpus-wide count found on each chunk of documents.

    ``rows`` starts with ``chunk`` and ``place``. For every chunk, ``total`` gets
    the rows of its documents and those without a place, which hold results.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in runs(batches):
            documents = pc.is_valid(chunk.column(1))
            yield total(chunk.filter(documents), chunk.filter(pc.invert(documents)))

    return rows.repartition("chunk").sortWithinPartitions("chunk").mapInArrow(gather, schema)
