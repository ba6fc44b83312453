"""Finding documents with identical texts through an extendible-hash index.

Every text has a 64-bit key. Keys are dealt to buckets by their leading bits: a
directory starts with one bucket, and while a bucket is overfull the directory
doubles and the bucket splits in two. The index holds the texts whose keys occur
again, one entry for each different text, in files of the cluster's shared
folder. An owner task works through each bucket in order of its keys. Different
texts with the same key are told apart by their bytes and chained behind one
another.

Copies are counted in the tasks that read them, so only one row per task and text
travels, however many copies there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pagelake.llm.tables import BROADCAST_ROWS, small, stored
from pagelake.sources.tables import table

BUCKET_KEYS = 1 << 12
#: The directory doubles at most so often; it never has more entries than two to this power.
MOST_DOUBLINGS = 16


def directory(keys: DataFrame, capacity: int = BUCKET_KEYS) -> DataFrame:
    """The bucket of every value of the keys' first bits (``slot``), after all splits.

    A bucket at depth d holds the keys that agree in their first d bits. Its
    number is these bits behind a leading 1. It has the least depth at which it
    holds at most ``capacity`` keys, or the greatest depth there is.
    """
    slots = keys.groupBy(_slot(F.col("key")).alias("slot")).agg(F.count("*").alias("keys"))
    depths = slots.select("slot", "keys", F.explode(F.sequence(F.lit(0), F.lit(MOST_DOUBLINGS))).alias("depth"))
    number = F.expr(f"shiftleft(1L, depth) + shiftright(slot, {MOST_DOUBLINGS} - depth)")
    filled = depths.withColumn("bucket", number).withColumn("filled", F.sum("keys").over(Window.partitionBy("bucket")))
    fits = (F.col("filled") <= capacity) | (F.col("depth") == MOST_DOUBLINGS)
    return filled.where(fits).groupBy("slot").agg(F.min("bucket").alias("bucket"))


def _slot(key: Column) -> Column:
    return F.shiftrightunsigned(key, 64 - MOST_DOUBLINGS)


def text_index(texts: DataFrame, capacity: int = BUCKET_KEYS) -> DataFrame:
    """Write the index of ``texts`` (``doc_id``, ``key``, ``text``) and return it.

    One row per different text: ``bucket``, ``key``, ``link`` (its place in the
    chain of texts with this key, from 1), ``text_sha256``, ``keep_id`` (the
    greatest ``doc_id``) and ``group_size``.
    """
    different = stored(texts.groupBy("key", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "texts")
    buckets = F.broadcast(directory(different.select("key"), capacity))
    owned = different.withColumn("slot", _slot(F.col("key"))).join(buckets, "slot").repartition("bucket")
    chained = owned.withColumn("link", F.row_number().over(Window.partitionBy("bucket", "key").orderBy("text")))
    return stored(chained.select("bucket", "key", "link", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"), "index")


def copies(docs: DataFrame, key: Column | None = None, capacity: int = BUCKET_KEYS) -> DataFrame:
    """For every row of ``docs`` the document that stays of those with the same text.

    Returns ``doc_id``, ``keep_id`` (the greatest ``doc_id`` with this text),
    ``group_size`` (rows with this text), ``kept`` and ``text_sha256``. Texts are
    equal if all their bytes are; a null text counts as empty. Rows that repeat
    both id and text are marked alike. A null ``doc_id`` stays only if all rows of
    its text have none. Other columns are not used. ``key`` is a long made from
    the column ``text``, by default its hash.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text") if key is None else key)
    entries = stored(keyed.select("doc_id", "key", F.sha2("text", 256).alias("text_sha256")), "entries")
    again = stored(entries.groupBy("key").count().where("count > 1").select("key"), "keys")
    index = text_index(keyed.join(small(again), "key", "left_semi"), capacity)
    groups = small(index.select("key", "text_sha256", "keep_id", "group_size"), BROADCAST_ROWS // 4)
    found = entries.join(groups, ["key", "text_sha256"], "left")
    single = F.col("group_size").isNull()
    keep_id = F.when(single, F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256",
    )


def identical_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents have the same text, and which one of them stays."""
    return copies(table(spark, tables, "documents"))
