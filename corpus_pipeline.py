"""From raw documents to packed training sequences, stage by stage.

``STAGES`` lists the stages in order. Each takes (spark, docs, tables) with the
documents its predecessor kept; ``tables`` is the folder of the input tables.
All but the last return the columns of ``documents``. ``run`` applies them to
the whole table and stores every intermediate result in the cluster's shared
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagelake.llm import decontamination, language, near_duplicates, packing, secrets
from pagelake.llm.tables import stored
from pagelake.sources.tables import table


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without letters and those in none of the languages of the corpus."""
    model = language.fit(docs, ~language.held_out())
    found = language.detect(docs, model)
    known = (found["lang_pred"] != language.UNDETERMINED) & (found["lang_known"] >= model.least_known)
    return found.where(known).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that repeat a passage of a benchmark."""
    return decontamination.clean_documents(docs, table(spark, tables, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace credentials in the texts."""
    return secrets.redact(docs)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Tokenise the documents and give their pieces places in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the whole ``documents`` table; returns the places of the packed pieces."""
    docs = table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
