"""Prepare a training corpus: language, near copies, benchmark leaks, source mix, shards.

Each stage takes ``(spark, docs, base)`` and returns the documents it keeps, with their
columns, whatever their names; ``base`` is the folder that holds the tables.  Between
stages the documents are written to the shared folder and read again, so a lost executor
costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.llm import decontamination, jobs, language, mixing, sharding, simhash, tables
from streamtables.sources.tables import read_table

SHARDS = 24


def _plain_names(docs: DataFrame) -> tuple[DataFrame, dict[str, str], list[Column]]:
    """``docs`` with numbered column names, which no working column has; the new name of each
    column; and the columns under their own names again."""
    names = {name: f"column_{k}" for k, name in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names, [F.col(short).alias(name) for name, short in names.items()]


def known_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep documents whose language is told with certainty, and set ``lang`` to it.

    Texts without a letter and texts that two languages explain equally well go.  If no
    document has a label, nothing can be learned and all documents stay.
    """
    learned = language.learn_dictionaries(docs)
    if not learned:
        return docs
    plain, names, columns = _plain_names(docs)
    found = language.identify(plain, learned, names["text"]).filter(language.accepted())
    return found.withColumn(names["lang"], F.col("lang_pred")).select(columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    plain, names, columns = _plain_names(docs)
    marked = simhash.add_fingerprint(plain, names["text"], shingle=3).withColumn("row_number", F.monotonically_increasing_id())
    placed = tables.store(marked, "marked-documents").withColumn("place", F.struct(names["doc_id"], "row_number"))
    found = simhash.near_copies(placed, key="place", max_bits=3)
    return found.filter(F.col("place").eqNullSafe(F.col("component_id"))).select(columns)


def without_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold a passage of ten words or more from the benchmark."""
    plain, names, columns = _plain_names(docs)
    found = decontamination.find_leaks(plain, read_table(spark, base, "benchmark"), names["text"], length=10)
    return found.filter("n_hit = 0").select(columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Mix sources to weights 1, 2, 3, repeating; documents stand in the result as often as taken."""
    return mixing.mix(docs, jobs.n_words(docs["text"]), weight=F.col("rank") % 3 + 1)


def sharded(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Deal the documents into shards of near equal bytes; adds the shard and the place in it."""
    return sharding.shard(docs, "text", "doc_id", SHARDS, sharding.document_dims(docs))


STAGES = [
    ("language", known_language),
    ("near copies", one_of_near_copies),
    ("benchmark leaks", without_leaks),
    ("source mix", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents under ``base``."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = tables.store(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
