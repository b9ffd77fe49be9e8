"""Streaming forms of the feed jobs: the current table kept by keyed merges, and the
signed changelog appended per micro-batch.

Both sinks write only batch-specific or bucket-specific folders by overwrite, from
data fixed before the write, so a micro-batch replayed after a failure leaves the
same result and a restart continues from the last committed offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtables import session
from streamtables.operators import changelog as cl
from streamtables.sources.tables import if_written
from streamtables.streaming import keyed_merge as km
from streamtables.streaming.runner import run_available


def _merge_sink(path: str, staging: str, schema: T.StructType, buckets: int):
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        latest = km.latest_messages(batch, schema.fieldNames())
        merged = km.merged_buckets(km.read_state(spark, path, schema), latest, buckets)
        stage = f"{staging}/batch={batch_id}"
        merged.write.mode("overwrite").parquet(stage)
        km.apply_staged(spark.read.schema(km.table_schema(schema)).parquet(stage), path)
    return merge


def run_materialize(spark: SparkSession, feed: DataFrame, work: str, schema: T.StructType,
                    buckets: int = 64) -> None:
    """Merge all available feed messages into the keyed table under ``work``."""
    session.prepare(spark)
    sink = _merge_sink(f"{work}/table", f"{work}/staging", schema, buckets)
    run_available(feed.writeStream.foreachBatch(sink), f"{work}/checkpoint")


def materialized_table(spark: SparkSession, work: str, schema: T.StructType) -> DataFrame:
    return km.current_rows(spark, f"{work}/table", schema)


def run_expand(spark: SparkSession, feed: DataFrame, work: str, fields: tuple[str, ...] = cl.ORDER_FIELDS) -> None:
    """Append each micro-batch's signed changes to the changelog table under ``work``.

    Redeliveries are dropped with the offsets seen kept in the query's state.
    """
    session.prepare(spark)
    session.use_rocksdb_state(spark)
    unique = feed.dropDuplicates(["msg_offset"])
    changes = cl.expand_envelope(unique, fields, seq=F.col("source_pos") * 2, keep=("source_ts_ms",)).select(
        *fields, "_op", "_seq", F.col("source_ts_ms").alias("commit_ms"))

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{work}/changelog/batch={batch_id}")

    run_available(changes.writeStream.foreachBatch(append), f"{work}/checkpoint")


def changelog_table(spark: SparkSession, work: str) -> DataFrame:
    return spark.read.parquet(f"{work}/changelog").drop("batch")


def changelog_stream(spark: SparkSession, work: str) -> DataFrame:
    """The changelog table as a stream: later micro-batches are read as they are added."""
    return spark.readStream.schema(changelog_table(spark, work).schema).parquet(f"{work}/changelog/batch=*")


def run_totals(spark: SparkSession, totals: DataFrame, work: str) -> DataFrame:
    """Bring a streaming aggregate up to date with all available input and return all its groups."""
    session.use_rocksdb_state(spark)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{work}/totals/batch={batch_id}")

    run_available(totals.writeStream.outputMode("complete").foreachBatch(write), f"{work}/checkpoint")
    found = if_written(lambda: spark.read.parquet(f"{work}/totals"))
    if found is None:
        return spark.createDataFrame([], totals.schema)
    return found.where(F.col("batch") == found.agg(F.max("batch")).first()[0]).drop("batch")


def run_ranking(spark: SparkSession, feed: DataFrame, work: str, schema: T.StructType, rank_fn,
                buckets: int = 64) -> None:
    """Merge each micro-batch into the current table, then recompute the ranking over it.

    ``rank_fn(current_rows)`` returns the ranking; each batch's ranking is written to
    ``work/rankings/batch=<id>`` (replaced on replay), the latest being current.
    """
    session.prepare(spark)
    merge = _merge_sink(f"{work}/table", f"{work}/staging", schema, buckets)

    def merge_and_rank(batch: DataFrame, batch_id: int) -> None:
        merge(batch, batch_id)
        current = km.current_rows(batch.sparkSession, f"{work}/table", schema)
        rank_fn(current).write.mode("overwrite").parquet(f"{work}/rankings/batch={batch_id}")

    run_available(feed.writeStream.foreachBatch(merge_and_rank), f"{work}/checkpoint")


def latest_ranking(spark: SparkSession, work: str) -> DataFrame:
    """The ranking written after the last micro-batch."""
    rankings = spark.read.parquet(f"{work}/rankings")
    last = rankings.agg(F.max("batch")).first()[0]
    return rankings.where(F.col("batch") == last).drop("batch")
