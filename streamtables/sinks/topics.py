"""Writing messages to a topic or a search index.

``topic_messages`` shapes rows into ``key``/``value``/``partition`` columns: by default
messages of one key go to one partition (hash of the key), so their order is kept;
``fixed`` sends every writer task's rows to one partition.  ``write_topic`` sends them
with the Kafka sink when it is available, or writes a folder per partition otherwise.

``document_id`` derives the id of a search document from chosen columns, so re-indexing
after a restart replaces documents instead of duplicating them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtables.sources.topics import ConnectorUnavailable


def topic_messages(df: DataFrame, key: Column, value: Column, partitions: int, partitioner: str = "key",
                   order: str | None = None) -> DataFrame:
    """``(key, value, partition)`` rows; ``partitioner`` is ``key`` (hash) or ``fixed`` (per writer task)."""
    if partitioner == "key":
        part = F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")
    elif partitioner == "fixed":
        part = F.pmod(F.spark_partition_id(), F.lit(partitions)).cast("int")
    else:
        raise ValueError("partitioner is 'key' or 'fixed'")
    out = df.select(key.cast("string").alias("key"), value.cast("string").alias("value"),
                    part.alias("partition"), *([F.col(order)] if order else []))
    if order:
        out = out.repartition(partitions, "partition").sortWithinPartitions("partition", order).drop(order)
    return out


def write_topic(messages: DataFrame, topic: str, options: Mapping[str, str] | None = None,
                folder: str | None = None) -> None:
    """Send messages to ``topic`` with the Kafka sink, or write them under ``folder``."""
    if folder is not None:
        messages.write.mode("overwrite").partitionBy("partition").json(folder)
        return
    writer = messages.write.format("kafka").option("topic", topic)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    try:
        writer.save()
    except Exception as exc:
        if "kafka" in str(exc).lower():
            raise ConnectorUnavailable("the Kafka data source is not on this session's classpath") from exc
        raise


def document_id(id_cols: Sequence[str]) -> Column:
    """The id of a search document, which depends on the values of ``id_cols`` alone."""
    return F.sha2(F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in id_cols]), 256)
