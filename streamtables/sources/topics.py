"""Reading a message topic.

With the Kafka source on the classpath, ``read_topic`` reads a topic from the
earliest offset (or the given one) as ``key``, ``value``, ``topic``, ``partition``,
``offset`` and ``timestamp``.  Without it, the same columns can be read from Parquet
files holding a topic's messages, with ``read_topic_files``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from streamtables import session


class ConnectorUnavailable(RuntimeError):
    """The session lacks the data source a connector needs."""


def read_topic(spark: SparkSession, topic: str, options: Mapping[str, str], starting: str = "earliest",
               streaming: bool = True) -> DataFrame:
    """A topic as a stream (or table) of messages, from ``starting`` offsets."""
    session.prepare(spark)
    reader = spark.readStream if streaming else spark.read
    reader = reader.format("kafka").option("subscribe", topic).option("startingOffsets", starting)
    for key, value in options.items():
        reader = reader.option(key, value)
    try:
        return reader.load()
    except Exception as exc:
        if "kafka" in str(exc).lower():
            raise ConnectorUnavailable("the Kafka data source is not on this session's classpath") from exc
        raise


def read_topic_files(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Messages of a topic stored as Parquet in the broker's column layout."""
    session.prepare(spark)
    if streaming:
        schema = spark.read.parquet(path).schema
        return spark.readStream.schema(schema).parquet(path)
    return spark.read.parquet(path)
