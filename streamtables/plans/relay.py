"""The order changelog as a partitioned topic, and a consumer of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables import session
from streamtables.operators import changelog as cl
from streamtables.sinks.topic_log import Consumer, TopicLog
from streamtables.sources.tables import read_table


def changelog_messages(feed: DataFrame) -> DataFrame:
    """One changelog-json message for each change, in the feed's own partitions."""
    narrow = cl.drop_redeliveries(cl.narrow_feed(feed, cl.ORDER_FIELDS, keep=("msg_partition",)))
    changes = cl.expand_envelope(narrow, cl.ORDER_FIELDS, seq=F.col("msg_offset") * 2, keep=("msg_partition",))
    # An image that is missing gives a row of nulls.
    found = changes.where(F.coalesce(*(F.col(f).cast("string") for f in cl.ORDER_FIELDS)).isNotNull())
    values = F.to_json(F.struct(F.struct(*cl.ORDER_FIELDS).alias("data"), F.col("_op").alias("op")), {"ignoreNullFields": "false"})
    return found.select(F.col("msg_partition").alias("partition"), F.to_json(F.struct("id")).alias("key"), values.alias("value"), "_seq")


def order_topic_relay(spark: SparkSession, base: str, cutoff: str = "2026-03-16 00:00:00", work: str | None = None) -> DataFrame:
    """Publish the order changes before ``cutoff``, then the others, and read the topic after each run.

    Returns every message as the consumer read it, with its partition, offset and run.
    """
    topic = TopicLog(spark, f"{work or session.job_dir(spark, 'order_topic_relay')}/topic")
    consumer = Consumer(topic, "relay")
    feed = read_table(spark, base, "order_feed")
    early = F.timestamp_millis("source_ts_ms") < F.lit(cutoff).cast("timestamp")
    for run, part in ((1, early), (2, ~early)):
        topic.append(changelog_messages(feed.where(part)), ["_seq"], run)
        consumer.poll(run)
    read = consumer.messages()
    image = F.from_json("value", f"data struct<{', '.join(f'{f.name}: {f.dataType.simpleString()}' for f in cl.ORDER_SCHEMA.fields)}>, op string").alias("m")
    return read.select("partition", "offset", "poll", image).select(
        F.col("partition").alias("topic_partition"), F.col("offset").alias("topic_offset"), F.col("poll").alias("run"), F.col("m.op").alias("_op"), "m.data.*")
